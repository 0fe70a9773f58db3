"""Templates for common licenses by SPDX identifier: short references and official notices."""

from __future__ import annotations

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions"""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _gnu_templates(name: str, version: str) -> tuple[str, ...]:
    return (
        f"GNU {name} License, version {version}",
        f"GNU {name} License v{version}",
        f"""is free software: you can redistribute it and/or modify it under the terms of the GNU
        {name} License as published by the Free Software Foundation, either version {version} of
        the License, or (at your option) any later version.""",
    )


def _creative_commons_templates(code: str, terms: str) -> tuple[str, ...]:
    return f"CC {code} 4.0", f"Creative Commons {terms} 4.0"


_LICENSE_TEXTS = {
    "MIT": ("under the MIT License", _MIT),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", _APACHE),
    "BSD-2-Clause": ("BSD 2-Clause License", _BSD),
    "BSD-3-Clause": ("BSD 3-Clause License", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    "ISC": ("under the ISC License", _ISC),
    "MPL-2.0": ("Mozilla Public License, version 2.0", _MPL),
    "GPL-2.0": _gnu_templates("General Public", "2"),
    "GPL-3.0": _gnu_templates("General Public", "3"),
    "LGPL-2.1": _gnu_templates("Lesser General Public", "2.1"),
    "LGPL-3.0": _gnu_templates("Lesser General Public", "3"),
    "AGPL-3.0": _gnu_templates("Affero General Public", "3"),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "Unlicense": (_UNLICENSE,),
}

TEMPLATES = {
    name: (*texts, f"License-Identifier: {name}")
    for name, texts in _LICENSE_TEXTS.items()
} | {"LicenseRef-All-Rights-Reserved": ("All rights reserved",)}
