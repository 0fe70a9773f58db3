"""Parse numeric fields from unquoted CSV lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirwatch.functions.text import DECIMAL_CELL


def numbers_at(lines: pa.Array, places: pa.Array) -> pa.Array:
    """Parse each line's cells at the column indices in ``places`` as floats.

    The result is null if a cell is not a finite decimal, or its index is negative or out of range.
    """
    cells = pc.split_pattern(lines, ",")
    starts = cells.offsets.to_numpy()
    widths = pc.list_value_length(places).to_numpy()
    row = np.arange(len(lines)).repeat(widths)
    col = places.flatten().to_numpy()
    cell_idx = starts[row] + col
    text = cells.values.take(
        pa.array(cell_idx, mask=(col < 0) | (cell_idx >= starts[row + 1]))
    )

    decimals = pc.if_else(pc.match_substring_regex(text, DECIMAL_CELL), text, None)
    numbers = pc.ascii_trim_whitespace(decimals).cast(pa.float64())
    offsets = np.append(0, widths.cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pc.if_else(pc.is_finite(numbers), numbers, None)
    )
