"""Small test corpora. All text is synthetic, including the deliberately corrupted samples."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
_SYLLABLES = ["ba", "de", "fi", "go", "lü", "mé", "no", "ra", "si", "tu"]
_VOCABULARY = [
    a + b + c for a in ["", *_SYLLABLES] for b in _SYLLABLES for c in _SYLLABLES
]
_WEIGHTS = [1 / (rank + 3) for rank in range(len(_VOCABULARY))]
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """row result key packed salt value place chunks removed_chunks fingerprint copy_no kept
    n_words score predicted pool start ids run ticket count shingles template range lines""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_lines: int = 4, n_words: int = 15) -> str:
    rng = random.Random(seed)
    lines = (
        " ".join(rng.choices(_VOCABULARY, _WEIGHTS, k=n_words)) for _ in range(n_lines)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def spoiled(seed: int, n_lines: int = 4) -> str:
    """Generate low-quality text with all caps, symbol noise or menu-style separators."""
    replacement = [lambda match: f"{match[0].upper()}!!", r"\g<0>###", r"\g<0> |"][
        seed % 3
    ]
    return re.sub(r"\S+", replacement, prose(seed, n_lines))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (4, "one"),
    (5, "Straße İSTANBUL e\u0301 日本語 🙂\u00a0▁ \x00 a\vb\fc"),
    (6, prose(6)),
    (6, prose(6)),
    (7, prose(6)),
    (8, prose(8)),
    (8, prose(9)),
    (None, prose(10)),
    (None, None),
    (-(2**63), prose(11, n_lines=3_000, n_words=20)),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator columns, plus a map column that needs quoting."""
    special_columns = {"a.b `c`": F.create_map(F.lit("k"), F.lit(1))}
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS} | special_columns
    )


def to_multiset(rows: Iterable) -> Counter:
    return Counter(map(tuple, rows))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan")[0]
    )


def is_native(plan: str) -> bool:
    return not re.search("EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plan)
