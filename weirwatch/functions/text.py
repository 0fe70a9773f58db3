"""Label and column header normalisation, and type inference for CSV cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Patterns for cell values; each allows surrounding whitespace.
INTEGER_CELL = r"^\s*[+-]?\d+\s*\z"
DECIMAL_CELL = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
INFINITE_CELL = r"(?i)^\s*[+-]?inf(?:inity)?\s*\z"
MISSING_CELL = r"(?i)^\s*+(?:nan)?\s*\z"


def trim_white_space(text: Column) -> Column:
    """Trim whitespace, including the tabs and non-ASCII spaces that ``trim`` does not remove."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_label(label: Column) -> Column:
    """Return the trimmed label, or null if it is blank."""
    return F.nullif(trim_white_space(label), F.lit(""))


def deduplicate_names(names: Column, separator: str) -> Column:
    """Suffix each repeat of a name with ``separator`` and a counter starting at 1."""

    def add_suffix(name: Column, position: Column) -> Column:
        prior_count = position - F.array_size(
            F.array_remove(F.slice(names, 1, position), name)
        )
        return F.concat_ws(separator, name, F.nullifzero(prior_count).cast("string"))

    return F.transform(names, add_suffix)


def feature_name(title: Column) -> Column:
    """Convert a capture file column header to a feature name: ``Bytes/s`` to ``bytes_per_s``."""
    snake_case = F.replace(F.lower(trim_white_space(title)), F.lit(" "), F.lit("_"))
    return F.replace(snake_case, F.lit("/s"), F.lit("_per_s"))


def infer_cell_type(cell: Column) -> Column:
    """Classify a cell as ``integer`` (64-bit), ``number``, ``missing`` or ``text``."""
    return (
        F.when(
            cell.rlike(INTEGER_CELL) & cell.try_cast("bigint").isNotNull(), "integer"
        )
        .when(cell.rlike(DECIMAL_CELL) | cell.rlike(INFINITE_CELL), "number")
        .when(cell.isNull() | cell.rlike(MISSING_CELL), "missing")
        .otherwise("text")
    )
