"""Skew-resistant group and neighbour operations that avoid sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirwatch.session import cut_lineage

MAX_RANGES = 2**17
_RANGES_PER_PARTITION = 32
_MIN_RANGE_ROWS = 16


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt(df: DataFrame, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(get_shuffle_partitions(df)))


def with_group_minimum(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum of ``value_col`` within each ``group_col`` group.

    Groups are salted, so only their partial minima are shuffled to a single task.
    """
    salted_df = df.withColumn("salt", _salt(df, *df.columns))
    partial_min_df = salted_df.groupBy(group_col, "salt").agg(
        F.min(value_col).alias(output_col)
    )
    group_min_df = partial_min_df.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(group_col))
    )
    return salted_df.join(group_min_df, [group_col, "salt"]).drop("salt")


def find_duplicate_occurrences(occurrences_df: DataFrame) -> DataFrame:
    """Given (value, place) rows, return every ``place`` whose value occurs more than once.

    Within each salt bucket of a value, every occurrence after the first is a known duplicate. Only
    the first occurrences are compared in a single task; the rest have their value set to null and
    are partitioned by ``place``.
    """
    salted_window = Window.partitionBy("value", _salt(occurrences_df, "place")).orderBy(
        "place"
    )
    is_first_in_bucket = F.dense_rank().over(salted_window) == 1
    partial_df = occurrences_df.select(
        "place",
        is_first_in_bucket.alias("leads"),
        F.lead("place").over(salted_window).isNotNull().alias("followed"),
        F.when(is_first_in_bucket, F.col("value")).alias("value"),
    )
    final_window = Window.partitionBy(
        "value", F.when(~F.col("leads"), F.xxhash64("place"))
    )
    final_window = final_window.orderBy("place")
    is_first = F.col("leads") & (F.dense_rank().over(final_window) == 1)
    has_next = F.col("followed") | F.lead("place").over(final_window).isNotNull()
    flagged_df = partial_df.withColumn("is_repeated", ~is_first | has_next)
    return flagged_df.filter("is_repeated").select("place")


def with_neighbours(
    df: DataFrame, key_col: str, neighbour_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``following`` structs holding the adjacent rows in ``key_col`` order.

    The structs contain ``neighbour_cols``. The order wraps around and keys must not be null. Rows
    are shuffled once, into key ranges. Each range's boundary rows are replicated to the adjacent
    ranges, so the result does not depend on the split points.
    """
    ranged_df = _with_range_ids(df, key_col)
    bounds_df = cut_lineage(
        ranged_df.groupBy("range").agg(
            F.min(key_col).alias("low"), F.max(key_col).alias("high")
        )
    )
    n_ranges = max(bounds_df.count(), 1)

    def assign_range(offset: int) -> Column:
        target_range = F.pmod(F.col("range") + offset, F.lit(n_ranges))
        return F.struct(target_range.alias("range"), F.lit(-offset).alias("side"))

    target_ranges = F.array(
        assign_range(0),
        F.when(F.col(key_col) == F.col("high"), assign_range(1)),
        F.when(F.col(key_col) == F.col("low"), assign_range(-1)),
    )
    range_window = Window.partitionBy("range").orderBy("side", key_col)
    neighbour_exprs = {
        side: F.struct(
            *(shift_fn(name).over(range_window).alias(name) for name in neighbour_cols)
        )
        for side, shift_fn in (("previous", F.lag), ("following", F.lead))
    }
    return (
        ranged_df.join(F.broadcast(bounds_df), "range")
        .select(*df.columns, F.inline(F.array_compact(target_ranges)))
        .withColumns(neighbour_exprs)
        .filter("side = 0")
        .drop("range", "side")
    )


def with_neighbours_of_other_kind(
    df: DataFrame, key_col: str, kind_col: str, neighbour_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``following``, the nearest rows with a different ``kind_col`` value.

    Rows are ordered by ``key_col``. Both columns are structs of ``neighbour_cols``, or null if no
    such row exists. Keys and kinds must not be null. Rows are shuffled once, into key ranges. Each
    row is replicated to every range that needs it as a neighbour, so a run of one kind may span any
    number of ranges.
    """

    def get_boundary_key(bound_col: str, sort_fn: Callable[[str], Column]) -> Column:
        boundary_window = Window.partitionBy("range").orderBy(
            sort_fn(bound_col), sort_fn(kind_col)
        )
        return F.when(F.row_number().over(boundary_window) <= 2, F.col(bound_col))

    # Only the two outermost kinds at each end of a range can be neighbours of rows outside it, so
    # four rows summarise a range and a single task can link the boundary rows of all ranges.
    ranged_df = _with_range_ids(df, key_col)
    bounds_df = (
        ranged_df.groupBy("range", kind_col)
        .agg(F.min(key_col).alias("low"), F.max(key_col).alias("high"))
        .withColumn(
            "ends",
            F.array(get_boundary_key("low", F.asc), get_boundary_key("high", F.desc)),
        )
        .select("range", kind_col, F.explode(F.array_compact("ends")).alias(key_col))
    )
    replica_ranges_df = cut_lineage(
        _with_adjacent_run_boundaries(
            bounds_df,
            Window.orderBy(key_col, kind_col),
            kind_col,
            ["range", key_col, kind_col],
        )
        .select(
            F.col("range").alias("visited"), F.inline(F.array("previous", "following"))
        )
        .filter(F.col("range") != F.col("visited"))
        .groupBy(key_col, kind_col)
        .agg(F.collect_set("visited").alias("visited"))
    )
    target_ranges = F.concat(F.array("range"), F.coalesce("visited", F.array()))
    replicated_df = ranged_df.join(
        F.broadcast(replica_ranges_df), [key_col, kind_col], "left"
    ).select(*df.columns, F.posexplode_outer(target_ranges).alias("seat", "range"))
    range_window = Window.partitionBy("range").orderBy(key_col, kind_col)
    return (
        _with_adjacent_run_boundaries(
            replicated_df, range_window, kind_col, neighbour_cols
        )
        .filter("seat = 0")
        .drop("seat", "range")
    )


def _with_adjacent_run_boundaries(
    df: DataFrame, window: WindowSpec, kind_col: str, neighbour_cols: Sequence[str]
) -> DataFrame:
    """Add the last row of the previous run and the first row of the next run to each row."""
    boundary_exprs = {
        name: F.when(
            shift_fn(kind_col).over(window) != F.col(kind_col),
            F.struct(*neighbour_cols),
        )
        for name, shift_fn in (("opening", F.lag), ("closing", F.lead))
    }
    neighbour_exprs = {
        "previous": F.expr("lag(closing) IGNORE NULLS").over(window),
        "following": F.expr("lead(opening) IGNORE NULLS").over(window),
    }
    return (
        df.withColumns(boundary_exprs)
        .withColumns(neighbour_exprs)
        .drop(*boundary_exprs)
    )


def _with_range_ids(df: DataFrame, key_col: str) -> DataFrame:
    """Assign consecutive ids to at most ``MAX_RANGES`` key ranges, split at hash-sampled keys."""
    target_n_ranges = min(
        _RANGES_PER_PARTITION * get_shuffle_partitions(df), MAX_RANGES // 2
    )
    rows_per_range = max(df.count() // target_n_ranges, _MIN_RANGE_ROWS)
    sampled_keys_df = (
        df.select(key_col)
        .filter(F.xxhash64(key_col) % rows_per_range == 0)
        .distinct()
        .limit(MAX_RANGES - 1)
    )
    splits_df = cut_lineage(
        sampled_keys_df.agg(F.sort_array(F.collect_list(key_col)).alias("cuts"))
    )
    (n_splits,) = splits_df.select(F.size("cuts")).first()

    def advance_search(index: Column, step: Column) -> Column:
        is_above_split = F.get("range_cuts", index + step - 1) < F.col(key_col)
        return F.when(is_above_split, index + step).otherwise(index)

    # Run the binary search as a single fold. With one column per step, the planner would inline
    # the steps into each other, tripling memory use each time the number of ranges doubles.
    steps = F.lit([2**bit for bit in reversed(range(max(n_splits, 1).bit_length()))])
    range_id = F.coalesce(F.aggregate(steps, F.lit(0), advance_search), F.lit(0))
    with_splits_df = df.withColumn("range_cuts", splits_df.scalar())
    return with_splits_df.withColumn("range", range_id).drop("range_cuts")
