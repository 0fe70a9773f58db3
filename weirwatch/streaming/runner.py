"""Shared streaming utilities: sources, triggers, state settings and micro-batch handling."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import StreamParams
from weirwatch.session import cut_lineage, session_settings, apply_default_settings
from weirwatch.sources import files, tables
from weirwatch.sources.store import AppendTable, UpsertTable


class StreamingJob:
    """A streaming query whose checkpoint and output tables are stored under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, params: StreamParams):
        self.spark = apply_default_settings(spark)
        self.out_dir = out_dir
        self.params = params
        self._watermarked: dict[str, DataFrame] = {}

    def follow(self, path: str, table: str, keeps_state: bool = True) -> DataFrame:
        """Read a standard table as a stream.

        A watermark is applied to ``ts`` if the query is stateful (``keeps_state``) and an allowed
        lateness is set. Rows behind the watermark are written unchanged to ``too_late/<table>``.
        """
        stream = tables.read_stream(self.spark, path, table, self.params.max_files)
        if (
            self.params.lateness_s is None
            or not keeps_state
            or "ts" not in stream.columns
        ):
            return stream
        self._watermarked[table] = stream
        return stream.withWatermark("ts", f"{self.params.lateness_s} seconds")

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        between_triggers: Callable[[], object] = lambda: None,
    ) -> None:
        """Call ``process_batch`` on each batch's new or updated rows until the query terminates.

        After a restart, the last batch may be replayed with the same batch ID; the tables in
        `weirwatch.sources.store` ignore the replay. Each batch is evaluated exactly once, whether
        ``process_batch`` reads it multiple times or not at all.
        """

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            if self._watermarked:
                df = self._set_late_rows_aside(batch, batch_id)
            else:
                df = cut_lineage(batch)
            with session_settings(
                df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                process_batch(df, batch_id)

        if self._watermarked:
            stream = _union_as_structs({"result": stream, **self._watermarked})
        writer = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.out_dir}/checkpoint")
            .foreachBatch(on_batch)
        )
        if self.params.interval_s is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.params.interval_s} seconds")
        query = writer.start()
        try:
            while not query.awaitTermination(self.params.interval_s or 60):
                between_triggers()
        finally:
            query.stop()

    def keep_current(
        self,
        aggregate: DataFrame,
        key_cols: Sequence[str],
        table: str,
        time: str | None = None,
    ) -> DataFrame:
        """Upsert a streaming aggregate into ``out_dir/table`` and return that table."""
        target = UpsertTable(
            self.spark, f"{self.out_dir}/{table}", key_cols, aggregate.schema, time
        )
        self.run(aggregate, target.upsert)
        return target.read()

    def _set_late_rows_aside(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Quarantine late input rows and return the batch's result rows.

        Spark identifies late rows using the watermark in the previous batch's offset log.
        """
        watermark_ms = 0
        if batch_id:
            offset_log = files.read_text(
                self.spark, f"{self.out_dir}/checkpoint/offsets/{batch_id - 1}"
            )
            watermark_ms = json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
        watermark = F.timestamp_millis(F.lit(watermark_ms))
        is_result = F.isnotnull("result")
        is_late = {
            table: F.col(table)["ts"] <= watermark for table in self._watermarked
        }
        materialized = cut_lineage(
            batch.filter(reduce(or_, is_late.values(), is_result))
        )
        for table, condition in is_late.items():
            late_rows = materialized.filter(condition).select(f"{table}.*")
            AppendTable(self.spark, f"{self.out_dir}/too_late/{table}").append(
                late_rows, batch_id
            )
        return materialized.filter(is_result).select("result.*")


def update_running_totals(
    table: UpsertTable,
    increments: DataFrame,
    batch_id: int,
    agg_exprs: Sequence[Column],
) -> None:
    """Merge a batch's ``increments`` into the running totals from previous batches."""
    since = min_timestamp_micros(increments, table.time) if table.time else None
    previous_totals = table.read(batch_id, since).join(
        increments, table.key, "left_semi"
    )
    table.upsert(
        previous_totals.unionByName(increments).groupBy(*table.key).agg(*agg_exprs),
        batch_id,
    )


def min_timestamp_micros(df: DataFrame, time: str) -> int | None:
    """Return the minimum of the ``time`` column in epoch microseconds, or None if it is empty."""
    return df.agg(F.min(F.unix_micros(time))).first()[0]


def _union_as_structs(streams: dict[str, DataFrame]) -> DataFrame:
    """Union the streams, nesting each stream's rows in a struct column named after it."""
    nested = (
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), nested)
