"""Detect silences: gaps during which an instance had no successful scrape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import StreamParams
from weirwatch.operators import scrapes
from weirwatch.sources.store import UpsertTable
from weirwatch.streaming import runner

SPANS_SCHEMA = """instance string, first_seen timestamp, last_seen timestamp, back_at timestamp,
    failed_scrapes bigint"""
FAILED_SCRAPES_SCHEMA = "instance string, ts timestamp"
SILENCES_SCHEMA = """instance string, last_seen timestamp, back_at timestamp, silent_s double,
    failed_scrapes bigint"""
_GAP_KEY = ["instance", "last_seen"]


def track_silences(
    spark: SparkSession,
    scrapes_path: str,
    out_dir: str,
    silence_s: int = scrapes.SILENCE_S,
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Maintain a table of scrape gaps, including open gaps for instances that have not recovered.

    The current event time is the latest scrape across the fleet, so a gap is detected even if its
    instance produces no more rows. Successful scrapes are stored only as merged uptime spans:
    duplicates have no effect, and a late row can merge adjacent spans. Each batch reads every
    instance's last span, plus any other state that ends after the batch's earliest scrape.
    """
    spans = UpsertTable(spark, f"{out_dir}/spans", _GAP_KEY, SPANS_SCHEMA, "back_at")
    failures = UpsertTable(
        spark,
        f"{out_dir}/failed_scrapes",
        ["instance", "ts"],
        FAILED_SCRAPES_SCHEMA,
        "ts",
    )
    silences = UpsertTable(
        spark, f"{out_dir}/silences", _GAP_KEY, SILENCES_SCHEMA, "back_at"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if (since := runner.min_timestamp_micros(batch, "ts")) is None:
            return
        stored_spans = spans.read(batch_id, since)
        stored_failures = failures.read(batch_id, since)
        event_times = (
            batch.select("ts")
            .union(stored_spans.select("last_seen"))
            .union(stored_failures.select("ts"))
        )
        (now,) = event_times.agg(F.max(F.unix_micros("ts"))).first()
        all_failures = stored_failures.unionByName(
            batch.filter("up != 1").drop("up")
        ).distinct()
        failures.replace(all_failures, batch_id, since)

        # Failures before ``since`` are not reread, so carry their count forward for each gap.
        prior_counts = scrapes.with_failed_scrape_counts(
            stored_spans, stored_failures, since, now
        ).select(
            *_GAP_KEY, (F.col("failed_scrapes") - F.col("n_failed")).alias("n_settled")
        )
        new_spans = scrapes.build_uptime_spans(batch, silence_s)
        merged_spans = scrapes.merge_spans(
            stored_spans.select(*new_spans.columns).union(new_spans), silence_s
        )
        spans_with_counts = (
            scrapes.with_failed_scrape_counts(
                merged_spans, failures.read(batch_id + 1, since), since, now
            )
            .join(prior_counts, _GAP_KEY, "left")
            .withColumn("failed_scrapes", F.col("n_failed") + F.zeroifnull("n_settled"))
        )
        spans.replace(spans_with_counts, batch_id, since)
        gaps = scrapes.find_scrape_gaps(spans.read(batch_id + 1, since), now, silence_s)
        silences.replace(gaps, batch_id, since)

    job = runner.StreamingJob(spark, out_dir, stream)
    scrape_stream = job.follow(scrapes_path, "scrapes", keeps_state=False)
    job.run(scrape_stream.select("instance", "ts", "up"), process_batch)
    return silences.read()
