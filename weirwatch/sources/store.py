"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a hidden staging directory, which is then renamed to ``version=N`` (a full
snapshot) or ``batch=N`` (the data one batch added or rewrote). Like Spark's streaming checkpoints,
this requires atomic renames. Nothing is deleted; superseded directories are left to the operator's
retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirwatch.session import create_local_df
from weirwatch.sources import files

_HOUR_MICROS = 3_600_000_000
# Sentinel partition for rows with a null timestamp; sorts after every real hour.
_OPEN_END_HOUR = 2**40


def _list_sequence_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return sorted(
        int(name.split("=")[1]) for name in files.names(spark, folder, f"{prefix}=*")
    )


def _next_sequence_number(spark: SparkSession, folder: str, prefix: str) -> int:
    return max(_list_sequence_numbers(spark, folder, prefix), default=0) + 1


@contextmanager
def _atomic_write(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    staging_dir = f"{folder}/_drafts/{uuid.uuid4().hex}"
    yield staging_dir
    files.rename(spark, staging_dir, f"{folder}/{name}")


def publish_version(spark: SparkSession, folder: str) -> AbstractContextManager[str]:
    """Provide a staging path and commit it as the next version of ``folder`` on successful exit.

    The version number is chosen up front, so if two writers overlap, the second to commit fails.
    """
    return _atomic_write(
        spark, folder, f"version={_next_sequence_number(spark, folder, 'version')}"
    )


def latest_version_path(spark: SparkSession, folder: str) -> str | None:
    versions = _list_sequence_numbers(spark, folder, "version")
    return f"{folder}/version={versions[-1]}" if versions else None


def resolve_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest version, or ``folder`` itself if it is unversioned."""
    return latest_version_path(spark, folder) or folder


def latest_batch_id(
    spark: SparkSession, folder: str, before: int | None = None
) -> int | None:
    """Return the highest batch ID, below ``before`` if given; the common case avoids a listing."""
    if before is not None and files.exists(spark, f"{folder}/batch={before - 1}"):
        return before - 1
    batch_ids = _list_sequence_numbers(spark, folder, "batch")
    return max((n for n in batch_ids if before is None or n < before), default=None)


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish ``df`` as a new version of the table and return the stored rows."""
    with publish_version(df.sparkSession, folder) as staging_dir:
        df.write.parquet(staging_dir)
    return read_table(df.sparkSession, folder, df.schema)


def read_table(
    spark: SparkSession, folder: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read the current rows of any table written by this package, or a plain Parquet directory."""
    if (batch_id := latest_batch_id(spark, folder)) is None:
        return _reader(spark, schema).parquet(resolve_version_path(spark, folder))
    manifest_path = f"{folder}/batch={batch_id}/{UpsertTable.MANIFEST}"
    if files.exists(spark, manifest_path):
        schema = schema or StructType.fromJson(
            files.read_json(spark, manifest_path)["schema"]
        )
        return UpsertTable(spark, folder, [], schema).read()
    return AppendTable(spark, folder, schema).read()


def _reader(spark: SparkSession, schema: str | StructType | None):
    reader = spark.read.option("recursiveFileLookup", True)
    return reader if schema is None else reader.schema(schema)


class AppendTable:
    """An append-only table of numbered batches. Writes are idempotent per batch ID."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str | StructType | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append a batch, using the next batch ID by default, and return its stored rows."""
        if batch_id is None:
            batch_id = _next_sequence_number(self.spark, self.folder, "batch")
        name = f"batch={batch_id}"
        if not files.exists(self.spark, f"{self.folder}/{name}"):
            with _atomic_write(self.spark, self.folder, name) as staging_dir:
                df.write.parquet(staging_dir)
        return _reader(self.spark, self.schema or df.schema).parquet(
            f"{self.folder}/{name}"
        )

    def read(self, before: int | None = None, first: int | None = None) -> DataFrame:
        """Read all batches or those below ``before``; IDs from ``first`` on must be contiguous."""
        if first is None:
            committed_ids = _list_sequence_numbers(self.spark, self.folder, "batch")
            batch_ids = [n for n in committed_ids if before is None or n < before]
        else:
            batch_ids = range(first, before)
        if not batch_ids:
            return create_local_df(self.spark, [], self.schema)
        paths = [f"{self.folder}/batch={batch_id}" for batch_id in batch_ids]
        return _reader(self.spark, self.schema).parquet(*paths)


class UpsertTable:
    """A keyed table, partitioned by the hour of its optional ``time`` column.

    Each batch rewrites only the affected partitions, and its manifest maps every partition to the
    batch that holds it. A null timestamp marks an open-ended record. Writes are idempotent per
    batch ID.
    """

    MANIFEST = "_hours.json"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: str | StructType,
        time: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.time = time
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._micros = F.unix_micros(time) if time else F.lit(None).cast("bigint")
        hour_start = self._micros - F.pmod(self._micros, F.lit(_HOUR_MICROS))
        self._hour = F.coalesce(
            F.round(hour_start / _HOUR_MICROS).cast("bigint"), F.lit(_OPEN_END_HOUR)
        )

    def read(self, before: int | None = None, since: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``.

        ``since`` is an inclusive lower bound on the timestamp, in epoch microseconds.
        """
        batch_by_hour = self._hours(before)
        return self._since(
            self._scan(batch_by_hour, self._hours_since(batch_by_hour, since)), since
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df`` by key. The timestamp of an existing key must not change."""
        if batch_id is None:
            batch_id = _next_sequence_number(self.spark, self.folder, "batch")
        affected_hours = {_OPEN_END_HOUR}
        if self.time:
            affected_hours = {
                hour for (hour,) in df.select(self._hour).distinct().collect()
            }
        unchanged_df = self._scan(self._hours(batch_id), affected_hours).join(
            df, self.key, "left_anti"
        )
        self._write(unchanged_df.unionByName(df), batch_id, affected_hours)

    def replace(self, df: DataFrame, batch_id: int, since: int | None = None) -> None:
        """Overwrite the whole table, or only the rows from ``since`` onward, with ``df``."""
        batch_by_hour = self._hours(batch_id)
        affected_hours = self._hours_since(batch_by_hour, since)
        new_df = self._since(df, since)
        unchanged_df = self._scan(batch_by_hour, affected_hours).filter(
            self._micros < F.lit(since)
        )
        self._write(
            unchanged_df.unionByName(new_df.select(*self.schema.names)),
            batch_id,
            affected_hours,
        )

    def _hours(self, before: int | None) -> dict[int, int]:
        """Map each hour partition to the ID of the batch that holds it."""
        if (batch_id := latest_batch_id(self.spark, self.folder, before)) is None:
            return {}
        manifest = files.read_json(
            self.spark, f"{self.folder}/batch={batch_id}/{self.MANIFEST}"
        )
        return dict(manifest["hours"])

    def _hours_since(
        self, batch_by_hour: dict[int, int], since: int | None
    ) -> set[int]:
        return {
            hour
            for hour in batch_by_hour
            if since is None or hour >= since // _HOUR_MICROS
        }

    def _since(self, df: DataFrame, since: int | None) -> DataFrame:
        return (
            df
            if since is None
            else df.filter(F.coalesce(self._micros >= since, F.lit(True)))
        )

    def _scan(self, batch_by_hour: dict[int, int], hours: set[int]) -> DataFrame:
        paths = [
            f"{self.folder}/batch={n}/hour={h}"
            for h, n in batch_by_hour.items()
            if h in hours
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return _reader(self.spark, self.schema).parquet(*paths)

    def _write(self, df: DataFrame, batch_id: int, affected_hours: set[int]) -> None:
        if files.exists(self.spark, f"{self.folder}/batch={batch_id}"):
            return
        batch_by_hour = {
            hour: n
            for hour, n in self._hours(batch_id).items()
            if hour not in affected_hours
        }
        output_df = df.withColumn("hour", self._hour)
        with _atomic_write(self.spark, self.folder, f"batch={batch_id}") as staging_dir:
            output_df.hint("rebalance", "hour").write.partitionBy("hour").parquet(
                staging_dir
            )
            batch_by_hour |= dict.fromkeys(
                _list_sequence_numbers(self.spark, staging_dir, "hour"), batch_id
            )
            manifest = {
                "schema": self.schema.jsonValue(),
                "hours": sorted(batch_by_hour.items()),
            }
            files.write_json(self.spark, f"{staging_dir}/{self.MANIFEST}", manifest)
