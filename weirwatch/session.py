"""Spark session setup, shared storage, and size-limited collect and broadcast helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 500_000
SPARK_ERRORS = (PySparkException, Py4JJavaError)
# Convert in batches: rows use ten times as much memory as Python objects as they do in Arrow.
_LITERAL_BATCH_ROWS = 5_000

_DEFAULTS = {
    # The JIT skips methods over 8,000 bytes, and whole-stage codegen for 70 columns exceeds that.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Allow small partitions: 1 MB of compressed input takes seconds to parse, score and explain.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Limit memory use: a batch of 10,000 long strings is copied several times in the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Deduplication state grows with the input, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_LOCAL_DEFAULTS = {
    # On a local filesystem, the default manager spawns several shell commands for every rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session in UTC; ``master`` defaults to the launcher's setting."""
    builder = (
        SparkSession.builder.appName("weirwatch")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config(map=dict(settings or {}))
    )
    return apply_default_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the project's default SQL settings without overriding explicitly set values."""
    defaults = dict(_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        defaults |= _LOCAL_DEFAULTS
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local sessions fall back to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="weirwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{ensure_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def pin_partitions(df: DataFrame) -> DataFrame:
    """Return ``df`` with fixed file splits so that every action reads the same partitions.

    No data is persisted. Spark would otherwise recompute the splits for each action based on the
    current number of executors.
    """
    rdd, spark = df._jdf.rdd(), df.sparkSession
    return DataFrame(spark._jsparkSession.createDataFrame(rdd, df._jdf.schema()), spark)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast join hint if it has at most ``max_rows`` rows."""
    checkpointed = cut_lineage(df)
    return (
        F.broadcast(checkpointed) if checkpointed.count() <= max_rows else checkpointed
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it exceeds ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation so that the optimizer knows its exact size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)
    batches = batched(
        (dict(zip(struct.names, r, strict=True)) for r in rows), _LITERAL_BATCH_ROWS
    )
    tables = [pa.Table.from_pylist(batch, arrow_schema) for batch in batches]
    return spark.createDataFrame(
        pa.concat_tables(tables or [arrow_schema.empty_table()]), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def is_unreadable_input_error(error: Exception) -> bool:
    """Return whether the error indicates a missing path, a missing column or a corrupt file."""
    is_bad_file = "FAILED_READ_FILE" in str(error) and "OutOfMemoryError" not in str(
        error
    )
    return isinstance(error, AnalysisException) or is_bad_file


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, using the root cause for JVM errors."""
    if isinstance(error, Py4JJavaError):
        error = error.java_exception
        while cause := error.getCause():
            error = cause
    return str(error).strip().partition("\n")[0]
