"""Spark session setup and shared scratch storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from oddsmill import files

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when all partitions of one side fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Session config for the maximum file bytes read per task. Per-key ranking and partitioned writes
# sort a task's entire input, and odds data takes over ten times its Parquet size in memory.
SCAN_BYTES_CONF_KEY = "spark.oddsmill.scanBytes"
DEFAULT_SCAN_BYTES = 16 << 20

_intermediate_paths: ContextVar[list[str]] = ContextVar("short_lived")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("oddsmill").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def cap_size_conf(spark: SparkSession, conf_key: str, max_bytes: int) -> None:
    """Set a Spark size config to `max_bytes` unless it is already positive and within that limit.

    Spark reads the config only at execution time, so the change stays in place for the session.
    """
    if not 0 < _parse_byte_size(spark.conf.get(conf_key)) <= max_bytes:
        spark.conf.set(conf_key, str(max_bytes))


def limit_scan_partition_size(spark: SparkSession) -> None:
    """Cap the scan partition size so larger tables get more tasks. Row groups are never split."""
    max_bytes = _parse_byte_size(
        spark.conf.get(SCAN_BYTES_CONF_KEY, str(DEFAULT_SCAN_BYTES))
    )
    cap_size_conf(spark, "spark.sql.files.maxPartitionBytes", max_bytes)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="oddsmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/oddsmill/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that is deleted when the enclosing `short_lived_scratch`, if any, exits."""
    path = new_scratch_path(spark, prefix)
    _intermediate_paths.get([]).append(path)
    return path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives the
    optimizer accurate size statistics and allows column pruning in each downstream read.
    """
    path = new_intermediate_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the `with` block on exit."""
    created_paths = []
    token = _intermediate_paths.set(created_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in created_paths:
            file_system, hadoop_path = files.locate(spark, path)
            file_system.delete(hadoop_path, True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently, waiting for all before raising any failure."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
