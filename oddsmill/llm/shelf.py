"""Partitioned tables in the shared directory, from which each task reads only the rows it needs.

A partition store delivers a small result to the partitions of a large table, where a join would
shuffle the large table and a broadcast would grow with it. Spark writes the store and Arrow reads
it, so the shared directory must be on a file system both support: a mount, HDFS, S3, GCS or Azure.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from oddsmill import files
from oddsmill.llm.batches import Batches
from oddsmill.session import new_intermediate_path, get_shared_dir


@dataclass(frozen=True)
class PartitionStore:
    """A Parquet table partitioned by an integer column. It survives executor loss."""

    folder: str
    key: str
    schema: pa.Schema

    def fetch(self, value: int) -> pa.Table:
        """Read the rows for a key value, in any order. Raise if the store is not accessible."""
        file_system, root = _locate(self.folder)
        if file_system.get_file_info(root).type != FileType.Directory:
            raise FileNotFoundError(f"{self.folder} is not shared with this executor.")
        selector = FileSelector(f"{root}/{self.key}={value}", allow_not_found=True)
        tables = [self.schema.empty_table()]
        for entry in file_system.get_file_info(selector):
            if entry.extension == "parquet":
                with pq.ParquetFile(entry.path, filesystem=file_system) as part:
                    tables.append(
                        part.read(self.schema.names, use_threads=False).cast(
                            self.schema
                        )
                    )
        return pa.concat_tables(tables)

    def keys(self, spark: SparkSession) -> list[int]:
        """List the key values of the non-empty partitions."""
        names = (name.partition("=") for name in files.list_names(spark, self.folder))
        return [int(value) for key, _, value in names if key == self.key]


def _locate(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        re.sub(r"^file:/+", "/", re.sub(r"^s3[an]:", "s3:", path))
    )


def check_store_access(spark: SparkSession, path: str | None = None) -> None:
    """Fail fast with `OSError` if executors cannot open a partition store under `path`.

    `path` defaults to the shared directory. Remote paths are checked from a task, since only
    executors need the libraries and credentials to access them.
    """
    path = files.absolute(spark, path or get_shared_dir(spark))
    if path.startswith("file:"):
        return

    def probe_access(batches: Batches) -> Batches:
        for _ in batches:
            try:
                file_system, root = _locate(path)
                file_system.get_file_info(root)
            except (OSError, pa.ArrowException) as error:
                yield pa.record_batch({"reason": [str(error)]})

    if (
        failure := spark.range(1, numPartitions=1)
        .mapInArrow(probe_access, "reason string")
        .first()
    ):
        raise OSError(f"Arrow cannot open {path} on the executors: {failure.reason}")


def write_scratch_store(df: DataFrame, key: str, purpose: str) -> PartitionStore:
    """Write a DataFrame that is already partitioned by `key` to a new store in scratch space."""
    return write_partition_store(
        df, key, new_intermediate_path(df.sparkSession, purpose)
    )


def write_partition_store(df: DataFrame, key: str, path: str) -> PartitionStore:
    """Like `write_scratch_store`, but write to `path`, which must not exist yet."""
    path = files.absolute(df.sparkSession, path)
    df.write.partitionBy(key).parquet(path, compression="zstd")
    return PartitionStore(path, key, to_arrow_schema(df.drop(key).schema.toNullable()))
