"""Parquet tables with atomic writes.

Every write goes to a new directory and becomes visible once it is committed to a manifest. Files
are never modified or deleted, so a failed job leaves the table unchanged, and a DataFrame remains
a snapshot of the table as of the time it was read. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from oddsmill import files
from oddsmill.operators.frames import BYTES_PER_FILE, repartition_for_write
from oddsmill.schemas import DATE, INT, STRING, schema
from oddsmill.session import limit_scan_partition_size
from oddsmill.store.layout import BUCKET_COL, PartitionLayout, get_target_bucket_bytes
from oddsmill.store.manifest import Manifest, Write

DataFrameTransform = Callable[[DataFrame], DataFrame]

# Minimum number of recent appends to compact, provided none is larger than the others combined.
# A row is thus only rewritten into a directory at least twice as large, and directories stay few.
APPENDS_PER_COMPACTION = 8
# Size limit for auto-compaction, which blocks the batch. Anything larger is left to `compact`.
MAX_COMPACTION_BYTES = 256 << 30


@dataclass(frozen=True)
class Table:
    """A table that supports full loads, appends and partition-level rewrites.

    Columns missing from the input are computed from `derived` or filled with nulls.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: PartitionLayout = PartitionLayout()
    derived: Mapping[str, Column] = field(default_factory=dict)

    def manifest(self) -> Manifest:
        """Return the table's current manifest."""
        manifest = Manifest.of(self.spark, self.path)
        return (
            manifest
            if manifest.version
            else replace(manifest, buckets=self.layout.least_buckets)
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.manifest().writes)

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty if the table has never been written."""
        return self._rows(self.manifest())

    def read_as_loaded(self) -> DataFrame:
        """Return the rows of the last full load, ignoring later appends and merges."""
        return self._scan(Manifest(writes=self.manifest().loaded))

    def load(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, rebucketing them if their size requires more buckets."""
        new_write = self._write(rows, self.layout.least_buckets)
        num_buckets = self.layout.buckets_for(self.spark, new_write.size)
        if num_buckets > self.layout.least_buckets:
            new_write = self._write(
                self._scan(Manifest(writes=(new_write,))), num_buckets
            )
        self._start_from(new_write, num_buckets)

    def clear(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self.load(self._scan(Manifest()))

    def adopt(self, path: str, schema: StructType) -> None:
        """Replace the table's contents with external Parquet files, never copied or modified."""
        if not files.list_names(self.spark, path):
            raise FileNotFoundError(f"No table at {path}")
        source_path = files.absolute(self.spark, path)
        size_bytes = files.total_bytes(self.spark, path)
        external_write = Write(source_path, size_bytes, schema=schema.jsonValue())
        self._start_from(
            external_write, self.layout.buckets_for(self.spark, size_bytes)
        )

    def append(self, rows: DataFrame, batch_id: str = "") -> None:
        """Append rows. A streaming batch with a `batch_id` is appended only once, even if replayed."""
        self._add(self.manifest(), rows, batch_id, is_pending=False)

    def delete(self, condition: Column) -> None:
        """Delete the rows that match `condition`, rewriting only the affected partitions.

        External files do not follow the partition layout, so finding a partition in them takes a
        full scan. They are excluded from the rewrite unless they contain a matching row.
        """
        manifest = self.manifest()
        external = manifest.only([write for write in manifest.writes if write.schema])
        skipped_writes = (
            external.writes if self._scan(external).where(condition).isEmpty() else ()
        )
        affected = manifest.only(
            [write for write in manifest.writes if write not in skipped_writes]
        )
        deleted_df = self._scan(affected).where(condition)
        if deleted_df.isEmpty():
            return
        partition_ids = self.layout.parts_of(deleted_df, manifest.buckets)
        retained_df = self._scan(affected, partition_ids).where(
            ~condition.eqNullSafe(True)
        )
        new_write = self._write(retained_df, manifest.buckets)._replace(
            parts=sorted(partition_ids)
        )
        remaining_writes = filter(
            None, (write.without(partition_ids) for write in affected.writes)
        )
        self._commit(manifest, [*skipped_writes, *remaining_writes, new_write])

    def compact(self) -> None:
        """Compact the table into a single write, so that readers open fewer files."""
        manifest = self.manifest()
        if len(manifest.writes) > 1:
            self._gather(manifest, manifest.writes)

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and failed writes, which can be deleted between writes."""
        manifest = self.manifest()
        write_dirs = {
            name for name in files.list_names(self.spark, self.path) if "write=" in name
        }
        unused_dirs = write_dirs - {
            write.folder for write in (*manifest.writes, *manifest.loaded)
        }
        return [
            f"{self.path}/{name}" for name in sorted(unused_dirs) if manifest.writes
        ]

    def _commit(
        self, manifest: Manifest, writes: Sequence[Write], batch_id: str = ""
    ) -> Manifest:
        return manifest.only(writes).save_as_next(self.spark, self.path, batch_id)

    def _start_from(self, write: Write, num_buckets: int) -> None:
        self._commit(
            replace(self.manifest(), loaded=(write,), buckets=num_buckets), [write]
        )

    def _add(
        self, manifest: Manifest, rows: DataFrame, batch_id: str, is_pending: bool
    ) -> None:
        if manifest.holds(batch_id):
            return
        new_write = self._write(rows, manifest.buckets)._replace(
            batches=1, is_pending=is_pending
        )
        if manifest.writes and not new_write.size:
            return
        manifest = self._commit(manifest, [*manifest.writes, new_write], batch_id)
        appends = [write for write in manifest.writes if write.batches]
        for count in range(len(appends), APPENDS_PER_COMPACTION - 1, -1):
            sizes = [write.size for write in appends[-count:]]
            if 2 * max(sizes) <= sum(sizes) <= MAX_COMPACTION_BYTES:
                self._gather(manifest, appends[-count:])
                break

    def _rewrite(
        self,
        manifest: Manifest,
        partition_ids: set[int],
        transform: DataFrameTransform,
        batch_id: str = "",
    ) -> None:
        """Rewrite the given partitions with `transform`. They must cover all pending writes."""
        new_write = self._write(
            transform(self._scan(manifest, partition_ids)), manifest.buckets
        )
        remaining_writes = (
            write.without(partition_ids)
            for write in manifest.writes
            if not write.is_pending
        )
        writes = [
            *filter(None, remaining_writes),
            new_write._replace(parts=sorted(partition_ids)),
        ]
        manifest = self._commit(manifest, writes, batch_id)
        is_oversized = new_write.size > 2 * get_target_bucket_bytes(self.spark) * len(
            partition_ids
        )
        if (
            is_oversized
            and self.layout.buckets_for(self.spark, manifest.size) > manifest.buckets
        ):
            self._gather(manifest, manifest.writes)

    def _gather(self, manifest: Manifest, writes: Sequence[Write]) -> None:
        selected = manifest.only(writes)
        other_writes = [w for w in manifest.writes if w not in writes]
        rows = self._rows(selected)
        if not self._has_many_folders():
            rows = rows.coalesce(selected.size // BYTES_PER_FILE + 1)
        if other_writes:
            metadata = {
                "batches": sum(w.batches for w in writes),
                "is_pending": bool(selected.pending),
            }
            self._commit(
                manifest,
                [
                    *other_writes,
                    self._write(rows, manifest.buckets)._replace(**metadata),
                ],
            )
        else:
            manifest = replace(
                manifest, buckets=self.layout.buckets_for(self.spark, selected.size)
            )
            self._commit(manifest, [self._write(rows, manifest.buckets)])

    def _has_many_folders(self) -> bool:
        is_date_partitioned = any(
            self.schema[name].dataType == DATE for name in self.layout.partition_by
        )
        return is_date_partitioned or bool(self.layout.bucket_by)

    def _write(self, rows: DataFrame, num_buckets: int) -> Write:
        rows = self.layout.with_bucket(self._conform(rows), num_buckets)
        partition_cols = self.layout.folders
        if self._has_many_folders():
            rows = repartition_for_write(rows, *partition_cols)
        if self.layout.sort_by:
            rows = rows.sortWithinPartitions(
                *partition_cols, *map(expr, self.layout.sort_by)
            )
        dir_name = f"write={uuid.uuid4()}"
        rows.write.partitionBy(*partition_cols).parquet(f"{self.path}/{dir_name}")
        return Write(dir_name, files.total_bytes(self.spark, f"{self.path}/{dir_name}"))

    def _rows(self, manifest: Manifest) -> DataFrame:
        return self._scan(manifest)

    def _scan(
        self, manifest: Manifest, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), excluding rows superseded by later writes."""
        limit_scan_partition_size(self.spark)
        scans, partition_filter = [], self.layout.is_in
        for write in filter(lambda write: write.schema, manifest.writes):
            rows = self.spark.read.schema(StructType.fromJson(write.schema)).parquet(
                write.folder
            )
            rows = self.layout.with_bucket(self._conform(rows), manifest.buckets)
            scans.append(rows.where(f"NOT {partition_filter(write.retired)}"))
        if managed_writes := [write for write in manifest.writes if not write.schema]:
            bucket_field = {BUCKET_COL: INT} if self.layout.bucket_by else {}
            reader = self.spark.read.schema(
                schema(self.schema, write=STRING, **bucket_field)
            )
            paths = [f"{self.path}/{write.folder}" for write in managed_writes]
            rows = reader.option("basePath", self.path).parquet(*paths)
            superseded_filters = [
                f"write = '{w.name}' AND {partition_filter(w.retired)}"
                for w in managed_writes
                if w.retired
            ]
            rows = (
                rows.where(f"NOT ({' OR '.join(superseded_filters)})")
                if superseded_filters
                else rows
            )
            # Spark reads an empty-string partition value back as null.
            scans.append(rows.fillna("", subset=list(self.layout.partition_by)))
        if partition_ids is not None:
            scans = [rows.where(partition_filter(partition_ids)) for rows in scans]
        scans = scans or [self.spark.range(0).drop("id").limit(0)]
        return reduce(DataFrame.unionByName, map(self._conform, scans))

    def _conform(self, rows: DataFrame) -> DataFrame:
        input_cols = set(rows.columns)
        missing_cols = {
            column.name: self.derived.get(column.name, lit(None)).cast(column.dataType)
            for column in self.schema
            if column.name not in input_cols
        }
        return rows.withColumns(missing_cols).select(self.schema.names)


def publish(
    rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return the stored result."""
    table = Table(rows.sparkSession, path, rows.schema, PartitionLayout(partition_by))
    table.load(rows)
    return table.read()
