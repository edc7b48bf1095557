"""An incremental index of sparse suffix arrays using the logarithmic method (Bentley and Saxe, 1980).

Texts are stored once, and every byte has a global address. Each level is a suffix array over the
texts' anchors. A new batch gets its own array, which is merge-scanned against every level to find
long matches. Levels are then merged like carries in a binary counter, so n batches occupy at most
log n + 1 levels and each suffix is rewritten at most log n times.

The scan resolves the interior of every repeat and emits the suffixes at its boundaries (forks)
with their match partners. Those matches are extended by comparing text bytes. The resulting spans
are persisted with the new documents, so no match is computed twice.

All levels use the same sharding, and each task processes one shard across all levels. Only the new
batch's suffixes are shuffled.
"""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from posixpath import basename

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from oddsmill import files
from oddsmill.llm.addresses import SPAN, partition_by_block, with_addresses
from oddsmill.llm.anchors import AnchorConfig
from oddsmill.llm.extension import extend_forks
from oddsmill.llm.merge_scan import (
    ROW_SCHEMA,
    Entries,
    RowKind,
    scan_shard,
    sorted_runs,
)
from oddsmill.llm.shelf import (
    PartitionStore,
    check_store_access,
    write_scratch_store,
    write_partition_store,
)
from oddsmill.operators.skew import salted_join
from oddsmill.session import new_intermediate_path

TEXT_BYTES_PER_SHARD = 1 << 25
# Each sorted run sends a shard at most two rows per prefix, so this limit bounds the load per shard.
MAX_TEXT_BYTES_PER_BATCH = 1 << 41

_SPAN_SCHEMA = pa.schema({"address": pa.int64(), "size": pa.int64()})


@dataclass(frozen=True)
class IndexLevel:
    """A suffix array covering `batches` batches, stored with the last batch's scan results."""

    batches: int
    shards: PartitionStore


@dataclass(frozen=True)
class SuffixIndex:
    """An index of stored texts, their suffix arrays and their duplicate spans.

    Data is written to scratch storage unless the index was created with `open`. By default,
    `shards` is sized for the first documents added; set it explicitly if the index will grow much
    larger.
    """

    anchoring: AnchorConfig = AnchorConfig()
    shards: int | None = None
    home: str | None = None
    spark: SparkSession | None = None
    blocks: int = 0
    text_schema: StructType | None = None
    text_folders: tuple[str, ...] = ()
    levels: tuple[IndexLevel, ...] = ()
    scan_folders: tuple[str, ...] = ()
    span_folders: tuple[str, ...] = ()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        anchoring: AnchorConfig = AnchorConfig(),
        shards: int | None = None,
    ) -> "SuffixIndex":
        """Load the persistent index in `folder`, or create one with these settings if none exists.

        Each `add` commits by writing a versioned manifest, so an interrupted call leaves the index
        unchanged. `add` raises `FileExistsError` if the index was updated after it was opened.
        """
        index_dir = files.absolute(spark, folder)
        version = files.count_numbered_files(spark, f"{index_dir}/manifests")
        if not version:
            return cls(anchoring, shards, index_dir, spark)
        manifest = json.loads(
            files.read_text(spark, f"{index_dir}/manifests/{version}")
        )
        if "spans" not in manifest:
            raise ValueError(
                f"{index_dir} holds no spans. Add its documents to a new index."
            )
        return cls(
            anchoring=AnchorConfig(**manifest["anchoring"]),
            shards=manifest["shards"],
            home=index_dir,
            spark=spark,
            blocks=manifest["blocks"],
            text_schema=StructType.fromJson(manifest["text_schema"]),
            text_folders=tuple(f"{index_dir}/{name}" for name in manifest["texts"]),
            levels=tuple(
                IndexLevel(
                    num_batches,
                    PartitionStore(f"{index_dir}/{name}", "shard", ROW_SCHEMA),
                )
                for num_batches, name in manifest["levels"]
            ),
            scan_folders=tuple(f"{index_dir}/{name}" for name in manifest["scans"]),
            span_folders=tuple(f"{index_dir}/{name}" for name in manifest["spans"]),
        )

    @property
    def texts(self) -> DataFrame:
        """All stored rows, with columns `kept` (a struct), `text`, `n_bytes`, `block` and `address`."""
        return self.spark.read.schema(self.text_schema).parquet(*self.text_folders)

    def spans(self, additions: slice = slice(None)) -> DataFrame:
        """Return the duplicate spans (`address`, `size`) found by the selected `add` calls.

        Spans may overlap.
        """
        return self._read_shelves(SPAN, self.span_folders[additions])

    def spans_by_block(self) -> PartitionStore:
        """Return all spans partitioned by block, for lookup by the tasks that read the texts."""
        if len(self.span_folders) == 1:
            return PartitionStore(self.span_folders[0], "block", _SPAN_SCHEMA)
        return write_scratch_store(partition_by_block(self.spans()), "block", "spans")

    def add(
        self, docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",), batches: int = 1
    ) -> "SuffixIndex":
        """Return a new index that includes `docs` and the duplicate spans they introduce.

        Documents are inserted in up to `batches` equal batches, or more if those would be too large.
        The columns in `keep_cols` must have the same names and types on every call.
        """
        spark = docs.sparkSession
        for store_dir in {self.home, None}:
            check_store_access(spark, store_dir)
        addressed_df = with_addresses(docs, keep_cols, self.blocks)
        schema = addressed_df.schema.toNullable()
        if (
            self.text_schema
            and self.text_schema.simpleString() != schema.simpleString()
        ):
            raise ValueError(
                f"The index has other columns: {self.text_schema[0].simpleString()}"
            )
        folder = self._new_folder(spark, "suffix-texts")
        addressed_df.write.option("parquet.block.size", 1 << 23).parquet(
            folder, compression="zstd"
        )
        stored_df = spark.read.schema(schema).parquet(folder)

        total_bytes, max_block = stored_df.agg(
            zeroifnull(F.sum("n_bytes")), F.max("block")
        ).first()
        new_blocks = range(self.blocks, (max_block or self.blocks) + 1)
        parallelism = spark.sparkContext.defaultParallelism
        index = replace(
            self,
            spark=spark,
            shards=self.shards
            or max(parallelism, math.ceil(total_bytes / TEXT_BYTES_PER_SHARD)),
            blocks=new_blocks.stop,
            text_schema=schema,
            text_folders=(*self.text_folders, folder),
        )
        batches = max(batches, math.ceil(total_bytes / MAX_TEXT_BYTES_PER_BATCH))
        for block_ids in np.array_split(new_blocks, min(batches, len(new_blocks))):
            index = index._insert(
                stored_df.where(
                    col("block").between(int(block_ids[0]), int(block_ids[-1]))
                )
            )
        index = index._store_spans(earlier_scans=len(self.scan_folders))
        if index.home:
            index._write_manifest()
        return index

    def _insert(self, batch_df: DataFrame) -> "SuffixIndex":
        prefix_bytes = self.anchoring.prefix_bytes
        retained_levels = list(self.levels)
        merged_batches = 1
        while retained_levels and retained_levels[-1].batches == merged_batches:
            merged_batches += retained_levels.pop().batches
        level_stores = [level.shards for level in self.levels]

        def merge_shard(rows: pa.Table) -> pa.Table:
            shard = rows["shard"][0].as_py()
            arrays = [
                Entries.from_rows(store.fetch(shard), prefix_bytes)
                for store in level_stores
            ]
            result = scan_shard(
                rows,
                arrays[: len(retained_levels)],
                arrays[len(retained_levels) :],
                prefix_bytes,
            )
            return result.append_column("shard", [np.full(len(result), shard)])

        runs_df = batch_df.select("address", "text").mapInArrow(
            partial(sorted_runs, self.anchoring), from_arrow_schema(ROW_SCHEMA)
        )
        shard_hash = when(_has_kind(RowKind.ENTRY), xxhash64("prefix")).otherwise(
            xxhash64("address")
        )
        # Add a placeholder row per shard so that shards with no new suffixes are still merged.
        all_shards_df = self.spark.range(self.shards, numPartitions=1).toDF("shard")
        scanned_df = (
            runs_df.withColumn("shard", pmod(shard_hash, lit(self.shards)))
            .unionByName(all_shards_df, allowMissingColumns=True)
            .groupBy("shard")
            .applyInArrow(
                merge_shard, from_arrow_schema(ROW_SCHEMA).add("shard", "long")
            )
        )
        new_store = write_partition_store(
            scanned_df, "shard", self._new_folder(self.spark, "suffix-level")
        )
        return replace(
            self,
            levels=(*retained_levels, IndexLevel(merged_batches, new_store)),
            scan_folders=(*self.scan_folders, new_store.folder),
        )

    def _store_spans(self, earlier_scans: int) -> "SuffixIndex":
        """Write the matches from the latest scans, plus the spans found by extending their forks."""
        read_scans = partial(self._read_shelves, from_arrow_schema(ROW_SCHEMA))
        scans_df = read_scans(self.scan_folders[earlier_scans:])
        forks_df = scans_df.where(_has_kind(RowKind.FORK, RowKind.SPILLED_FORK))
        partners_df = scans_df.where(_has_kind(RowKind.PARTNER))
        if earlier_scans:
            spilled_df = read_scans(self.scan_folders[:earlier_scans]).where(
                _has_kind(RowKind.SPILLED_FORK)
            )
            fork_prefixes_df = forks_df.select("prefix").distinct()
            partners_df = partners_df.unionByName(
                salted_join(spilled_df, fork_prefixes_df, ["prefix"], "address")
            )
        candidates_df = forks_df.withColumn("fresh", lit(True)).unionByName(
            partners_df.withColumn("fresh", lit(False))
        )
        matches_df = scans_df.where(_has_kind(RowKind.MATCH)).select(
            "address", col("size").cast("long")
        )
        spans_df = matches_df.unionByName(
            extend_forks(candidates_df, self.texts, self.anchoring)
        )
        span_store = write_partition_store(
            partition_by_block(spans_df),
            "block",
            self._new_folder(self.spark, "suffix-spans"),
        )
        return replace(self, span_folders=(*self.span_folders, span_store.folder))

    def _read_shelves(
        self, schema: StructType | str, folders: Sequence[str]
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _new_folder(self, spark: SparkSession, prefix: str) -> str:
        if self.home:
            return f"{self.home}/{prefix}-{uuid.uuid4().hex}"
        return new_intermediate_path(spark, prefix)

    def _write_manifest(self) -> None:
        manifest = {
            "anchoring": asdict(self.anchoring),
            "shards": self.shards,
            "blocks": self.blocks,
            "text_schema": self.text_schema.jsonValue(),
            "texts": [basename(folder) for folder in self.text_folders],
            "levels": [
                (level.batches, basename(level.shards.folder)) for level in self.levels
            ],
            "scans": [basename(folder) for folder in self.scan_folders],
            "spans": [basename(folder) for folder in self.span_folders],
        }
        path = f"{self.home}/manifests/{len(self.text_folders)}"
        files.write_text(self.spark, path, json.dumps(manifest))


def _has_kind(*kinds: RowKind) -> Column:
    return col("kind").isin([kind.value for kind in kinds])
