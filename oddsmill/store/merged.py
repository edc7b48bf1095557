"""Tables with one row per key. The cost of a merge is proportional to the affected partitions."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from oddsmill.operators.frames import union_by_name
from oddsmill.session import run_concurrently
from oddsmill.store.manifest import Manifest
from oddsmill.store.table import DataFrameTransform, Table


@dataclass(frozen=True, kw_only=True)
class MergedTable(Table):
    """A table whose rows are deduplicated by a merge `rule`, such as the latest row per key.

    The rule must be associative and commutative, and rows that it merges must share a partition.
    A merge can then either rewrite the batch's partitions (copy-on-write), or append the batch as
    a pending write and apply the rule at read time (merge-on-read).

    With `rewrite_every` set to 1, which suits batch jobs, every merge rewrites. Streams set it
    higher. A rewrite is then deferred until that many merges have accumulated and the pending
    writes are as large as the rest of the table, so in total the rewrites cost about as much as
    the appends.

    `key` lists the primary key columns. If `load_may_repeat_keys` is set, the first rewrite after
    a load also covers the partitions that were loaded with duplicate keys.
    """

    rule: DataFrameTransform
    key: tuple[str, ...] = ()
    load_may_repeat_keys: bool = False
    rewrite_every: int = 1

    def read(self, key_filter: DataFrameTransform = lambda df: df) -> DataFrame:
        """Return the merged rows. `key_filter` runs before the rule and must select whole keys."""
        return self._rows(self.manifest(), key_filter)

    def append(self, rows: DataFrame, batch_id: str = "") -> None:
        """Append rows as a pending write."""
        self._add(self.manifest(), rows, batch_id, is_pending=True)

    def merge(
        self, rows: DataFrame, batch_id: str = "", among: DataFrame | None = None
    ) -> None:
        """Upsert rows into the table. A streaming batch with a `batch_id` is merged only once.

        If `rows` is expensive to compute, pass a cheaper superset as `among` to determine the
        affected partitions from.
        """
        among = rows if among is None else among
        rows, manifest = self._conform(rows), self.manifest()
        pending = manifest.only(manifest.pending)
        num_merges = sum(write.batches for write in pending.writes) + 1
        is_rewrite_due = (
            2 * pending.size >= manifest.size and num_merges >= self.rewrite_every
        )
        if self.rewrite_every == 1 or is_rewrite_due or not manifest.writes:
            self.rewrite(
                among,
                lambda existing_df: self.rule(existing_df.unionByName(rows)),
                batch_id,
            )
        else:
            self._add(manifest, self.rule(rows), batch_id, is_pending=True)

    def insert(self, rows: DataFrame) -> None:
        """Deduplicate rows with the rule and insert the new keys, without rewriting existing rows.

        Only the keys in the affected partitions are read. They are semi-joined with the batch
        first, so the table is not shuffled if the batch's keys can be broadcast.
        """
        rows = self._conform(rows)
        manifest = self.manifest()
        self._insert(
            manifest, rows, self.layout.parts_of(rows, manifest.buckets), replaced=set()
        )

    def absorb(self, rows: DataFrame, update_keys_df: DataFrame) -> None:
        """Like `merge`, for when only the keys in `update_keys_df` can replace an existing row.

        Only the partitions of those keys are rewritten. The others are handled as in `insert`, in
        the same write, so the commit is still atomic.
        """
        rows, manifest = self._conform(rows), self.manifest()
        if self.rewrite_every > 1 or manifest.pending:
            self.merge(rows)
            return
        lookups = [
            partial(self.layout.parts_of, df, manifest.buckets)
            for df in (rows, update_keys_df)
        ]
        affected, replaced = run_concurrently(self.spark, *lookups)
        if affected - replaced:
            self._insert(manifest, rows, affected - replaced, replaced)
        elif replaced:
            self._rewrite(
                manifest,
                replaced,
                lambda existing_df: self.rule(existing_df.unionByName(rows)),
            )

    def rewrite(
        self, affected_df: DataFrame, merge_fn: DataFrameTransform, batch_id: str = ""
    ) -> None:
        """Rewrite the partitions that `affected_df` belongs to, and merge any pending writes.

        `merge_fn` takes the existing, unmerged rows of those partitions and returns merged rows.
        """
        manifest = self.manifest()
        if manifest.holds(batch_id):
            return
        source_dfs = [affected_df]
        if manifest.pending:
            source_dfs.append(self._scan(manifest.only(manifest.pending)))
        if (
            self.load_may_repeat_keys
            and manifest.writes
            and manifest.writes[0] in manifest.loaded
        ):
            keys_df = (
                self._scan(manifest.only(manifest.loaded)).select(*self.key).dropna()
            )
            source_dfs.append(
                keys_df.groupBy(*self.key).count().where(col("count") > 1)
            )
        affected_df = union_by_name(*source_dfs).withColumns(dict(self.derived))
        if partition_ids := self.layout.parts_of(affected_df, manifest.buckets):
            self._rewrite(manifest, partition_ids, merge_fn, batch_id)

    def _insert(
        self,
        manifest: Manifest,
        rows: DataFrame,
        insert_only: set[int],
        replaced: set[int],
    ) -> None:
        """Insert new keys into the `insert_only` partitions and upsert into the `replaced` ones."""
        key_cols = list(self.key)
        existing_keys_df = self._scan(manifest, insert_only).select(key_cols)
        matched_keys_df = existing_keys_df.join(
            rows.select(key_cols).distinct(), key_cols, "left_semi"
        )
        rows = self.rule(rows).join(matched_keys_df, key_cols, "left_anti")
        if replaced:
            rows = self.rule(self._scan(manifest, replaced).unionByName(rows))
        remaining_writes = [
            *filter(None, (write.without(replaced) for write in manifest.writes))
        ]
        self._add(manifest.only(remaining_writes), rows, "", is_pending=False)

        # Appends are compacted geometrically, so the largest write tracks the table size.
        manifest = self.manifest()
        max_write_bytes = max(write.size for write in manifest.writes)
        if self.layout.buckets_for(self.spark, max_write_bytes // 2) > manifest.buckets:
            self._gather(manifest, manifest.writes)

    def _rows(
        self, manifest: Manifest, key_filter: DataFrameTransform = lambda df: df
    ) -> DataFrame:
        df = key_filter(self._scan(manifest))
        return self.rule(df).select(self.schema.names) if manifest.pending else df
