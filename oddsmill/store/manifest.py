"""Manifest files that list a table's data directories. Each commit writes a new version."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import SparkSession

from oddsmill import files


class OutdatedTableLayoutError(Exception):
    """Raised when a table uses the storage layout of an earlier version of this library."""


class Write(NamedTuple):
    """A manifest entry: a data directory under the table, or external files if `schema` is set."""

    folder: str
    size: int
    # The number of appended batches it contains, and whether it must be merged on read.
    batches: int = 0
    is_pending: bool = False
    # Ids of the partitions it overwrote, if any, and of those superseded by later writes.
    parts: Sequence[int] = ()
    retired: Sequence[int] = ()
    schema: dict | None = None

    @property
    def name(self) -> str:
        """The write's unique id, taken from its directory name."""
        return self.folder.removeprefix("write=")

    def without(self, partition_ids: set[int]) -> "Write | None":
        """Return a copy with these partitions superseded, or None if it is known to have no others."""
        superseded_ids = {
            *self.retired,
            *(partition_ids.intersection(self.parts) if self.parts else partition_ids),
        }
        is_fully_superseded = self.parts and superseded_ids == set(self.parts)
        return (
            None
            if is_fully_superseded
            else self._replace(retired=sorted(superseded_ids))
        )


@dataclass(frozen=True)
class Manifest:
    """The metadata of one table version.

    `writes` lists the active writes, oldest first, and `loaded` those of the last full load.
    `last_batches` maps each stream id to its last committed batch id.
    """

    version: int = 0
    writes: tuple[Write, ...] = ()
    loaded: tuple[Write, ...] = ()
    last_batches: dict[str, str] = field(default_factory=dict)
    buckets: int = 1

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Manifest":
        """Read the latest manifest of the table at `path`, or return an empty one if none exists."""
        version = files.count_numbered_files(spark, f"{path}/_manifests")
        if not version:
            return cls()
        metadata = json.loads(files.read_text(spark, f"{path}/_manifests/{version}"))
        if "buckets" not in metadata:
            raise OutdatedTableLayoutError(
                f"Export {path} with the version that wrote it, and import that."
            )
        parsed_writes = {
            key: tuple(Write(*write) for write in metadata[key])
            for key in ("writes", "loaded")
        }
        return cls(**metadata | parsed_writes)

    @property
    def size(self) -> int:
        """The total size of the active writes in bytes, including their superseded partitions."""
        return sum(write.size for write in self.writes)

    @property
    def pending(self) -> list[Write]:
        """The writes that must be merged on read."""
        return [write for write in self.writes if write.is_pending]

    def only(self, writes: Sequence[Write]) -> "Manifest":
        """Return a copy of the manifest with only the given writes."""
        return replace(self, writes=tuple(writes))

    def holds(self, batch_id: str) -> bool:
        """Return whether this is a stream's last committed batch, the only one that can be replayed."""
        return batch_id in self.last_batches.values()

    def save_as_next(
        self, spark: SparkSession, path: str, batch_id: str = ""
    ) -> "Manifest":
        """Commit this manifest as the next version. `batch_id` has the form `<stream id>-<number>`."""
        batch_entry = {batch_id.rpartition("-")[0]: batch_id} if batch_id else {}
        committed = replace(
            self, version=self.version + 1, last_batches=self.last_batches | batch_entry
        )
        files.write_text(
            spark,
            f"{path}/_manifests/{committed.version}",
            json.dumps(asdict(committed)),
        )
        return committed
