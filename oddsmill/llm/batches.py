"""Arrow and NumPy helpers for processing text on executors in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from oddsmill.operators.frames import ensure_min_parallelism

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_BYTES = 1 << 18
# Added to each row's text size, which also caps the number of rows per batch.
_ROW_OVERHEAD_BYTES = 64
# Each row represents a whole text, so duplicate groups are worth splitting into slices this small.
MIN_SLICE_ROWS = 64


def select_texts(docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Select `keep_cols` and `text`, with enough partitions to use all cores."""
    other_cols = [name for name in keep_cols if name != "text"]
    return ensure_min_parallelism(docs.select(*other_cols, col("text").cast("string")))


def map_texts(
    docs: DataFrame,
    kernel: Callable[[list[bytes]], Sequence],
    added_ddl: str,
    keep_cols: Sequence[str] = ("doc_id",),
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply `kernel` to batches of text, returning `keep_cols` plus the columns in `added_ddl`.

    The kernel receives UTF-8 encoded texts, with nulls as empty bytes, and returns one array per
    added column. An added column replaces a passthrough column of the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    base_cols = [name for name in keep_cols if name not in added_schema.names]
    output_cols = [*base_cols, *added_schema.names]
    df = select_texts(docs, base_cols)

    def apply_kernel(batches: Batches) -> Batches:
        for batch in split_batches(batches, max_batch_bytes):
            yield pa.record_batch(
                [*batch.select(base_cols).columns, *kernel(to_utf8_bytes(batch))],
                output_cols,
            )

    return df.mapInArrow(
        apply_kernel,
        StructType([*(df.schema[name] for name in base_cols), *added_schema]),
    )


def split_batches(
    batches: Batches, limit: int = MAX_BATCH_BYTES, column: str = "text"
) -> Batches:
    """Split batches to at most `limit` bytes of `column`. An oversized row gets its own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in bounded_slices(sizes, limit):
            yield batch[row_slice]


def bounded_slices(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`, or of a single oversized item."""
    offsets = sizes_to_offsets(np.asarray(sizes, np.int64) + _ROW_OVERHEAD_BYTES)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_utf8_bytes(
    batch: pa.RecordBatch | pa.Table, column: str = "text"
) -> list[bytes]:
    """Return the column's values as UTF-8 bytes, with nulls as empty bytes."""
    return batch[column].cast(pa.large_binary()).fill_null(b"").to_pylist()


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concatenate_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into one byte array and return it with their offsets."""
    return np.frombuffer(b"".join(texts), np.uint8), sizes_to_offsets(
        [len(text) for text in texts]
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an Arrow array. The inverse of `binary_array`."""
    if not len(values):
        return concatenate_texts([])
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """View each 8-byte sliding window of `data` as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values found in `sorted_values`, using binary search."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
