"""Exact substring deduplication (Lee et al., 2022) using a suffix index.

The index detects repeated substrings as documents are added and stores their spans. Removing them
then takes a single pass over the stored texts, with no comparisons and no shuffle of the text.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from oddsmill.llm.addresses import merge_spans, iter_batches_with_messages
from oddsmill.llm.anchors import AnchorConfig
from oddsmill.llm.batches import Batches, list_array, sizes_to_offsets, to_utf8_bytes
from oddsmill.llm.shelf import PartitionStore
from oddsmill.llm.suffix_index import SuffixIndex


def remove_repeats(
    docs: DataFrame,
    anchoring: AnchorConfig = AnchorConfig(),
    keep: Sequence[str] = ("doc_id",),
    batches: int = 4,
    whole_characters: bool = False,
) -> DataFrame:
    """Index `docs` in `batches` batches and apply `remove_repeated_spans` to that index."""
    return remove_repeated_spans(
        SuffixIndex(anchoring).add(docs, keep, batches), whole_characters
    )


def remove_repeated_spans(
    index: SuffixIndex, whole_characters: bool = False
) -> DataFrame:
    """Return the passthrough columns, `n_bytes`, `spans` and `remainder` for every indexed row.

    A byte of UTF-8 text is removed if it lies in a substring of `match_bytes` bytes that also
    occurs at another position, in the same text or another, regardless of batch order. `spans`
    holds the maximal removed ranges as [`start`, `stop`), and `remainder` holds the other bytes.
    `whole_characters` widens the spans to character boundaries so that the remainder is valid
    UTF-8. Null text is treated as empty. Ids are ignored, so duplicate rows count as repeats. An
    empty table gives no rows. Raises `ValueError` if no table has been added to the index, since
    the output schema is then unknown.
    """
    if not index.text_folders:
        raise ValueError("Add documents to the index first.")
    texts, spans = index.texts, index.spans_by_block()
    result_ddl = (
        "n_bytes long, spans array<struct<start: long, stop: long>>, remainder binary"
    )
    schema = StructType([texts.schema["kept"], *StructType.fromDDL(result_ddl)])
    deduped = texts.mapInArrow(partial(_remove_spans, spans, whole_characters), schema)
    keep_cols = [
        name for name in schema["kept"].dataType.names if name not in schema.names[1:]
    ]
    return deduped.select(
        *(col("kept")[name].alias(name) for name in keep_cols), *schema.names[1:]
    )


def _align_to_char_boundary(text: bytes, position: int, step: int) -> int:
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += step
    return position


def _remove_spans(
    spans: PartitionStore, whole_characters: bool, batches: Batches
) -> Batches:
    for batch, batch_spans in iter_batches_with_messages(spans, batches):
        texts = to_utf8_bytes(batch)
        bases = batch["address"].to_numpy()
        addresses = batch_spans["address"].to_numpy()
        sizes = batch_spans["size"].to_numpy()
        low, high = addresses.searchsorted([bases, bases + batch["n_bytes"].to_numpy()])
        span_counts = np.zeros(len(batch), np.int64)
        span_bounds = [np.empty((2, 0), np.int64)]
        for row in np.flatnonzero(low < high):
            text, span_slice = texts[row], slice(low[row], high[row])
            starts = addresses[span_slice] - bases[row]
            starts, stops = merge_spans(starts, starts + sizes[span_slice])
            if whole_characters:
                starts, stops = merge_spans(
                    np.array(
                        [_align_to_char_boundary(text, start, -1) for start in starts]
                    ),
                    np.array(
                        [_align_to_char_boundary(text, stop, 1) for stop in stops]
                    ),
                )
            texts[row] = b"".join(
                text[a:b] for a, b in zip([0, *stops], [*starts, len(text)])
            )
            span_counts[row] = len(starts)
            span_bounds.append(np.stack([starts, stops]))
        removed = pa.StructArray.from_arrays(
            np.concatenate(span_bounds, axis=1), ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "kept": batch["kept"],
                "n_bytes": batch["n_bytes"],
                "spans": list_array(removed, sizes_to_offsets(span_counts)),
                "remainder": texts,
            }
        )
