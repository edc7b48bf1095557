"""Exact deduplication by exchanging compressed fingerprints (Sanders, Schlag and Müller, 2013).

1. Each partition sorts short fingerprints of its texts and sends each range, Golomb-coded, to the
   reducer that owns that range.
2. The reducer responds to each message with a bitmap of the fingerprints it saw more than once.
3. Each partition reads its bitmaps. Unflagged texts are unique and are never shuffled.
4. Only the flagged texts (duplicate candidates) are shuffled and compared byte by byte.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, struct

from oddsmill.llm import golomb
from oddsmill.llm.batches import (
    MIN_SLICE_ROWS,
    Batches,
    isin_sorted,
    is_duplicated,
    sizes_to_offsets,
    is_run_start,
    select_texts,
    split_batches,
    to_utf8_bytes,
)
from oddsmill.llm.shelf import PartitionStore, check_store_access, write_scratch_store
from oddsmill.operators.skew import salted_join
from oddsmill.session import materialize

WHITESPACE = b" \t\n\x0b\x0c\r"
FINGERPRINTS_PER_REDUCER = 4_000_000
_MAX_BATCH_BYTES = 1 << 22


def exact_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
    empty. Each group keeps the text with the most code points, breaking ties by smallest doc_id
    (nulls last). Repeated input rows are each counted and returned. Empty input returns no rows.
    About one unique text in 2 ** `spare_bits` is a false positive, which is shuffled unnecessarily
    but does not affect the result.
    """
    check_store_access(docs.sparkSession)
    texts_df = select_texts(docs)
    num_docs = docs.count()
    bits = min(max(num_docs.bit_length() + spare_bits, 1), 62)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    owners = max(parallelism, num_docs // FINGERPRINTS_PER_REDUCER + 1)
    responses_df = (
        texts_df.mapInArrow(
            partial(_encode_fingerprint_messages, bits, owners),
            "sender int, owner long, message binary",
        )
        .groupBy("owner")
        .applyInArrow(
            _flag_duplicate_fingerprints,
            "sender int, owner long, message binary, bitmap binary",
        )
    )
    response_store = write_scratch_store(
        responses_df.repartition("sender"), "sender", "bitmaps"
    )
    screened_df = materialize(
        texts_df.mapInArrow(
            lambda batches: _screen_duplicate_candidates(
                bits, response_store, TaskContext.get().partitionId(), batches
            ),
            f"doc_id {dict(texts_df.dtypes)['doc_id']}, n_chars int, digest binary, suspect binary",
        ),
        "screened",
    )
    unique_df = screened_df.where(col("suspect").isNull()).select(
        "doc_id", "digest", col("doc_id").alias("keep_id"), lit(1).alias("group_size")
    )
    return unique_df.unionByName(
        _verify(screened_df.where(col("suspect").isNotNull()))
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _verify(suspects: DataFrame) -> DataFrame:
    """Group duplicate candidates by their bytes and join each row to its group.

    Partial aggregation means each task shuffles a group's text only once. Unless the grouping
    reveals a digest collision, the digest alone is used as the join key.
    """
    keep_order = struct(-col("n_chars"), col("doc_id").isNull(), "doc_id")
    key_cols = ["digest", "suspect"]
    groups_df = suspects.groupBy(key_cols).agg(
        F.min(keep_order)["doc_id"].alias("keep_id"), count("*").alias("group_size")
    )
    digest_groups_df = materialize(groups_df.drop("suspect"), "groups")
    if digest_groups_df.groupBy("digest").count().where(col("count") > 1).isEmpty():
        key_cols, groups_df = ["digest"], digest_groups_df
    matched_df = salted_join(
        suspects, groups_df, key_cols, salt="doc_id", least_rows=MIN_SLICE_ROWS
    )
    return matched_df.select("doc_id", "digest", "keep_id", "group_size")


def _summarise(
    batch: pa.RecordBatch, bits: int
) -> tuple[list[bytes], list[bytes], np.ndarray]:
    """Return whitespace-free texts, their SHA-256 digests and each digest's first `bits` bits."""
    normalized_texts = [
        text.translate(None, WHITESPACE) for text in to_utf8_bytes(batch)
    ]
    digests = [hashlib.sha256(text).digest() for text in normalized_texts]
    prefixes = np.frombuffer(b"".join(digests), ">u8")[::4]
    return normalized_texts, digests, (prefixes >> (64 - bits)).astype(np.int64)


def _encode_fingerprint_messages(bits: int, owners: int, batches: Batches) -> Batches:
    """Encode one message per reducer, keyed by the start of the reducer's fingerprint range."""
    batch_fingerprints = [
        _summarise(batch, bits)[2] for batch in split_batches(batches, _MAX_BATCH_BYTES)
    ]
    if not batch_fingerprints:
        return
    distinct, counts = np.unique(np.concatenate(batch_fingerprints), return_counts=True)
    # Two copies are enough to signal a duplicate, however many the partition holds.
    fingerprints = np.repeat(distinct, np.minimum(counts, 2))
    range_offsets = fingerprints % ((1 << bits) // owners + 1)
    starts = np.flatnonzero(is_run_start(fingerprints - range_offsets))
    yield pa.record_batch(
        {
            "sender": np.full(len(starts), TaskContext.get().partitionId(), np.int32),
            "owner": (fingerprints - range_offsets)[starts],
            "message": [
                golomb.encode(part) for part in np.split(range_offsets, starts[1:])
            ],
        }
    )


def _flag_duplicate_fingerprints(messages: pa.Table) -> pa.Table:
    """Add a duplicate bitmap to each message. Senders are stateless, so messages are echoed back."""
    decoded = [golomb.decode(message) for message in messages["message"].to_pylist()]
    split_points = sizes_to_offsets([len(part) for part in decoded])[1:-1]
    duplicate_flags = np.split(is_duplicated(np.concatenate(decoded)), split_points)
    return messages.append_column(
        "bitmap", [[np.packbits(part).tobytes() for part in duplicate_flags]]
    )


def _screen_duplicate_candidates(
    bits: int, response_store: PartitionStore, partition_id: int, batches: Batches
) -> Batches:
    """Keep the text of every row that the reducers did not confirm as unique.

    A row that was not in this partition during the first pass is therefore a candidate, so the
    result stays correct if Spark partitions the rows differently in the second pass.
    """
    unflagged = [np.empty(0, np.int64)]
    for response in response_store.fetch(partition_id).to_pylist():
        sent_fingerprints = golomb.decode(response["message"]) + response["owner"]
        duplicate_flags = np.unpackbits(
            np.frombuffer(response["bitmap"], np.uint8), count=len(sent_fingerprints)
        )
        unflagged.append(sent_fingerprints[duplicate_flags == 0])
    unique_fingerprints = np.sort(np.concatenate(unflagged))
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        normalized_texts, digests, fingerprints = _summarise(batch, bits)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_chars": pc.utf8_length(batch["text"]).fill_null(0).cast(pa.int32()),
                "digest": digests,
                "suspect": pa.array(
                    normalized_texts,
                    pa.binary(),
                    mask=isin_sorted(fingerprints, unique_fingerprints),
                ),
            }
        )
