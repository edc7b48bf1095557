"""SentencePiece encoding and decoding, using a max-plus scan to parallelize long documents.

The best segmentation is the highest-scoring path through the lattice of vocabulary matches. At a
chunk boundary, a path's state is the match that covers the next byte. Encoding has three steps:

1. For each chunk independently, compute a transfer matrix holding the best score from every entry
   state to every exit state.
2. Run an associative scan over the matrices in the max-plus semiring. This gives the best score of
   each state at each boundary, which determines the boundary states of the best path.
3. For each chunk independently, backtrack from its exit state to its entry state.

For a single-chunk document both states are already known, so only the last step is needed.

Rounded addition is not associative, so a scan cannot reproduce it. When `vocabulary.rounds` is
true, each text is encoded sequentially by the task that reads it.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from oddsmill.llm.batches import (
    Batches,
    list_array,
    map_texts,
    split_batches,
    to_utf8_bytes,
)
from oddsmill.llm.rounded_viterbi import RoundedViterbi
from oddsmill.llm.transfer import best_entry_states, transfer_matrix
from oddsmill.llm.viterbi import LONG_RUN_BYTES, best_pieces, relax_short_runs
from oddsmill.llm.vocabulary import NO_PIECE, Vocabulary, get_node_bounds
from oddsmill.session import materialize

CHUNK_BYTES = 1 << 15
_MAX_BATCH_BYTES = 1 << 20
# A chunk is `text[start:stop]`. The other bytes are overlap for pieces that cross its boundaries.
_CHUNK_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32(), "text": pa.binary()})
_TRANSFER_SCHEMA = (
    "document long, chunk int, scores binary, ties binary, overhangs binary"
)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize each row's full text, returning the `keep` columns and the token `ids`.

    Duplicate rows are preserved. Null and empty texts produce no ids. The ids do not depend on
    `chunk_bytes`, even when several segmentations tie. Only texts longer than that are shuffled.
    """
    if chunk_bytes < vocabulary.reach:
        raise ValueError("A chunk must be at least as long as the longest piece.")
    keep = [name for name in keep if name != "ids"]
    if vocabulary.rounds:
        return _encode_sequentially(docs, vocabulary, keep)
    is_long = coalesce(octet_length("text"), lit(0)) > chunk_bytes

    def encode_short_texts(texts: list[bytes]) -> list[pa.Array]:
        return [_find_best_paths(vocabulary, vocabulary.normalise(texts))]

    short_encoded = map_texts(
        docs.where(~is_long),
        encode_short_texts,
        "ids array<int>",
        keep,
        _MAX_BATCH_BYTES,
    )
    long_docs = docs.where(is_long).select(struct(*keep).alias("kept"), "text")
    return short_encoded.unionByName(
        _encode_in_chunks(long_docs, vocabulary, chunk_bytes)
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `ids`, returning the `keep` columns and the decoded `text`.

    Null arrays, null ids and control ids produce no text, and out-of-vocabulary ids decode as the
    unknown token. Invalid UTF-8 becomes U+FFFD. As in SentencePiece, U+2581 decodes to a space.
    """
    processor = vocabulary.processor
    unknown_bytes = processor.decode([vocabulary.unknown_id]).encode()
    id_to_bytes = dict(zip(vocabulary.ids.tolist(), vocabulary.spellings))
    id_to_bytes[vocabulary.unknown_id] = unknown_bytes
    # Hex-encode the lookup table because a piece may be an incomplete UTF-8 character.
    hex_lookup = split(
        lit(",".join(id_to_bytes.get(i, b"").hex() for i in range(len(processor)))), ","
    )
    ids = coalesce("ids", F.array())
    pieces = transform(
        ids,
        lambda i: coalesce(
            get(hex_lookup, i), when(i.isNotNull(), unknown_bytes.hex())
        ),
    )
    text = make_valid_utf8(unhex(array_join(pieces, "")).cast("string"))
    if vocabulary.normalise([b"a"]) == [b" a"]:
        text = regexp_replace(text, r"\A ", "")
    return encoded.select(
        *(name for name in keep if name != "text"), text.alias("text")
    )


def _encode_sequentially(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str]
) -> DataFrame:
    viterbi = RoundedViterbi(vocabulary, partial(_backtrack_run, vocabulary))

    def encode_texts(texts: list[bytes]) -> list[pa.Array]:
        runs_by_text = map(viterbi.summaries, vocabulary.normalise(texts))
        return [
            pa.array(
                [[*chain.from_iterable(runs)] for runs in runs_by_text],
                pa.list_(pa.int32()),
            )
        ]

    return map_texts(docs, encode_texts, "ids array<int>", keep, _MAX_BATCH_BYTES)


def _backtrack_run(vocabulary: Vocabulary, winners: Iterator[int]) -> list[int]:
    """Return the token ids of one run, given the best piece ending at each of its bytes."""
    backpointers = np.fromiter(winners, np.int32)
    ids, end = [], len(backpointers)
    while end:
        piece = backpointers.item(end - 1)
        token_id = vocabulary.ids.item(piece)
        if token_id != vocabulary.unknown_id or ids[-1:] != [token_id]:
            ids.append(token_id)
        end -= vocabulary.lengths.item(piece)
    return ids[::-1]


def _encode_in_chunks(
    docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int
) -> DataFrame:
    def split_texts(texts: list[bytes]) -> list[pa.Array]:
        normalised = vocabulary.normalise(texts)
        chunks = [
            _split_into_chunks(text, chunk_bytes, vocabulary.reach)
            for text in normalised
        ]
        return [pa.array(chunks, pa.list_(_CHUNK_TYPE))]

    # Materialize so that the generated document ids stay stable across task retries.
    chunks = materialize(
        map_texts(
            docs,
            split_texts,
            "parts array<struct<start: int, stop: int, text: binary>>",
            ["kept"],
        )
        .withColumn("document", monotonically_increasing_id())
        .select("document", "kept", posexplode("parts").alias("chunk", "part"))
        .withColumn("kept", when(col("chunk") == 0, col("kept")))
        .select("document", "chunk", "part.*", "kept"),
        "chunks",
    )
    repartitioned = chunks.drop("kept").repartition("document", "chunk")
    boundaries = (
        repartitioned.mapInArrow(
            partial(_compute_transfer_matrices, vocabulary), _TRANSFER_SCHEMA
        )
        .groupBy("document")
        .applyInArrow(
            _resolve_chunk_boundaries, "document long, chunk int, entry long, exit long"
        )
    )
    encoded_chunks = repartitioned.join(boundaries, ["document", "chunk"]).mapInArrow(
        partial(_backtrack_chunks, vocabulary),
        "document long, chunk int, ids array<int>",
    )
    ordered_ids = flatten(sort_array(collect_list(struct("chunk", "ids")))["ids"])
    encoded_docs = encoded_chunks.groupBy("document").agg(ordered_ids.alias("ids"))
    if (unknown_id := vocabulary.unknown_id) in vocabulary.ids:
        collapsed_ids = F.filter(
            "ids",
            lambda x, i: (x != unknown_id) | ~get("ids", i - 1).eqNullSafe(unknown_id),
        )
        encoded_docs = encoded_docs.withColumn("ids", collapsed_ids)
    first_chunks = chunks.where(col("chunk") == 0).select("document", "kept")
    return encoded_docs.join(first_chunks, "document").select("kept.*", "ids")


def _split_into_chunks(
    text: bytes, size: int, overlap: int
) -> list[tuple[int, int, bytes]]:
    chunks = []
    for start in range(0, max(len(text), 1), size):
        context_start = max(start - overlap, 0)
        stop = min(start + size, len(text))
        chunks.append(
            (
                start - context_start,
                stop - context_start,
                text[context_start : stop + overlap],
            )
        )
    return chunks


def _compute_transfer_matrices(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        transfers = [
            transfer_matrix(vocabulary, row["text"], row["start"], row["stop"])
            for row in batch.to_pylist()
        ]
        serialized = [
            [array.astype(float).tobytes() for array in column]
            for column in zip(*transfers)
        ]
        names = ["document", "chunk", "scores", "ties", "overhangs"]
        yield pa.record_batch([batch["document"], batch["chunk"], *serialized], names)


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Return the offsets back from each chunk's start and stop to a node on the document's best path."""
    chunks = chunks.sort_by("chunk")
    overhangs = [np.frombuffer(buffer) for buffer in to_utf8_bytes(chunks, "overhangs")]
    scores, ties = (
        [
            np.frombuffer(buffer).reshape(len(entries), -1)
            for buffer, entries in zip(buffers, overhangs)
        ]
        for buffers in (to_utf8_bytes(chunks, "scores"), to_utf8_bytes(chunks, "ties"))
    )
    entry_offsets = [
        int(offsets[state])
        for offsets, state in zip(overhangs, best_entry_states(scores, ties))
    ]
    columns = [
        chunks["document"],
        chunks["chunk"],
        entry_offsets,
        [*entry_offsets[1:], 0],
    ]
    return pa.table(columns, ["document", "chunk", "entry", "exit"])


def _backtrack_chunks(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        segments = [
            row["text"][row["start"] - row["entry"] : row["stop"] - row["exit"]]
            for row in batch.to_pylist()
        ]
        ids = _find_best_paths(vocabulary, segments)
        yield batch.select(["document", "chunk"]).append_column("ids", ids)


def _find_best_paths(vocabulary: Vocabulary, normalised: list[bytes]) -> pa.ListArray:
    """Return the token ids of each text's best path, using Viterbi decoding vectorized across runs."""
    runs = vocabulary.runs(normalised)
    first_nodes, last_nodes = get_node_bounds(runs.distinct)
    backpointers = np.full(last_nodes.max(initial=0) + 1, NO_PIECE, np.int32)
    for _, ends, pieces in relax_short_runs(vocabulary, runs.distinct):
        backpointers[ends] = pieces
    for run in np.flatnonzero(last_nodes - first_nodes > LONG_RUN_BYTES):
        pieces = best_pieces(vocabulary, runs.distinct[run].as_py())
        backpointers[first_nodes[run] + 1 : last_nodes[run] + 1] = list(pieces)

    is_token_end = np.zeros(len(backpointers), bool)
    nodes = last_nodes
    next_is_unknown = np.zeros(len(last_nodes), bool)
    while len(nodes):
        pieces = backpointers.take(nodes)
        is_unknown = vocabulary.ids.take(pieces) == vocabulary.unknown_id
        is_token_end[nodes] = ~(is_unknown & next_is_unknown)
        nodes = nodes - vocabulary.lengths.take(pieces)
        active = np.flatnonzero(backpointers.take(nodes) >= 0)
        nodes = nodes.take(active)
        next_is_unknown = is_unknown.take(active)

    token_ends = np.flatnonzero(is_token_end)
    ids = vocabulary.ids.take(backpointers.take(token_ends))
    ids_by_run = list_array(
        ids, np.r_[np.searchsorted(token_ends, first_nodes), len(ids)]
    ).take(runs.sequence)
    return list_array(ids_by_run.values, ids_by_run.offsets.to_numpy()[runs.offsets])
