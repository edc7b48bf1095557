"""Build a trie of conversation prefixes to measure how much a shared-prefix cache would save.

A conversation can be grafted onto a base conversation, which replaces its first turns with those of
the base. The full text of a grafted conversation is never assembled.

1. Reduce each stored turn to a reference with a hash, and group references into bounded blocks.
2. Split each block of a grafted conversation into two segments: the base's head and its own suffix.
   Compute each segment's hash products independently, then combine them with the product of all
   preceding turns. This gives a fingerprint for every prefix.
3. Group prefixes by fingerprint. A group is collision-free if its members have the same parent and
   equal last turns. Turns with different references are looked up and compared byte by byte. By
   induction, collision-free groups are exactly the trie nodes. On a collision, retry with a new seed.
4. Assign each node to the member with the smallest id, so a conversation owns a contiguous suffix of
   its path. Subtree sums then become sums over a node's members, which avoids iterating level by
   level. One pass over each path computes every member's contribution, and single-member nodes
   need no further aggregation.
"""

from functools import partial
from hashlib import sha256
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from oddsmill.llm.batches import Batches
from oddsmill.llm.homes import select_with_home_partition, iter_partitions_with_messages
from oddsmill.llm.monoid import EMPTY, Monoid, SequenceSummary
from oddsmill.llm.row_streams import Rows, map_rows
from oddsmill.llm.shelf import PartitionStore, check_store_access, write_scratch_store
from oddsmill.llm.turns import assign_turn_positions, normalize_turns, turn_hash
from oddsmill.operators.frames import union_by_name
from oddsmill.operators.series import (
    LAST_SLICE_COL,
    SLICE_COL,
    Series,
    next_non_null,
    previous_non_null,
)
from oddsmill.operators.skew import salted_join
from oddsmill.session import materialize

TURNS_PER_BLOCK = 1024
NUM_SEEDS = 8

_BLOCK_KEY = ["conv_id", "start"]
_REFERENCE_COLUMNS = ("position", "turn_hash", "size", "home")
_SUMMARY_SCHEMA = (
    "conv_id long, start long, length long, n_bytes long, fingerprint binary"
)
_PREFIX_SCHEMA = """
    conv_id long, depth long, fingerprint binary, is_end boolean, n_bytes long, bytes_above long,
    parent binary, turn_hash binary, source_id long, source_position long, home long
"""
_HEADER_COLUMNS = ("owner", "depth", "parent_conv_id", "n_convs")
_SUM_COLUMNS = ("n_children", "n_leaves", "saved_bytes")
_LINK_COLUMNS = ("parent", "source_id", "source_position")


def prefix_trie(
    turns: DataFrame,
    grafts: DataFrame | None = None,
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Return one row per distinct conversation prefix, including the empty prefix.

    `turns` has `conv_id`, `turn`, `role` and `text`. A row (`conv_id`, `base_id`, `n_head`) of
    `grafts` replaces that conversation's first `n_head` turns with up to `n_head` leading stored
    turns of its base. A node's members are the conversations that start with its prefix.

    | Column | Meaning |
    | --- | --- |
    | `conv_id`, `depth` | The smallest member id and the number of turns, which identify the node |
    | `parent_conv_id` | The parent's `conv_id`; null for the root |
    | `n_convs`, `n_children`, `n_leaves` | Counts of members, children, and leaves in the subtree |
    | `saved_bytes` | Subtree sum of the UTF-8 size of each node's last text times (members - 1) |
    | `ends_sha256` | SHA-256 of the sorted, comma-separated ids of the members that end here |
    | `fingerprint`, `parent` | The fingerprints of the node and its parent |
    | `source_id`, `source_position` | A reference to a stored turn equal to the node's last turn |

    Turns are ordered by `turn` (nulls first), then by role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and texts are never truncated. Rows
    with a null `conv_id` are ignored. A conversation that appears only in `grafts`, or ends up with
    no turns, is still a member of the root. A null or negative `n_head` is treated as 0. If a
    conversation has several grafts, the largest `n_head` is used, with ties broken by the largest
    `base_id`. The result is empty if there are no conversations.
    """
    check_store_access(turns.sparkSession)
    stored_turns = select_with_home_partition(
        normalize_turns(turns), "conv_id", "turn", "role", "text"
    )
    for seed in range(NUM_SEEDS):
        hashed_turns = stored_turns.select(
            "*", turn_hash(seed), octet_length("text").alias("size")
        )
        blocks = materialize(_build_blocks(hashed_turns, block_turns), "turn-blocks")
        has_long_convs = not blocks.where(col("start") > 0).isEmpty()
        members = _build_prefix_rows(
            blocks, grafts, block_turns, has_long_convs, Monoid(seed)
        )
        members = materialize(members, "prefixes")
        shared_prefixes = materialize(
            _aggregate_shared_prefixes(members), "shared-prefixes"
        )
        n_collisions, n_ends = shared_prefixes.agg(
            count_if("is_mixed"), zeroifnull(F.sum("n_ends"))
        ).first()
        if n_collisions:
            continue
        paths = materialize(
            _paths(members, shared_prefixes, has_long_convs), "prefix-paths"
        )
        if _last_turns_match(paths, hashed_turns):
            return _build_nodes(paths, n_ends)
    raise RuntimeError(
        f"Different prefixes shared a fingerprint under all {NUM_SEEDS} seeds."
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the full `role` and `text` of each node's last turn to trie nodes built from `turns`.

    Both columns are null for the root and empty where the stored value is null. Existing columns
    with these names are replaced. Only the conversations referenced by the nodes are shuffled.
    Duplicate nodes are preserved, and empty input returns no rows.
    """
    nodes = materialize(nodes.drop("role", "text"), "nodes")
    join_keys = list(_LINK_COLUMNS[1:])
    referenced_ids = nodes.select(col("source_id").alias("conv_id")).distinct()
    referenced_turns = salted_join(
        normalize_turns(turns), referenced_ids, ["conv_id"], salt="turn"
    )
    numbered_turns = assign_turn_positions(
        referenced_turns.select("*", turn_hash()), "role", "text"
    )
    joined = nodes.join(
        numbered_turns.toDF(*join_keys, "role", "text"), join_keys, "left"
    )
    return joined.select(*nodes.columns, "role", "text")


def _build_blocks(hashed_turns: DataFrame, block_turns: int) -> DataFrame:
    """Group each stored conversation's turn references into blocks keyed by their `start` position."""
    start = (col("position") - col("position") % block_turns).alias("start")
    sorted_references = sort_array(collect_list(struct(*_REFERENCE_COLUMNS)))
    numbered_turns = assign_turn_positions(hashed_turns, *_REFERENCE_COLUMNS[1:])
    return numbered_turns.groupBy("conv_id", start).agg(sorted_references.alias("own"))


def _build_prefix_rows(
    blocks: DataFrame,
    grafts: DataFrame | None,
    block_turns: int,
    has_long_convs: bool,
    monoid: Monoid,
) -> DataFrame:
    """Return one row for each prefix of each conversation.

    The blocks of a long conversation stay distributed. Only their hash products are shuffled to one
    partition, where they are combined in order.
    """
    grafted = _apply_grafts(blocks, grafts, block_turns, has_long_convs)
    if has_long_convs:
        grafted = materialize(grafted, "grafted-blocks")
        hash_size_cols = [
            f"{segment}.{name}"
            for segment in ("head", "own")
            for name in _REFERENCE_COLUMNS[1:3]
        ]
        products = map_rows(
            grafted.select(*_BLOCK_KEY, *hash_size_cols),
            partial(_summarize_blocks, monoid),
            _SUMMARY_SCHEMA,
        )
        sorted_products = products.repartition("conv_id").sortWithinPartitions(
            _BLOCK_KEY
        )
        prefix_products = map_rows(
            sorted_products,
            partial(_scan_block_summaries, monoid),
            f"{_SUMMARY_SCHEMA}, is_last boolean",
        )
        with_prefix = grafted.join(prefix_products, _BLOCK_KEY)
    else:
        defaults = EMPTY._asdict() | {"is_last": True}
        with_prefix = grafted.withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )
    head_cols, own_cols = (
        [f"{segment}.{name}" for name in _REFERENCE_COLUMNS]
        for segment in ("head", "own")
    )
    with_prefix = with_prefix.select(
        *_BLOCK_KEY,
        "is_last",
        *SequenceSummary._fields,
        "base_id",
        *head_cols,
        "conv_id",
        *own_cols,
    )
    return map_rows(with_prefix, partial(_expand_prefixes, monoid), _PREFIX_SCHEMA)


def _apply_grafts(
    blocks: DataFrame, grafts: DataFrame | None, block_turns: int, has_long_convs: bool
) -> DataFrame:
    """Split each conversation's blocks into `head` and `own` segments, keeping an empty first block."""
    if grafts is None:
        return blocks.withColumns(
            {"base_id": col("conv_id"), "head": F.slice("own", 1, 0)}
        )
    graft_cols = [col(name).cast("long") for name in ("conv_id", "base_id", "n_head")]
    grafts = grafts.where(isnotnull("conv_id")).select(*graft_cols, expr("0L AS start"))
    own_references = first("own", ignorenulls=True).alias("own")
    n_head = greatest("graft.n_head", lit(0))
    base_id = when(n_head > 0, col("graft.base_id"))
    rows = (
        union_by_name(blocks.where(col("start") == 0), grafts)
        .groupBy(_BLOCK_KEY)
        .agg(F.max(struct("n_head", "base_id")).alias("graft"), own_references)
        .select(*_BLOCK_KEY, base_id.alias("base_id"), n_head.alias("n_head"), "own")
    )
    if has_long_convs:
        rows = materialize(rows, "first-blocks")
        tail_blocks = _build_tail_blocks(rows.drop("start", "own"), blocks, block_turns)
        rows = rows.unionByName(
            tail_blocks.groupBy(*_BLOCK_KEY, "base_id", "n_head").agg(own_references)
        )

    # A conversation without a base joins to its own block, which avoids skew on a null join key.
    lookup_column = {"lender": coalesce("base_id", "conv_id")}
    base_blocks = blocks.toDF("lender", "start", "head")
    join_keys = ["lender", "start"]
    skew_proxy = grafts.withColumns(lookup_column)
    rows = salted_join(
        rows.withColumns(lookup_column),
        base_blocks,
        join_keys,
        "conv_id",
        "left",
        skew_proxy,
    )

    def is_in_head(reference: Column) -> Column:
        return reference["position"] < col("n_head")

    head = when(isnotnull("base_id"), F.filter("head", is_in_head))
    segments = {
        "head": head,
        "own": F.filter("own", lambda reference: ~is_in_head(reference)),
    }
    return rows.select(
        *_BLOCK_KEY,
        "base_id",
        *(coalesce(s, array()).alias(name) for name, s in segments.items()),
    )


def _build_tail_blocks(
    grafts: DataFrame, blocks: DataFrame, block_turns: int
) -> DataFrame:
    """Return all non-first blocks with their graft, plus a row per such block inherited from a base."""
    tail_blocks = blocks.where(col("start") > 0)
    last_starts = tail_blocks.groupBy(col("conv_id").alias("base_id")).agg(
        F.max("start").alias("last")
    )
    n_head, step = col("n_head"), lit(block_turns)
    multi_block_grafts = salted_join(
        grafts.where(n_head > step), last_starts, ["base_id"], salt="conv_id"
    )
    starts = sequence(step, least(n_head - 1, "last"), step)
    return union_by_name(
        salted_join(tail_blocks, grafts, ["conv_id"], salt="start", least_rows=1),
        multi_block_grafts.withColumn("start", explode(starts)),
    )


def _turn_summaries(hashes: list[bytes], sizes: list[int]) -> list[SequenceSummary]:
    return [SequenceSummary(1, size, digest) for digest, size in zip(hashes, sizes)]


def _summarize_blocks(monoid: Monoid, blocks: Rows) -> Rows:
    for conv_id, start, *segments in blocks:
        head, suffix = (
            monoid.product(_turn_summaries(*segment))
            for segment in batched(segments, 2)
        )
        if head.length or suffix.length or not start:
            yield conv_id, start, *monoid.combine(head, suffix)


def _scan_block_summaries(monoid: Monoid, products: Rows) -> Rows:
    """Yield each block with its exclusive prefix product and whether it ends its conversation."""
    for _, blocks in groupby(products, itemgetter(0)):
        acc, pending = EMPTY, None
        for conv_id, start, *product in blocks:
            if pending:
                yield *pending, False
            pending = (conv_id, start, *acc)
            acc = monoid.combine(acc, SequenceSummary(*product))
        yield *pending, True


def _expand_prefixes(monoid: Monoid, blocks: Rows) -> Rows:
    for conv_id, start, is_last, length, n_bytes, fingerprint, *columns in blocks:
        acc = SequenceSummary(length, n_bytes, fingerprint)
        segments = list(batched(columns, 1 + len(_REFERENCE_COLUMNS)))
        end_depth = (
            length + sum(len(positions) for _, positions, *_ in segments)
            if is_last
            else None
        )
        if not start:
            yield conv_id, 0, EMPTY.fingerprint, end_depth == 0, 0, 0, None, None, None, None, None
        for source_id, positions, hashes, sizes, partition_ids in segments:
            local_prefixes = monoid.prefixes(_turn_summaries(hashes, sizes))
            prefixes = [monoid.combine(acc, product) for product in local_prefixes]
            for (parent, node), digest, *location in zip(
                pairwise(prefixes), hashes, positions, partition_ids
            ):
                node_fields = (
                    node.length,
                    node.fingerprint,
                    node.length == end_depth,
                    node.n_bytes,
                )
                yield conv_id, *node_fields, parent.n_bytes, parent.fingerprint, digest, source_id, *location
            acc = prefixes[-1]


def _aggregate_shared_prefixes(members: DataFrame) -> DataFrame:
    """Return one fixed-size summary row for each fingerprint with more than one member."""
    groups = members.groupBy("fingerprint").agg(
        F.min("conv_id").alias("owner"),
        count("*").alias("n_convs"),
        count_if("is_end").alias("n_ends"),
        _has_distinct_values("parent", "turn_hash").alias("is_mixed"),
        _has_distinct_values("source_id", "source_position").alias("needs_proof"),
    )
    return groups.where(col("n_convs") > 1)


def _has_distinct_values(*names: str) -> Column:
    return F.min(struct(*names)) != F.max(struct(*names))


def _paths(
    members: DataFrame, shared_prefixes: DataFrame, has_long_convs: bool
) -> DataFrame:
    """Return each member with its node's header columns and its contribution to the node's sums.

    A member contributes a child if it owns the next node, and a leaf if it owns its final node and
    no conversation continues past it. It also contributes the bytes from this node to the first
    node it owns, since members with smaller ids share those bytes.
    """
    singleton_defaults = {"owner": col("conv_id"), "n_convs": lit(1), "n_ends": lit(1)}
    joined = salted_join(
        members, shared_prefixes.drop("is_mixed"), ["fingerprint"], "conv_id", "left"
    )
    joined = joined.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )

    is_owner = col("owner") == col("conv_id")
    is_end = col("is_end")
    leaf_count = when(
        is_end, (is_owner & (col("n_ends") == col("n_convs"))).cast("long")
    )
    shared_bytes = when(is_owner, col("bytes_above")).when(is_end, col("n_bytes"))
    window_keys = ("conv_id",), ("depth",)
    series = (
        Series.of(joined, *window_keys, members)
        if has_long_convs
        else Series(joined, *window_keys, False)
    )
    paths = series.scan(
        parent_conv_id=previous_non_null(col("owner")),
        owns_next=next_non_null(is_owner.cast("long")),
        leaves_ahead=next_non_null(leaf_count),
        borrowed_ahead=next_non_null(shared_bytes),
    )
    return paths.rows.select(
        *("fingerprint", "conv_id", "is_end", *_HEADER_COLUMNS, *_LINK_COLUMNS),
        zeroifnull("owns_next").alias("n_children"),
        coalesce(leaf_count, "leaves_ahead").alias("n_leaves"),
        (coalesce(shared_bytes, "borrowed_ahead") - col("bytes_above")).alias(
            "saved_bytes"
        ),
        when(col("needs_proof"), struct("home", "turn_hash")).alias("to_compare"),
    )


def _last_turns_match(paths: DataFrame, hashed_turns: DataFrame) -> bool:
    """Check that the members of each node have identical last turns, ruling out hash collisions.

    Members that reference the same stored turn trivially match, so only the other turns are read.
    """
    references = paths.select("to_compare.*").dropna().distinct().repartition("home")
    stored_turns = hashed_turns.select("home", "turn_hash", "role", "text")
    filter_turns = partial(
        _filter_referenced_turns,
        write_scratch_store(references, "home", "turn-references"),
    )
    by_hash = stored_turns.mapInArrow(filter_turns, stored_turns.schema).groupBy(
        "turn_hash"
    )
    return (
        not by_hash.agg(_has_distinct_values("role", "text").alias("collides"))
        .where("collides")
        .count()
    )


def _filter_referenced_turns(wanted: PartitionStore, batches: Batches) -> Batches:
    for rows, hashes in iter_partitions_with_messages(
        batches, wanted, lambda messages: messages["turn_hash"]
    ):
        yield rows.filter(pc.is_in(rows["turn_hash"], hashes))


def _build_nodes(paths: DataFrame, n_shared_ends: int) -> DataFrame:
    """Build one row per node. Only members of shared nodes are shuffled, in a single aggregation."""
    end_id = when(col("is_end"), col("conv_id").cast("string")).otherwise("")
    singleton_nodes = paths.where(col("n_convs") == 1).withColumn(
        "ends_sha256", sha2(end_id, 256)
    )

    shared_members = paths.where(col("n_convs") > 1)
    owner_fields = when(
        col("owner") == col("conv_id"), struct(*_HEADER_COLUMNS, *_LINK_COLUMNS)
    ).alias("own")
    ends = _aggregate_end_ids(shared_members, n_shared_ends)
    first_values = [
        first(name, ignorenulls=True).alias(name) for name in ("own", "ends_sha256")
    ]
    shared_nodes = (
        union_by_name(
            shared_members.select("fingerprint", owner_fields, *_SUM_COLUMNS), ends
        )
        .groupBy("fingerprint")
        .agg(
            *first_values,
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            _join_sorted_ids("end_id"),
        )
        .withColumn("ends_sha256", coalesce("ends_sha256", sha2("end_id", 256)))
        .select("*", "own.*")
    )
    columns = [
        *_HEADER_COLUMNS,
        *_SUM_COLUMNS,
        "ends_sha256",
        "fingerprint",
        *_LINK_COLUMNS,
    ]
    return (
        shared_nodes.select(columns)
        .union(singleton_nodes.select(columns))
        .withColumnRenamed("owner", "conv_id")
    )


def _aggregate_end_ids(members: DataFrame, n_ends: int) -> DataFrame:
    """Return each node's `end_id` rows, or their `ends_sha256` if there are too many for one task.

    Oversized id lists are sorted and serialized as slices in parallel. SHA-256 cannot be
    parallelized, so the slices are then streamed through it in order.
    """
    ends = members.where("is_end").select("fingerprint", col("conv_id").alias("end_id"))
    sliced = Series.of(ends, ["fingerprint"], ["end_id"], total=n_ends)
    if not sliced.has_cuts:
        return ends.withColumn("ends_sha256", lit(None).cast("string"))
    is_split = col(LAST_SLICE_COL) > 0
    slices = (
        sliced.rows.where(is_split)
        .groupBy("fingerprint", SLICE_COL)
        .agg(_join_sorted_ids("end_id"))
    )
    sorted_slices = slices.repartition("fingerprint").sortWithinPartitions(
        "fingerprint", SLICE_COL
    )
    digests = map_rows(
        sorted_slices, _hash_id_slices, "fingerprint binary, ends_sha256 string"
    )
    return union_by_name(sliced.rows.where(~is_split).select(ends.columns), digests)


def _join_sorted_ids(ids: str) -> Column:
    return array_join(sort_array(collect_list(ids)).cast("array<string>"), ",").alias(
        ids
    )


def _hash_id_slices(slices: Rows) -> Rows:
    for fingerprint, node_slices in groupby(slices, itemgetter(0)):
        digest, separator = sha256(), ""
        for *_, ids in node_slices:
            digest.update(f"{separator}{ids}".encode())
            separator = ","
        yield fingerprint, digest.hexdigest()
