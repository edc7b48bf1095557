"""Test line deduplication against an in-memory reference. All texts are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from oddsmill.llm import line_dedup, queries
from oddsmill.llm.bitmaps import keep_bitmap, kept_items
from oddsmill.llm.line_dedup import LineDedupRule, keep_bitmaps, remove_shared_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    make_documents_df,
    generate_text,
)
from tests.tables import settings

BOILERPLATE_LINE = "All rights are reserved here."
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def reference_line_dedup(rows: list[tuple], rule: LineDedupRule) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    def rank(doc_id: int | None) -> float:
        return (-1 if rule.largest_id_first else 1) * (
            -float("inf") if doc_id is None else doc_id
        )

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    occurrences_by_key = defaultdict(set)
    for doc_id, lines in doc_lines:
        for position, line in enumerate(lines):
            occurrences_by_key[normalize_line(line)].add((rank(doc_id), position))
    first_occurrences = {
        key: min(occurrences)
        for key, occurrences in occurrences_by_key.items()
        if len(key) >= rule.least_chars
        and len(dict(occurrences)) >= rule.least_documents
    }

    def should_keep(doc_id: int | None, position: int, line: str) -> bool:
        first_rank, first_position = first_occurrences.get(
            normalize_line(line), (rank(doc_id), position)
        )
        return first_rank == rank(doc_id) and (
            position == first_position or not rule.keep_once
        )

    return [
        (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        for doc_id, lines in doc_lines
        for kept_lines in [
            [line for i, line in enumerate(lines) if should_keep(doc_id, i, line)]
        ]
    ]


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(5)
    lines = [
        *(generate_text(seed, rng.randint(3, 9)) for seed in range(150)),
        *[
            BOILERPLATE_LINE,
            f"\t{BOILERPLATE_LINE.upper()} \r",
            f"\xa0{BOILERPLATE_LINE}",
            "",
            " ",
        ]
        * 8,
        *("é" * 19, "é" * 20, "É" * 20, "😀" * 19, "😀" * 20, f"  {'x' * 19}  "),
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for n in range(-20, 100)
    ]
    rows += [(200 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, BOILERPLATE_LINE),
        (None, f"other\n{BOILERPLATE_LINE}"),
        (7, "same id\n" + lines[0]),
        *rows[:9] * 3,
    ]
    return [
        *rows,
        (300, "\n".join([BOILERPLATE_LINE, *lines] * 60)),
        (301, f"{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}\n"),
    ]


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupRule(),
        LineDedupRule(0, 1, largest_id_first=False, keep_once=True),
        LineDedupRule(5, 6, False),
    ],
    ids=["default", "first_occurrence", "smallest_id"],
)
def test_line_dedup_matches_reference(spark, rule):
    rows = make_edge_case_rows()
    with settings(spark, MANY_PARTITIONS_CONF):
        deduped_df = remove_shared_lines(
            make_documents_df(spark, rows), rule, rows_per_home=7
        )
        assert_rows_equal(
            deduped_df.drop("keep_bitmap"), reference_line_dedup(rows, rule)
        )


def test_query_matches_sql(spark, sample_dir, assert_matches_sql):
    result_df = queries.line_dedup(spark, sample_dir)
    assert_matches_sql(result_df, queries.DUPLICATE_LINES_SQL)
    assert not result_df.where("n_dropped > 0").isEmpty()


def test_keep_bitmaps_reproduce_deduplicated_texts(spark):
    rows = [
        (n, f"{generate_text(n, 9)}\n{BOILERPLATE_LINE}\n{generate_text(-n, 9)}")
        for n in range(1, 5)
    ]
    bitmaps = dict(
        keep_bitmaps(make_documents_df(spark, rows)).drop("text_hash").collect()
    )
    assert bitmaps.keys() == {1, 2, 3}
    deduped_texts = [
        "\n".join(kept_items(text.split("\n"), bitmaps.get(n, b""))) for n, text in rows
    ]
    assert deduped_texts == [
        text for *_, text in reference_line_dedup(rows, LineDedupRule())
    ]


def test_line_in_every_document_causes_no_skew_or_text_shuffle(
    spark, tmp_path, monkeypatch
):
    num_docs, max_partition_sizes = 4_000, []
    rows = [(n, f"{BOILERPLATE_LINE}\nshort") for n in range(num_docs)]
    parallelism = spark.sparkContext.defaultParallelism
    make_documents_df(spark, rows).repartition(parallelism).write.parquet(
        str(tmp_path / "docs")
    )
    original_map_rows = line_dedup.map_rows

    def spy_map_rows(partitioned_df, *args):
        assert "text" not in partitioned_df.columns
        max_partition_sizes.append(max(partitioned_df.rdd.glom().map(len).collect()))
        return original_map_rows(partitioned_df, *args)

    monkeypatch.setattr(line_dedup, "map_rows", spy_map_rows)
    with settings(spark, MANY_PARTITIONS_CONF):
        docs_df = spark.read.parquet(str(tmp_path / "docs"))
        deduped_df = remove_shared_lines(
            docs_df, keep=["doc_id", "home"], rows_per_home=20
        )
        assert (
            "Exchange" not in deduped_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_rows_equal(
            deduped_df.where("n_dropped = 0").select("doc_id", "home"),
            [(num_docs - 1, "x")],
        )
    assert max(max_partition_sizes) < num_docs / 6


def test_empty_input_returns_no_rows(spark):
    assert remove_shared_lines(make_documents_df(spark, [])).collect() == []


@given(st.lists(st.integers(0, 20) | st.integers(0, 40_000)))
def test_bitmaps_round_trip(dropped_indices):
    items = range(40_001)
    assert set(items) - set(
        kept_items(items, keep_bitmap(sorted(dropped_indices)))
    ) == set(dropped_indices)


def test_bitmap_encodes_contiguous_run_compactly():
    assert len(keep_bitmap(range(1_000, 900_000))) == 5
