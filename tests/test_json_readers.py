"""Parity tests for the JVM and Python JSON readers, using synthetic, often malformed bodies."""

import json
import random
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from oddsmill.queries.definitions import load_sql_statement
from oddsmill.sources import feeds
from oddsmill.sources.payloads import Feed, build_feed_records, parse_payloads
from oddsmill.sources.schedule import MLB_SCHEDULE
from oddsmill.sources.scoreboard import NFL_SCOREBOARD
from oddsmill.sources.strict_json import parse_json_object, to_text
from tests import bodies
from tests.comparison import assert_matches_sql, to_records
from tests.plain_ingest import PlainIngest
from tests.tables import utc_timestamp, make_df, write_tables

# Each case is (raw JSON, expected text, text parsed as a total, text parsed as a moneyline).
VALUE_CASES = [
    ("7.50", "7.5", 7.5, None),
    ("4.75e1", "47.5", 47.5, None),
    ("-150", "-150", -150.0, -150),
    ("-150.0", "-150.0", -150.0, None),
    ("1E2", "100.0", 100.0, None),
    ("-0", "0", 0.0, 0),
    ("-0.00", "0.0", 0.0, None),
    ("0.00000025", "0.00000025", 2.5e-7, None),
    ("12345678.5", "12345678.5", 12345678.5, None),
    ("0.1000000000000000055", "0.1", 0.1, None),
    ("1" + "0" * 22, "1" + "0" * 22, 1e22, None),
    ("2e23", "2" + "0" * 23 + ".0", 2e23, None),
    ("1e999", "1e999", None, None),
    ('"4.75e1"', "4.75e1", None, None),
    ('" +120 "', " +120 ", 120.0, 120),
    ('"[1]"', "[1]", None, None),
    ('"\\ud800\\u0000\\ud83d\\ude00"', "?\0😀", None, None),
    ("true", "true", None, None),
    ("null", None, None, None),
    ('["x"]', '["x"]', None, None),
    ('{ "b": [7.50, {}], "a": "é\\n" }', '{"b":[7.5,{}],"a":"é\\n"}', None, None),
]
UNRELATED_VALUES = [
    '"[see]"',
    '"{"',
    '" \\u005b"',
    "[[1e5, {}]]",
    "1e999",
    '{"events": "x", "dates": 1}',
]
SPARK_UNSUPPORTED_VALUES = [
    "[" * 1_100 + "]" * 1_100,
    "9" * 1_100,
    '{"twice": 1, "twice": 2}',
]
SAMPLE_BODIES = {MLB_SCHEDULE: bodies.SCHEDULE, NFL_SCOREBOARD: bodies.SCOREBOARD}

parametrize_feeds = pytest.mark.parametrize(
    "feed", SAMPLE_BODIES, ids=lambda feed: feed.name
)


def make_payloads(feed: Feed, texts: list[str]) -> list[dict]:
    metadata = {"feed": feed.name, "fetched_at": utc_timestamp()}
    return [
        metadata | {"payload_id": payload_id, "body": text}
        for payload_id, text in enumerate(texts)
    ]


def read(
    spark, feed: Feed, texts: list[str], only: str | None = None
) -> list[list[dict]]:
    """Return the parsed records for each body. Set `only` to use just one of the feed's readers."""
    if only:
        feed = replace(feed, sections=getattr(feed, only), second_reading=None)
    parsed = parse_payloads(
        make_df(spark, "payloads", make_payloads(feed, texts)), [feed]
    )
    records_by_payload = [[] for _ in texts]
    for row in to_records(build_feed_records(parsed, feed).drop("id", "write_order")):
        records_by_payload[row.pop("payload_id")].append(row)
    return records_by_payload


def is_bad_payload(rows: list[dict]) -> bool:
    return rows[0]["reason"] == "bad_payload"


def add_note_field(body: str, value: str) -> str:
    return body.replace("{", f'{{"note": {value}, ', 1)


def test_readers_parse_quote_values_identically(spark):
    quote = dict.fromkeys(("details", "overUnder", "moneylineHome"), "HERE")
    template = bodies.make_scoreboard(bodies.make_event(odds=[quote]))
    texts = [template.replace('"HERE"', raw_json) for raw_json, *_ in VALUE_CASES]
    actual = read(spark, NFL_SCOREBOARD, texts)
    assert actual == read(spark, NFL_SCOREBOARD, texts, only="second_reading")
    lines = [
        (row["spread_details"], row["over_under"], row["moneyline_home"])
        for (row,) in actual
    ]
    assert lines == [case[1:] for case in VALUE_CASES]


@parametrize_feeds
def test_unrelated_field_does_not_affect_records(spark, feed):
    texts = [
        SAMPLE_BODIES[feed],
        *(
            add_note_field(SAMPLE_BODIES[feed], note)
            for note in UNRELATED_VALUES + SPARK_UNSUPPORTED_VALUES
        ),
    ]
    baseline, *with_note = read(spark, feed, texts)
    assert sum(row["reason"] is None for row in baseline) == 2
    assert with_note == [baseline] * len(with_note)
    rejected_by_jvm = [
        is_bad_payload(rows) for rows in read(spark, feed, texts[1:], only="sections")
    ]
    assert rejected_by_jvm == [False] * len(UNRELATED_VALUES) + [True] * len(
        SPARK_UNSUPPORTED_VALUES
    )


@pytest.mark.parametrize("shape", ["long", "longer", "deep"])
def test_preserves_long_and_deeply_nested_values(spark, shape):
    long_name = {"long": "n" * 10_000_001, "longer": "n" * 20_000_001}.get(shape)
    raw_json = (
        json.dumps(long_name) if long_name else '{"a":[' * 30_000 + "1" + "]}" * 30_000
    )
    schedule = bodies.make_schedule(
        {"games": [bodies.scheduled_game("HERE"), bodies.scheduled_game()]}
    )
    scoreboard = bodies.make_scoreboard(bodies.make_event(odds=[{"details": "HERE"}]))
    ((game, other_game),) = read(
        spark, MLB_SCHEDULE, [schedule.replace('"HERE"', raw_json)]
    )
    ((event,),) = read(spark, NFL_SCOREBOARD, [scoreboard.replace('"HERE"', raw_json)])
    assert [row["reason"] for row in (game, other_game, event)] == [None] * 3
    is_preserved = (
        game["away_team"] == event["spread_details"] == (long_name or raw_json)
    )
    assert is_preserved


def mutated_json(rng: random.Random, value: object, leaf_values: list) -> object:
    """Randomly drop or replace parts of a JSON value and duplicate its list items.

    Replacements for scalars are drawn from `leaf_values`.
    """
    is_container = isinstance(value, dict | list)
    if rng.random() < 0.03:
        container_replacements = [json.dumps(value), [value], {}, [], 5, None]
        return rng.choice(container_replacements if is_container else leaf_values)
    if isinstance(value, dict):
        return {
            k: mutated_json(rng, v, leaf_values)
            for k, v in value.items()
            if rng.random() > 0.02
        }
    return (
        [mutated_json(rng, item, leaf_values) for item in value * 2]
        if is_container
        else value
    )


def generate_bodies(feed: Feed, leaf_values: list) -> list[str]:
    rng, texts = random.Random(11), []
    for _ in range(400):
        text = json.dumps(
            mutated_json(rng, json.loads(SAMPLE_BODIES[feed]), leaf_values)
        )
        offset = rng.randrange(len(text))
        corrupted = [
            text[:offset],
            text + rng.choice(["x", "]", ",1", "{}", " \n"]),
            f"\ufeff{text}",
        ]
        corrupted += [
            text[:offset] + text[offset:].replace(delimiter, "", 1)
            for delimiter in ',"}'
        ]
        text = rng.choice([text] * 24 + corrupted)
        texts.append(
            add_note_field(
                text, rng.choice(UNRELATED_VALUES * 3 + SPARK_UNSUPPORTED_VALUES[1:])
            )
        )
    return texts


@parametrize_feeds
def test_readers_agree_on_fuzzed_bodies(spark, feed):
    rng = random.Random(12)
    texts = generate_bodies(feed, ["HERE", "", None])
    texts = [text.replace('"HERE"', rng.choice(VALUE_CASES)[0]) for text in texts]
    jvm_results, python_results = (
        read(spark, feed, texts, only) for only in ("sections", "second_reading")
    )
    comparable_pairs = [
        pair for pair in zip(jvm_results, python_results) if not is_bad_payload(pair[0])
    ]
    assert len(comparable_pairs) > len(texts) / 2
    for jvm_records, python_records in comparable_pairs:
        assert jvm_records == python_records


@parametrize_feeds
def test_validation_of_fuzzed_records_matches_reference(spark, tmp_path, feed):
    payloads = make_payloads(feed, generate_bodies(feed, ["[x]", "{", " ", "7", None]))
    reference = PlainIngest(write_tables(tmp_path, payloads=payloads))
    assert {row["reason"] for row in reference.rejected} == {
        "bad_payload",
        "missing_field",
    }

    def get_values_with_position(rows: list[dict], column: str) -> list[tuple]:
        return sorted((row["payload_id"], row["pos"], row[column]) for row in rows)

    for feed_variant in (
        feed,
        replace(feed, sections=feed.second_reading, second_reading=None),
    ):
        records_df = build_feed_records(
            parse_payloads(make_df(spark, "payloads", payloads), [feed_variant]),
            feed_variant,
        )
        rejected = to_records(feeds.rejected_records(records_df))
        accepted = to_records(records_df.where(feeds.is_accepted()))
        assert get_values_with_position(rejected, "reason") == get_values_with_position(
            reference.rejected, "reason"
        )
        assert get_values_with_position(
            accepted, "game_id"
        ) == get_values_with_position(reference.accepted, "game_id")


def test_field_errors_report_field_name_and_text(spark):
    quote = {"overUnder": [47.50], "moneylineHome": "EVEN", "moneylineAway": " "}
    scoreboard = bodies.make_scoreboard(
        bodies.make_event(odds=[quote]), bodies.make_event(" ", date="soon")
    )
    games = bodies.scheduled_game(gameDate="TBA"), bodies.scheduled_game(
        officialDate="2025-02-30"
    )
    payloads = make_payloads(NFL_SCOREBOARD, [scoreboard]) * 2
    payloads += make_payloads(
        MLB_SCHEDULE, ["", bodies.make_schedule({"games": games})]
    )[1:]
    errors_df = feeds.field_faults(make_df(spark, "payloads", payloads))
    assert sorted(
        errors_df.select("payload_id", "pos", "field", "text", "rejects").collect()
    ) == [
        (0, 0, "moneylineHome", "EVEN", False),
        (0, 0, "overUnder", "[47.5]", False),
        (0, 1, "away.team.name", " ", True),
        (0, 1, "date", "soon", True),
        (1, 0, "gameDate", "TBA", False),
        (1, 1, "officialDate", "2025-02-30", True),
    ]


def test_field_errors_match_rejected_records_on_fuzzed_bodies(spark, tmp_path):
    leaf_values = ["[x]", "{", " ", "7", None]
    rows = [
        row
        for feed in SAMPLE_BODIES
        for row in make_payloads(feed, generate_bodies(feed, leaf_values))
    ]
    payloads = [row | {"payload_id": payload_id} for payload_id, row in enumerate(rows)]
    data_dir = write_tables(tmp_path, payloads=payloads)
    errors_df = feeds.field_faults(make_df(spark, "payloads", payloads))
    assert_matches_sql(
        errors_df, data_dir, load_sql_statement("field_faults"), query="field_faults"
    )
    rejected = [
        row
        for row in PlainIngest(data_dir).rejected
        if row["reason"] == "missing_field"
    ]
    error_keys = {
        (row["payload_id"], row["pos"])
        for row in to_records(errors_df)
        if row["rejects"]
    }
    assert error_keys == {(row["payload_id"], row["pos"]) for row in rejected}


@given(
    st.recursive(
        st.none() | st.booleans() | st.integers() | st.text(),
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    )
)
def test_to_text_serializes_containers_as_compact_json(value):
    compact_json = json.dumps({"a": value}, separators=(",", ":"), ensure_ascii=False)
    assert (
        to_text(parse_json_object(json.dumps({"a": value}, indent=1))) == compact_json
    )


@given(st.floats(allow_nan=False, allow_infinity=False))
def test_to_text_round_trips_floats_without_exponent(number):
    text = to_text(parse_json_object(f'{{"a": {number:.17e}}}')["a"])
    assert float(text) == number and "e" not in text.lower()
