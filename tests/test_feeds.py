"""Tests for each feed parser against hand-computed results. All payloads are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from oddsmill.functions.lineage import record_id
from oddsmill.schemas import LINE_COLS, PITCHER_COLS
from oddsmill.sources import (
    cleaning,
    feeds,
    leaderboard,
    pages,
    schedule,
    scoreboard,
    sportsbook,
)
from oddsmill.sources.fields import count_fields
from oddsmill.sources.strict_json import parse_json_object
from tests import bodies
from tests.plain_ingest import PageParser
from tests.tables import utc_timestamp, make_df


@pytest.fixture
def capture(spark):
    def make_payloads_df(feed: str, body: str):
        row = {
            "payload_id": 1,
            "feed": feed,
            "fetched_at": utc_timestamp("2025-09-05 01:00"),
            "body": body,
        }
        return make_df(spark, "payloads", [row, row])

    return make_payloads_df


def values(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.orderBy("pos").select(*columns).collect()]


def test_extracts_schedule_games(capture):
    games_df = schedule.schedule_games(capture("mlb_schedule", bodies.SCHEDULE))
    assert values(games_df, "game_id", "game_date", *PITCHER_COLS, "status") == [
        (
            "Alder Owls@Birch Foxes 11:35AM",
            "SUN AUG 03",
            "Sam Reed",
            "TBD",
            "Scheduled",
        ),
        ("Cedar Elks@Dune Hares TBD", "SUN AUG 03", None, None, "Unknown"),
    ]


def test_extracts_scoreboard_games_and_odds(capture):
    payloads_df = capture("nfl_scoreboard", bodies.SCOREBOARD)
    assert values(
        scoreboard.extract_scoreboard_games(payloads_df), "game_id", "game_date"
    ) == [
        ("Owls@Foxes 6:20PM", "2025-09-04"),
        ("Elks@Hares 11:00AM", "2025-12-07"),
    ]
    assert values(scoreboard.scoreboard_odds(payloads_df), "provider", *LINE_COLS) == [
        (scoreboard.DEFAULT_PROVIDER, "BIR -7", 47.5, -300, None)
    ]


def test_nfl_sportsbook_game_key_matches_scoreboard(capture):
    quotes_df = sportsbook.sportsbook_nfl_quotes(
        capture("nfl_sportsbook", bodies.SPORTSBOOK)
    )
    assert values(quotes_df, "game_id", "game_date", *LINE_COLS) == [
        ("Owls@Foxes 6:20PM", "TODAY", "+7 | 47.5", 47.5, -310, 250)
    ]


def test_mlb_sportsbook_resolves_today_in_local_time(capture):
    quotes_df = sportsbook.extract_sportsbook_mlb_quotes(
        capture("mlb_sportsbook", bodies.SPORTSBOOK)
    )
    assert values(quotes_df, "game_id", "game_date", *LINE_COLS, *PITCHER_COLS) == [
        (
            "ALD Owls@BIR Foxes 6:20 pm",
            "THU SEP 04",
            None,
            47.5,
            -310,
            250,
            "Sam Reed",
            None,
        )
    ]


def test_game_key_can_include_date(capture):
    quotes_df = sportsbook.sportsbook_nfl_quotes(
        capture("nfl_sportsbook", bodies.SPORTSBOOK)
    )
    keyed_df = cleaning.add_game_key(quotes_df, with_date=True)
    assert values(keyed_df, "game_id") == [("Owls@Foxes 6:20PM 2025-09-04",)]


def test_extra_row_misaligns_subsequent_pairs(capture):
    page = bodies.make_odds_table(
        None, "<tr></tr>", *[bodies.AWAY_ROW, bodies.HOME_ROW] * 2
    )
    records_df = feeds.extract_records(
        capture("nfl_sportsbook", page), "nfl_sportsbook"
    )
    assert values(records_df.where("reason IS NULL"), "game_id") == [
        ("Foxes@Owls TBD",)
    ]
    assert values(feeds.rejected_records(records_df), "pos", "reason") == [
        (0, "missing_team"),
        (4, "unpaired_row"),
    ]
    assert tuple(
        feeds.aggregate_counts_by_feed(feeds.compute_ingest_counts(records_df)).first()[
            1:
        ]
    ) == (1, 1, 5, 1)


def test_extracts_leaderboard_rows(capture):
    stats = ["2025", "412", "12.0", *"123456", "25%", "25", ".312", "--"]
    rows = [
        bodies.make_batter_row("<a>Reed, Sam</a> (R)", *stats, cells=n)
        for n in (28, 29)
    ]
    batters_df = leaderboard.extract_leaderboard_rows(
        capture("mlb_leaderboard", bodies.make_stats_table(*rows))
    )
    stat_cols = (
        "at_bats",
        "plate_appearances",
        "strikeout_rate",
        "walk_rate",
        "batting_avg",
        "slg",
    )
    assert values(batters_df, "pos", "player_name", *stat_cols) == [
        (1, "Reed, Sam", 412, None, 0.25, 0.25, 0.312, None)
    ]


def test_parses_cells_and_rows_without_end_tags():
    (table,) = pages.extract_stats_table(
        "<table><thead><tr><th>A<tbody><tr><td>1<td>2<tr><td>3"
    )
    assert [row["cells"] for row in table["records"]] == [["1", "2"], ["3"]]


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "<script>", "<i></b>", "<", "&#", "9"]
)
def test_handles_long_runs_of_malformed_markup(piece):
    assert pages.extract_odds_tables("<p>&#" + piece * 100_000) == []


@pytest.mark.parametrize("ends", ["</select></td>", ""], ids=["closed", "left_open"])
def test_unclosed_option_tags_do_not_affect_rows(ends):
    row_with_options = bodies.AWAY_ROW.replace(
        "</td>", f"<select>{'<option>1' * 10_000}{ends}"
    )
    expected, actual = (
        pages.extract_odds_tables(
            bodies.make_odds_table(None, away_row, bodies.HOME_ROW, bodies.AWAY_ROW)
        )
        for away_row in (bodies.AWAY_ROW, row_with_options)
    )
    assert actual == expected


def test_unclosed_list_items_do_not_affect_rows():
    decoy_table, target_table = (
        bodies.make_stats_table(bodies.make_batter_row(name))
        for name in ("Decoy", "Reed, Sam")
    )
    div_without_table = f'<div id="sortable_stats"><ul>{"<li>x" * 10_000}</ul></div>'
    page = f'{div_without_table}{decoy_table}<div class="table-savant">{target_table}</div>'
    assert pages.extract_stats_table(page) == pages.extract_stats_table(target_table)


def test_oversized_entity_does_not_affect_surrounding_text():
    page = pages.parse_page(f"<p>&amp; &#{'9' * 5000}; &#{'0' * 5000}65; &#0;")
    assert (
        "".join(page.itertext())
        == "& \N{REPLACEMENT CHARACTER} A \N{REPLACEMENT CHARACTER}"
    )


OVERSIZED_JSON_VALUES = {
    "deep": "[" * 1_100 + "]" * 1_100,
    "deeper": '{"a":' * 50_000 + "1" + "}" * 50_000,
    "long_number": "9" * 1_100,
    "long_key": json.dumps({"k" * 60_000: 1}),
}


@pytest.mark.parametrize("kind", OVERSIZED_JSON_VALUES)
def test_oversized_json_value_does_not_affect_other_values(capture, kind):
    events = (
        bodies.make_event(odds=[{"overUnder": 47.5}]),
        "HERE",
        bodies.make_event("Elks", extra="HERE"),
    )
    body = bodies.make_scoreboard(*events).replace(
        '"HERE"', OVERSIZED_JSON_VALUES[kind]
    )
    records_df = feeds.extract_records(
        capture("nfl_scoreboard", body), "nfl_scoreboard"
    )
    assert values(records_df, "away_team", "over_under", "reason") == [
        ("Alder Owls", 47.5, None),
        (None, None, "missing_field"),
        ("Elks", None, None),
    ]


def test_profiles_deeply_nested_json():
    depth = 20_000
    fields = count_fields('{"a":' + '{"":' * depth + "true" + "}" * depth + "}")
    assert len(fields) == depth + 1 and fields[-1] == (
        b"a" + b"." * depth,
        "boolean",
        1,
    )


@pytest.mark.parametrize(
    ("core", "is_json"),
    [
        *[(core, True) for core in ("", '"]\\"[", {"a": [1, {}], "b": "NaN"}, []')],
        *[
            (core, False)
            for core in ("NaN", "[], Infinity", "[}", "[", "]", "[] []", '"', "-[]")
        ],
    ],
)
def test_deeply_nested_json_is_parsed_strictly(core, is_json):
    document = parse_json_object('{"a":' + "[" * 20_000 + core + "]" * 20_000 + "}")
    assert (document is not None) == is_json


@pytest.mark.parametrize(("payload_id", "pos"), [(0, 2**20), (2**42, 0), (-1, 0)])
def test_record_id_raises_on_overflow(spark, payload_id, pos):
    def compute_record_id(*id_parts: int) -> int:
        df = spark.range(id_parts[0], id_parts[0] + 1)
        return df.select(record_id("id", lit(id_parts[1]))).first()[0]

    assert compute_record_id(2**42 - 1, 2**20 - 1) == 2**63 - 1
    with pytest.raises(PySparkException, match="No id for record"):
        compute_record_id(payload_id, pos)


def test_only_nfl_game_keys_normalize_start_time(spark):
    game = dict(home_team="Birch Foxes", away_team="Alder Owls", start_time="6:20 pm")
    games_df = make_df(
        spark, "games", [game | {"sport": sport} for sport in ("NFL", "MLB")]
    )
    assert {
        row.sport: row.game_id for row in cleaning.add_game_key(games_df).collect()
    } == {
        "NFL": "Owls@Foxes 6:20PM",
        "MLB": "Alder Owls@Birch Foxes 6:20 pm",
    }


LEAF_STRATEGY = st.sampled_from(
    [
        *[
            "word",
            " a < b ",
            "&amp;lt;",
            "&nbsp;&#8722;&#x41;",
            "é",
            "<br>",
            "<img src=a.png alt>",
        ],
        *[
            "<!-- <td> -->",
            "<script>'</div>'</script>",
            "<style>a > b {}</style>",
            "<path d='1'/>",
        ],
    ]
)
ATTRIBUTES_STRATEGY = st.sampled_from(
    ["", ' class="a b"', " CLASS = 'a>b' id=c", ' class="&lt;" href=/a/']
)
MARKUP_STRATEGY = st.recursive(
    LEAF_STRATEGY,
    lambda children: st.builds(
        "<{0}{1}>{2}</{0}>".format,
        st.sampled_from(["div", "SPAN", "a"]),
        ATTRIBUTES_STRATEGY,
        st.lists(children).map("".join),
    ),
)


@given(MARKUP_STRATEGY)
def test_parse_page_matches_stdlib_parser(markup):
    body = f"<body>{markup}</body>"
    actual = [
        (e.tag, e.get("class"), "".join(e.itertext()))
        for e in pages.parse_page(body).iter()
    ]
    expected = [
        (n.tag, n.attributes.get("class"), n.text())
        for n in PageParser(body).root.descendants()
    ]
    assert actual[1:] == [
        element for element in expected if element[0] not in ("script", "style")
    ]
