"""Small edge-case tables. All data, including the corrupt text, is synthetic.

The odds are skewed: one game has a third of the rows, including a burst within one second and a
run of duplicates. There are more providers than a single window pass handles, and timestamps fall
exactly on the thresholds that the queries use.
"""

import json
import random
from datetime import date

from oddsmill.schemas import BATTER_COUNT_COLS, BATTER_METRIC_COLS, LINE_COLS
from tests import bodies
from tests.bodies import (
    AWAY_ROW,
    HOME_ROW,
    make_batter_row,
    make_event,
    line,
    make_odds_table,
    make_price_span,
    make_team_row,
)
from tests.tables import utc_timestamp

PROVIDERS = [
    None,
    "",
    "book a",
    "Ñandú",
    *[f"Book {letter}" for letter in "ABCDEFGHIJKLMNOPQ"],
]
NAMES = [
    *[
        "Alder Owls",
        "BIR Foxes",
        "Río Elks",
        "río\N{NO-BREAK SPACE}Hares",
        "Red Sox",
        "White Sox",
    ],
    *[
        ' Fir, "the" Herons ',
        "Wrens",
        "Gum Bears\t",
        "Back\\slash Ünicorns",
        "Ivy \N{FOX FACE}",
    ],
    *["", " ", None],
]
DATE_LABELS = [
    *[
        "SUN OCT 26TH",
        "MON OCT 27",
        " THU  OCT 16TH WEEK 7",
        "2025-11-02",
        "2025-11-03",
    ],
    *[
        "SUN OCT 12",
        "SUN OCT 12TH",
        "TUE OCT 14",
        "2025-10-13",
        "SUN MAR 9TH",
        "SAT FEB 29TH",
    ],
    *[
        "THU SEP TH",
        "Thu Sep 4th",
        "SUN OCT 99999999999",
        "2025-02-30",
        "2025-9-4",
        "TODAY",
    ],
    *["", None],
]
START_TIMES = [
    *[
        "6:20PM",
        "6:20 pm",
        "12:05AM",
        "12:40PM",
        "1:30AM",
        "2:30AM",
        "11:00AM",
        "7:10PM",
    ],
    *[
        "2025-10-13T00:20Z",
        "2025-10-14T18:20:30-06:00",
        "2025-10-14T18:20",
        "13:00PM",
        "TBD",
        None,
    ],
]
PITCHERS = ["Sam Reed", "Lee Moss", "lee moss", "Ana Ríos", "TBD", "", None]
SPREADS = [
    *[
        "+7 | 47.5",
        "\N{MINUS SIGN}3.5|44",
        " PK | 41",
        "EVEN",
        "BIR -7",
        "bir \N{MINUS SIGN}2.5",
    ],
    *["47.5", "+7.", "-0", "A B -1", "", None],
]
TOTALS = [8.0, 8.0, 8.5, 9.0, 9.0, 4.0, 17.0, 85.0, 12345678.5, None]
PRICES = [
    -150,
    -120,
    -110,
    -105,
    -100,
    100,
    105,
    120,
    130,
    -99,
    0,
    2**31 - 1,
    -(2**31),
    None,
]
NUMBER_TEXTS = [
    *[
        "+150",
        "-110",
        "\N{MINUS SIGN}205",
        "\t47.5\N{NO-BREAK SPACE}",
        ".5",
        "8.",
        "007",
        "150.5",
    ],
    *[
        "2147483648",
        "-2147483648",
        "EVEN",
        "O 47.5",
        "47½",
        "+1,200",
        "1e2",
        "1d",
        "NaN",
        "١٢",
    ],
    *["+", ".", "1 2", "", " ", None],
]
GAP_SECONDS = [
    0,
    0,
    1,
    599,
    600,
    601,
    1800,
    1801,
    3600,
    3601,
    21600,
    21601,
    86400,
    86401,
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    keys = [
        (sport, f"Game {number}") for sport in ("MLB", "NFL") for number in range(22)
    ]
    keys += [
        ("NFL", ""),
        ("NFL", "Owls@Foxes 6:20PM"),
        ("MLB", "Alder Owls@Birch Foxes 11:35AM"),
    ]
    keys += [(sport, "Game 1") for sport in ("nfl", "Ice hockey/%", "")]
    odds = _make_odds(rng, keys)
    return {
        "payloads": _make_payloads(),
        "games": [_make_game(rng, key) for key in keys if not key[1].endswith("9")],
        "odds": odds,
        "player_stats": _make_batters(rng, range(160)),
        "game_updates": _add_duplicates(
            rng, [_make_game_update(rng, row_id, keys) for row_id in range(300)]
        ),
        "raw_quotes": _add_duplicates(
            rng, [_make_raw_quote(rng, row) for row in rng.sample(odds, 300)]
        ),
        "stat_updates": _add_duplicates(rng, _make_batters(rng, range(140, 400))),
        "bet_shares": _add_duplicates(
            rng, [_make_bet_share(rng, row_id, keys) for row_id in range(400)]
        ),
        "results": _add_duplicates(rng, _make_results(rng, keys)),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, 20) + [rows[0]] * 60
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random):
    seconds = rng.choice(GAP_SECONDS) + (0.5 if rng.random() < 0.05 else 0)
    return utc_timestamp(
        "2025-10-11 23:50", days=rng.choice([0, 1, 2, 5]), seconds=seconds
    )


def _make_game(rng: random.Random, key: tuple[str, str]) -> dict:
    return {
        "sport": key[0],
        "game_id": key[1],
        "start_time": rng.choice(START_TIMES) if key[1] != "Game 0" else "7:10PM",
        "game_date": rng.choice(DATE_LABELS) if key[1] != "Game 0" else "TUE OCT 14",
        "home_team": rng.choice(NAMES),
        "away_team": rng.choice(NAMES),
        "away_pitcher": rng.choice(PITCHERS),
        "home_pitcher": rng.choice(PITCHERS),
    }


def _make_odds(rng: random.Random, keys: list[tuple[str, str]]) -> list[dict]:
    def make_snapshot(key: tuple[str, str], providers: list) -> dict:
        return {
            "sport": key[0],
            "game_id": key[1],
            "provider": rng.choice(providers),
            "spread_details": rng.choice(SPREADS),
            "over_under": rng.choice(TOTALS),
            "moneyline_home": rng.choice(PRICES),
            "moneyline_away": rng.choice(PRICES),
            "updated_at": _random_timestamp(rng),
        }

    quoted_keys = [key for key in keys if not key[1].endswith("8")]
    skewed_providers = PROVIDERS + ["Book A"] * 20 + [None] * 8
    null_lines = dict.fromkeys(LINE_COLS)
    rows = [make_snapshot(rng.choice(quoted_keys), PROVIDERS[:5]) for _ in range(1000)]
    rows += [make_snapshot(keys[0], skewed_providers) for _ in range(350)]
    rows += [
        make_snapshot(keys[0], skewed_providers)
        | {"updated_at": utc_timestamp("2025-10-13")}
        for _ in range(100)
    ]
    rows += [make_snapshot(keys[0], ["Book A"]) | {"moneyline_home": -110}] * 60
    rows += [
        make_snapshot(rng.choice(quoted_keys), PROVIDERS) | null_lines
        for _ in range(10)
    ]
    rows.append(make_snapshot(("NFL", "Game 18"), ["Book A"]))
    rng.shuffle(rows)
    return [row | {"id": 2 * index - 500} for index, row in enumerate(rows)]


def _make_raw_quote(rng: random.Random, snapshot: dict) -> dict:
    raw_values = {name: rng.choice(NUMBER_TEXTS) for name in LINE_COLS[1:]}
    fetched_at = snapshot["updated_at"].replace(
        microsecond=rng.choice([0, 0, 1, 999999])
    )
    existing_or_new_id = snapshot["id"] + rng.choice([0, 1, 1])
    return snapshot | raw_values | {"id": existing_or_new_id, "fetched_at": fetched_at}


def _make_game_update(
    rng: random.Random, row_id: int, keys: list[tuple[str, str]]
) -> dict:
    game = _make_game(rng, rng.choice([keys[0], rng.choice(keys), rng.choice(keys)]))
    feed = rng.choice(
        ["mlb_schedule", "mlb_sportsbook", "nfl_sportsbook", "nfl_scoreboard"]
    )
    fetched_at = (
        _random_timestamp(rng)
        if row_id % 40
        else utc_timestamp("2024-12-31 23:59:59.5")
    )
    return game | {"id": row_id, "feed": feed, "fetched_at": fetched_at}


def _make_bet_share(
    rng: random.Random, row_id: int, keys: list[tuple[str, str]]
) -> dict:
    sport, game_id = rng.choice([keys[0], rng.choice(keys[:40]), rng.choice(keys[:40])])
    share = rng.choice([None, -1.0, 0.0, 0.3, 0.5, 0.51, 0.8, 1.0, 65.0])
    row = dict(id=row_id, sport=sport, game_id=game_id, home_bet_share=share)
    return row | {"fetched_at": _random_timestamp(rng)}


def _make_results(rng: random.Random, keys: list[tuple[str, str]]) -> list[dict]:
    days = [
        None,
        date(2025, 3, 9),
        *[date(2025, 10, day) for day in (12, 13, 14, 16, 26, 27)],
    ]
    scores = [None, -1, 0, 0, 1, 4, 4, 5, 7, 7, 8, 8, 2**31 - 1]
    abbreviations = ["BIR", "BIR", "bir", "ALD", None]
    rows = [
        dict(
            sport=sport,
            game_id=game_id,
            game_day=day,
            fetched_at=utc_timestamp(hours=rng.randrange(2)),
        )
        | {f"{side}_abbr": rng.choice(abbreviations) for side in ("home", "away")}
        | {f"{side}_score": rng.choice(scores) for side in ("home", "away")}
        for sport, game_id in keys
        for day in [*days, date(2025, 11, 2), date(2025, 11, 3)]
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    ]
    return [row | {"id": row_id} for row_id, row in enumerate(rows)]


def _make_batters(rng: random.Random, ids: range) -> list[dict]:
    names = [
        "Élan, Jo",
        "Elan, Jo",
        "Brock",
        "Brock ",
        "O'Neil, Selwyn",
        "",
        *"ABCDEFGHIJKLMNOP",
    ]
    rows = []
    for row_id in ids:
        is_hot_key = rng.random() < 1 / 3
        row = {
            "id": row_id,
            "player_name": "Busy, Pat" if is_hot_key else rng.choice(names),
            "season": (
                2025 if is_hot_key else rng.choice([None, 2020, 2022, 2023, 2024, 2025])
            ),
            "last_updated": utc_timestamp(hours=rng.choice([0, 0, 1, 168, 169, 400])),
        }
        for name in BATTER_COUNT_COLS:
            row[name] = rng.choice([0, 3, 30, 30, 120, -1, 2**31 - 1, None])
        for name in BATTER_METRIC_COLS:
            row[name] = rng.choice([0.25, 0.25, None, *[round(rng.random(), 2)] * 9])
        row |= {
            "plate_appearances": rng.choice([0, 299, 300, 501, 502, 600, None]),
            "ev50": 100.1,
        }
        rows.append(row)
    return rows


def _drop_key(record: dict, key: str) -> dict:
    return {name: value for name, value in record.items() if name != key}


def _make_schedules() -> list[str]:
    make_game = bodies.scheduled_game
    pitchers = [{}, {"id": 1}, {"fullName": None}, [], "Sam"]
    games = [
        *[
            None,
            7,
            "text",
            [make_game()],
            {},
            make_game(teams=[]),
            make_game(teams={"away": 5}),
            make_game(" "),
        ],
        *[
            _drop_key(make_game(), key)
            for key in ("gamePk", "gameDate", "officialDate")
        ],
        *[
            make_game(officialDate=d)
            for d in ("2025-02-30", "2025-11-1", "2025-11-06", "2025-11-07")
        ],
        *[
            make_game(gameDate=start)
            for start in (None, "", 5, "2025-11-01T18:05", "2025-11-01T06:00Z")
        ],
        make_game(
            " Río  Elks ",
            gameDate="2025-12-01T12:05:59.250-06:00",
            gamePk=None,
            status=None,
        ),
        *[
            make_game(f"Side {index}", pitcher)
            for index, pitcher in enumerate(pitchers)
        ],
        make_game(pitcher={"fullName": "Lee Moss"}, status={"detailedState": None}),
    ]
    days = [
        {"date": "2025-11-01", "games": games},
        None,
        {"games": [make_game()]},
        {"date": "x"},
        5,
    ]
    return [
        bodies.SCHEDULE,
        bodies.make_schedule(*days, {"games": {"a": 1}}),
        '{"dates": 5}',
    ]


def _make_scoreboards() -> list[str]:
    quotes = [
        {"provider": {"name": "Book A"}, "details": "BIR -3", "overUnder": "44"},
        {"provider": {"name": None}, "overUnder": "OFF", "moneylineHome": "+120"},
        {
            "provider": None,
            "moneylineHome": -150.0,
            "moneylineAway": "\N{MINUS SIGN}105",
        },
        {"overUnder": 45, "moneylineHome": 2**31, "moneylineAway": 130},
        {},
    ]
    events = [
        *[
            None,
            "text",
            {},
            _drop_key(make_event(), "id"),
            make_event(competitions=[7]),
        ],
        *[
            make_event(None),
            make_event(" "),
            make_event("Río\N{NO-BREAK SPACE}Elks ", quotes, id=None),
        ],
        *[
            make_event(date=day)
            for day in (None, "soon", "2025-11-02T18:00", "2025-11-31T18:00Z")
        ],
        *[
            make_event(date=day)
            for day in ("2025-11-02T07:30Z", "2025-11-02T08:30:00+00:00")
        ],
        *[make_event(odds=quotes[offset:]) for offset in range(len(quotes) + 1)],
    ]
    return [
        bodies.SCOREBOARD,
        bodies.make_scoreboard(*events),
        bodies.make_scoreboard(),
        '{"events": null}',
    ]


def _make_odds_pages() -> list[str]:
    ignored_markup = (
        f"<!DOCTYPE html><script>var t = '{bodies.SPORTSBOOK}';</script>"
        f"<!-- {bodies.SPORTSBOOK} -->"
        f'<table class="sportsbook-table-legend"><tbody>{AWAY_ROW}</tbody></table>'
    )
    messy_markup_row = (
        "<TR><TH><IMG src=a.png alt><DIV title='a > b' CLASS='bold event-cell__name-text'>\n"
        " D&amp;E <b>Big</b>&#160;&#x48;ares</DIV></TH>"
        f"<TD></TD><TD>{line('9')}{line('10')}</TD></TR>"
    )
    promo_row = '<tr class="promo"><td colspan="4">Bet now</td></tr>'
    no_moneyline_row = make_team_row("Elks", make_price_span("-110"), "", "", start="")
    tables = [
        make_odds_table(
            " Tomorrow ",
            AWAY_ROW,
            messy_markup_row,
            make_team_row("", start=""),
            HOME_ROW,
        ),
        make_odds_table(
            None,
            messy_markup_row,
            HOME_ROW,
            promo_row,
            AWAY_ROW,
            HOME_ROW,
            AWAY_ROW,
            HOME_ROW,
        ),
        make_odds_table("SUN NOV 2ND"),
        make_odds_table(
            "", no_moneyline_row, make_team_row("Wrens", make_price_span("EVEN"))
        ),
    ]
    return [bodies.SPORTSBOOK, ignored_markup + "".join(tables), ignored_markup]


def _make_leaderboards() -> list[str]:
    counts_row = make_batter_row(
        "<a> Reed,  Sam </a><a>x</a> (R)", "2025", "412", "12.0", "1,024", "", "+3"
    )
    rates_row = make_batter_row(
        "Busy, Pat&nbsp;", "2025", *"12345678", "25%", "25", ".312", "--", "NaN"
    )
    rows = [
        counts_row,
        rates_row,
        *[make_batter_row("Moss, Lee", "n/a", cells=n) for n in (0, 1, 28, 29, 30)],
    ]
    target = bodies.make_stats_table(*rows, rates_row)
    other = bodies.make_stats_table(make_batter_row("Other", "1"))
    return [
        f'{other}<div class="table-savant">{other}</div><p id="sortable_stats"><i>{target}</i></p>',
        f'{other}<div class="wide table-savant">{target}</div>',
        other + bodies.make_stats_table(counts_row, attributes="class=table-savant"),
        target + other,
        f"<tbody>{rates_row}</tbody>",
        f"<table>{counts_row}</table>{other}",
    ]


def _make_payloads() -> list[dict]:
    invalid_bodies = [None, "", " \n", "<html><body>Back soon</body></html>"]
    invalid_json_objects = [
        *[
            '{"dates": [], "events": [',
            '{"events": []} x',
            "{}{}",
            "{},{}",
            '[{"events": []}]',
        ],
        *["null", "5", "{'dates': []}", '{"events": [NaN], "dates": [NaN]}'],
        *['{"events": []}], "x": [1', '{}], "bodies": [{"events": []}'],
    ]
    unexpected_objects = [
        ' {"message": "wait"} ',
        '{"a.b": [[1, {"": true}]]}',
        '{"a": 1, "a": []}',
    ]
    serialized_fields = {
        "events": json.dumps(make_event()),
        "dates": json.dumps({"games": [{}]}),
    }
    unexpected_objects += [
        json.dumps({key: [text] for key, text in serialized_fields.items()}),
        json.dumps({key: f" [{text}]" for key, text in serialized_fields.items()}),
        bodies.make_scoreboard(
            make_event("[Alder] Owls", [json.dumps({"overUnder": 44})]), make_event("{")
        ),
    ]
    json_edge_cases = invalid_bodies + invalid_json_objects + unexpected_objects
    feeds = {
        "nfl_scoreboard": _make_scoreboards() + json_edge_cases,
        "nfl_sportsbook": _make_odds_pages() + invalid_bodies,
        "mlb_leaderboard": _make_leaderboards() + invalid_bodies,
        "mlb_sportsbook": _make_odds_pages() + invalid_bodies,
        "mlb_schedule": _make_schedules() + json_edge_cases,
        "nba_scoreboard": [bodies.SCOREBOARD],
        "": [bodies.SCHEDULE],
    }
    payloads = [
        (feed, body, utc_timestamp(seconds=0.75))
        for feed, feed_bodies in feeds.items()
        for body in feed_bodies
    ]
    for fetched_at in (
        utc_timestamp(seconds=0.25),
        utc_timestamp("2025-11-03 06:30"),
        utc_timestamp(days=-20),
        utc_timestamp(hours=400),
    ):
        payloads += [
            (feed, body, fetched_at)
            for feed, feed_bodies in feeds.items()
            for body in feed_bodies[:2]
        ]
    rows = [
        {"payload_id": payload_id, "feed": feed, "fetched_at": fetched_at, "body": body}
        for payload_id, (feed, body, fetched_at) in enumerate(payloads)
    ]
    return rows + rows[::3]
