"""Pure-Python reference ingestion using standard-library parsers, to validate the Spark jobs."""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone
from html.parser import HTMLParser
from zoneinfo import ZoneInfo

from oddsmill.schemas import (
    BATTER_STATS_SCHEMA,
    BATTER_METRIC_COLS,
    LINE_COLS,
    PITCHER_COLS,
)
from tests.tables import read_rows

# Feed order, providers and selectors are redefined here so tests catch wrong values in the library.
FEED_ORDER = (
    "mlb_schedule mlb_sportsbook mlb_leaderboard nfl_sportsbook nfl_scoreboard".split()
)
DEFAULT_PROVIDER = "ESPN"
PROVIDERS = {"NFL": "DraftKings-Web", "MLB": "DraftKings-MLB-Web"}
LINE_SELECTOR = "@sportsbook-outcome-cell-line"

DENVER_TZ = ZoneInfo("America/Denver")
NULL_PITCHERS = dict.fromkeys(PITCHER_COLS)
NULL_QUOTE = dict.fromkeys(["provider", *LINE_COLS, "updated_at"])


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    parent: "Node | None"
    children: list = field(default_factory=list)

    def text(self) -> str:
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def descendants(self) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def matches(self, selector_parts: list[str]) -> bool:
        tag, prefix, name = re.fullmatch(
            r"(\w*)([.#@]?)(.*)", selector_parts[-1]
        ).groups()
        values_by_prefix = {
            "": [""],
            ".": (self.attributes.get("class") or "").split(),
            "#": [self.attributes.get("id")],
            "@": [self.attributes.get("data-testid")],
        }
        if tag not in ("", self.tag) or name not in values_by_prefix[prefix]:
            return False
        ancestor = self.parent
        while (
            selector_parts[:-1]
            and ancestor
            and not ancestor.matches(selector_parts[:-1])
        ):
            ancestor = ancestor.parent
        return ancestor is not None

    def select(self, selector: str) -> list["Node"]:
        """Return nodes matching a CSS descendant selector, where `@` matches `data-testid`."""
        return [node for node in self.descendants() if node.matches(selector.split())]

    def shown(self, selector: str) -> list[str]:
        return [" ".join(node.text().split()) for node in self.select(selector)]


class PageParser(HTMLParser):
    def __init__(self, body: str):
        super().__init__()
        self.root = self.open = Node("page", {}, None)
        self.feed(body)
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs), self.open)
        self.open.children.append(node)
        if tag not in ("br", "img", "link", "meta"):
            self.open = node

    def handle_endtag(self, tag):
        if self.open.tag == tag:
            self.open = self.open.parent

    def handle_data(self, data):
        if self.open.tag not in ("script", "style"):
            self.open.children.append(data)


def get_nested(value: object, *path: str | int) -> object:
    for key in path:
        if isinstance(key, str):
            value = value.get(key) if isinstance(value, dict) else None
        else:
            value = value[key] if isinstance(value, list) and value else None
    return value


def list_or_empty(value: object) -> list:
    return value if isinstance(value, list) else []


def parse_integer(text: str) -> int | None:
    is_int32 = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    return int(text) if is_int32 else None


def parse_decimal(text: str) -> float | None:
    return (
        float(text) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text) else None
    )


def parse_timestamp(text: object) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return parsed if parsed.tzinfo else None


def format_clock_time(timestamp: datetime) -> str:
    return f"{timestamp:%I:%M%p}".removeprefix("0")


def format_day_label(day: date) -> str:
    return f"{day:%a %b %d}".upper()


def parse_json_object(body: str | None) -> dict | None:
    try:
        document = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def build_quote(
    payload: dict, provider: str, spread: str | None, *raw_lines: object
) -> dict:
    total, home, away = (
        str(line).strip().replace("\N{MINUS SIGN}", "-") for line in raw_lines
    )
    values = (
        provider,
        spread,
        parse_decimal(total),
        parse_integer(home),
        parse_integer(away),
    )
    return dict(
        zip(NULL_QUOTE, (*values, payload["fetched_at"].replace(microsecond=0)))
    )


def scheduled_game(game: object) -> dict | str:
    away, home = (
        get_nested(game, "teams", side, "team", "name") or ""
        for side in ("away", "home")
    )
    day = parse_timestamp(f"{get_nested(game, 'officialDate')}T00:00Z")
    if not (
        away.strip()
        and home.strip()
        and day
        and "gamePk" in game
        and "gameDate" in game
    ):
        return "missing_field"
    start = parse_timestamp(game["gameDate"])
    start = (
        format_clock_time(start.astimezone(timezone(timedelta(hours=-6))))
        if start
        else "TBD"
    )
    record = NULL_QUOTE | NULL_PITCHERS
    for side in ("away", "home"):
        pitcher = get_nested(game, "teams", side, "probablePitcher")
        if pitcher and isinstance(pitcher, dict):
            record[f"{side}_pitcher"] = pitcher.get("fullName", "TBD")
    status = get_nested(game, "status", "detailedState")
    return record | {
        "sport": "MLB",
        "game_id": f"{away}@{home} {start}",
        "start_time": start,
        "official_date": day.date(),
        "game_date": format_day_label(day),
        "home_team": home,
        "away_team": away,
        "status": "Unknown" if status is None else status,
    }


def parse_scoreboard_event(payload: dict, event: object) -> dict | str:
    competition = get_nested(event, "competitions", 0)
    team_names = {
        get_nested(competitor, "homeAway"): get_nested(competitor, "team", "name")
        for competitor in reversed(
            list_or_empty(get_nested(competition, "competitors"))
        )
    }
    away = team_names.get("away") or ""
    home = team_names.get("home") or ""
    start = parse_timestamp(get_nested(event, "date"))
    if not (away.strip() and home.strip() and start and "id" in event):
        return "missing_field"
    quote = NULL_QUOTE
    for entry in list_or_empty(competition.get("odds"))[:1]:
        provider = get_nested(entry, "provider", "name")
        keys = ("details", "overUnder", "moneylineHome", "moneylineAway")
        raw_lines = [get_nested(entry, key) for key in keys]
        quote = build_quote(
            payload, DEFAULT_PROVIDER if provider is None else provider, *raw_lines
        )
    start = start.astimezone(DENVER_TZ)
    game = {
        "sport": "NFL",
        "game_id": f"{away.split()[-1]}@{home.split()[-1]} {format_clock_time(start)}",
        "start_time": event["date"],
        "game_date": str(start.date()),
        "home_team": home,
        "away_team": away,
    }
    return game | NULL_PITCHERS | quote


def parse_team_row(row: Node) -> dict:
    second_cell = row.select("td")[1:2]
    return {
        "team": get_nested(row.shown(".event-cell__name-text"), 0),
        "start_time": get_nested(row.shown(".event-cell__start-time"), 0),
        "pitcher": get_nested(row.shown(".event-cell__pitcher"), 0),
        "lines": row.shown(LINE_SELECTOR),
        "prices": row.shown("@sportsbook-odds"),
        "total": get_nested(second_cell and second_cell[0].shown(LINE_SELECTOR), 0),
    }


def parse_row_pair(
    payload: dict, date_label: str, away: dict, home: dict | None = None
) -> dict | str:
    if home is None:
        return "unpaired_row"
    if not (away["team"] and home["team"]):
        return "missing_team"
    sport = payload["feed"][:3].upper()
    team_names = [away["team"], home["team"]]
    start = "TBD" if away["start_time"] is None else away["start_time"]
    pitchers = {"away_pitcher": away["pitcher"], "home_pitcher": home["pitcher"]}
    spread = None
    if sport == "NFL":
        team_names, start = [name.split()[-1] for name in team_names], start.replace(
            " ", ""
        ).upper()
        pitchers = NULL_PITCHERS
        spread = " | ".join(away["lines"]) if away["lines"] else None
    elif date_label in ("TODAY", "TOMORROW"):
        today = payload["fetched_at"].astimezone(DENVER_TZ).date()
        date_label = format_day_label(today + timedelta(days=date_label == "TOMORROW"))
    game = {
        "sport": sport,
        "game_id": f"{'@'.join(team_names)} {start}",
        "start_time": start,
        "game_date": date_label,
        "home_team": home["team"],
        "away_team": away["team"],
    }
    raw_lines = (
        away["total"],
        get_nested(home["prices"], -1),
        get_nested(away["prices"], -1),
    )
    return game | pitchers | build_quote(payload, PROVIDERS[sport], spread, *raw_lines)


def parse_batter(payload: dict, row: Node) -> dict | str:
    cells = row.select("td")
    if len(cells) < 29:
        return "short_row"
    record = {
        "player_name": (cells[1].select("a") or [cells[1]])[0].text().strip(),
        "cells": [cell.text().strip() for cell in cells],
        "last_updated": payload["fetched_at"],
    }
    for name, text in zip(BATTER_STATS_SCHEMA.names, record["cells"][2:]):
        if name.endswith(("_rate", "_pct")):
            percent = parse_decimal(text.replace("%", ""))
            record[name] = percent and percent / 100
        else:
            record[name] = (
                parse_decimal(text)
                if name in BATTER_METRIC_COLS
                else parse_integer(text)
            )
    return record


class PlainIngest:
    """Parse a data directory's payloads and apply them sequentially to build the expected tables."""

    def __init__(self, data_dir: str, only_feed: str | None = None):
        self.accepted = []
        self.rejected = []
        self.counts = []
        self.team_rows = []
        self.games = {
            (game["sport"], game["game_id"]): game | {"feed": "stored"}
            for game in read_rows(data_dir, "games")
        }
        self.odds = sorted(read_rows(data_dir, "odds"), key=lambda row: row["id"])
        self.batters = sorted(
            read_rows(data_dir, "player_stats"), key=lambda row: row["id"]
        )

        payloads = {
            row["payload_id"]: row for row in read_rows(data_dir, "payloads")
        }.values()
        feed_rank = {feed: rank for rank, feed in enumerate(FEED_ORDER)}
        for payload in sorted(
            payloads,
            key=lambda p: (
                p["fetched_at"],
                feed_rank.get(p["feed"], 0),
                p["payload_id"],
            ),
        ):
            if only_feed in (None, payload["feed"]):
                self._extract(payload)
        self._apply()

    def _sections(self, payload: dict) -> list[tuple[str | None, int, list]] | str:
        """Return (label, input count, records or rejection reasons) for each section.

        If the whole payload is rejected, return the rejection reason instead.
        """
        feed = payload["feed"]
        body = payload["body"] or ""
        if feed not in FEED_ORDER or not body.strip():
            return "bad_payload"
        if feed.endswith("sportsbook"):
            return self._odds_tables(payload, PageParser(body).root) or "no_table"
        if feed == "mlb_leaderboard":
            return self._stats_table(payload, PageParser(body).root) or "no_table"
        document = parse_json_object(body)
        if document is None:
            return "bad_payload"
        if feed == "mlb_schedule":
            dates = list_or_empty(document.get("dates"))
            days = [
                (get_nested(day, "date"), list_or_empty(get_nested(day, "games")))
                for day in dates
            ]
            return [
                (day, len(games), [*map(scheduled_game, games)]) for day, games in days
            ]
        events = document.get("events")
        if not isinstance(events, list):
            return []
        return [
            (
                None,
                len(events),
                [parse_scoreboard_event(payload, event) for event in events],
            )
        ]

    def _odds_tables(self, payload: dict, page: Node) -> list:
        sections = []
        for table_idx, table in enumerate(page.select("table.sportsbook-table")):
            label = (
                table.shown(".sportsbook-table-header__title span span") or ["TBD"]
            )[0].upper()
            rows = [parse_team_row(row) for row in table.select("tbody tr")]
            self.team_rows += [
                payload
                | row
                | {"table_idx": table_idx, "row_idx": row_idx, "date_label": label}
                for row_idx, row in enumerate(rows)
            ]
            pairs = [
                parse_row_pair(payload, label, *rows[i : i + 2])
                for i in range(0, len(rows), 2)
            ]
            sections.append((label, len(rows), pairs))
        return sections

    def _stats_table(self, payload: dict, page: Node) -> list:
        selectors = (
            "#sortable_stats table",
            "div.table-savant table",
            "table.table-savant",
        )
        candidates = [
            table
            for css in (*selectors, "table", "tbody")
            for table in page.select(css)
        ]
        tables = [table.select("tbody tr") for table in candidates[:1]]
        return [
            (None, len(rows), [parse_batter(payload, row) for row in rows])
            for rows in tables
        ]

    def _extract(self, payload: dict) -> None:
        sections = self._sections(payload)
        if isinstance(sections, str):
            self.rejected.append(
                payload | {"table_idx": 0, "pos": -1, "reason": sections}
            )
            return
        pos = 0
        for section_idx, (label, input_count, records) in enumerate(sections):
            accepted_count = sum(isinstance(record, dict) for record in records)
            section_counts = {
                "section_idx": section_idx,
                "section_label": label,
                "seen": input_count,
                "kept": accepted_count,
            }
            self.counts.append(payload | section_counts)
            for index, record in enumerate(records):
                position = {"table_idx": 0, "pos": pos}
                if payload["feed"].endswith("sportsbook"):
                    position = {
                        "table_idx": section_idx,
                        "pos": 2 * index,
                        "pair_idx": index,
                    }
                if isinstance(record, str):
                    self.rejected.append(payload | position | {"reason": record})
                else:
                    self.accepted.append(payload | position | record)
                pos += 1

    def _apply(self) -> None:
        existing_keys = set(self.games)
        for record in self.accepted:
            if "cells" in record:
                self.batters.append(record)
                continue
            key = record["sport"], record["game_id"]
            record["outcome"] = "ignored"
            if record["sport"] == "MLB" or key not in self.games:
                self.games.get(key, {})["outcome"] = "superseded"
                self.games[key] = record
                record["outcome"] = "replaced" if key in existing_keys else "inserted"
            if record["updated_at"]:
                self.odds.append(record)

    def _histories(self) -> Iterator[tuple[dict, list[dict]]]:
        histories = {key: [] for key in self.games}
        for row in sorted(self.odds, key=lambda row: row["updated_at"]):
            histories.get((row["sport"], row["game_id"]), []).append(row)
        return zip(self.games.values(), histories.values())

    def refreshed_games(self) -> list[dict]:
        return [
            game
            | {"written_by": game["feed"], "snapshots": len(history)}
            | {"last_updated": get_nested(history, -1, "updated_at")}
            for game, history in self._histories()
        ]

    def current_lines(self) -> list[dict]:
        return [
            game
            | {name: history[-1][name] for name in NULL_QUOTE}
            | {"refreshed": "payload_id" in history[-1]}
            for game, history in self._histories()
            if history
        ]

    def player_stats(self) -> list[dict]:
        latest_by_key = {}
        for index, row in enumerate(
            sorted(self.batters, key=lambda row: row["last_updated"])
        ):
            latest_by_key[
                index if row["season"] is None else (row["player_name"], row["season"])
            ] = row
        return list(latest_by_key.values())
