"""Sample payload bodies and builders. All teams, players and prices are synthetic."""

import json

SCHEDULE = """{"totalGames": 3, "dates": [{"date": "2025-08-03", "games": [
  {"gamePk": 1, "officialDate": "2025-08-03", "gameDate": "2025-08-03T17:35:00Z",
   "status": {"detailedState": "Scheduled"},
   "teams": {"away": {"team": {"name": "Alder Owls"}, "probablePitcher": {"fullName": "Sam Reed"}},
             "home": {"team": {"name": "Birch Foxes"}, "probablePitcher": {"id": 7}}}},
  {"gamePk": 2, "officialDate": "2025-08-03", "gameDate": "later",
   "teams": {"away": {"team": {"name": "Cedar Elks"}, "probablePitcher": {}},
             "home": {"team": {"name": "Dune Hares"}}}},
  {"gamePk": 3, "officialDate": "2025-08-03", "gameDate": "2025-08-03T20:00:00Z"}
]}]}"""

SCOREBOARD = """{"events": [
  {"id": "1", "date": "2025-09-05T00:20Z", "competitions": [{
    "competitors": [{"homeAway": "home", "team": {"name": "Foxes"}},
                    {"homeAway": "away", "team": {"name": "Owls"}}],
    "odds": [{"details": "BIR -7", "overUnder": 47.5, "moneylineHome": -300},
             {"provider": {"name": "Second Book"}, "overUnder": 50, "moneylineAway": 240}]}]},
  {"id": "2", "date": "2025-12-07T18:00Z", "competitions": [{
    "competitors": [{"homeAway": "away", "team": {"name": "Elks"}},
                    {"homeAway": "home", "team": {"name": "Hares"}}]}]},
  {"id": "3", "date": "2025-12-07T18:00Z", "competitions": []}
]}"""


def line(text: str) -> str:
    return f'<span data-testid="sportsbook-outcome-cell-line">{text}</span>'


def make_price_span(text: str) -> str:
    return f'<span data-testid="sportsbook-odds">{text}</span>'


def make_team_row(
    team: str | None, *cells: str, start: str | None = None, pitcher: str | None = None
) -> str:
    parts = {"start-time": start, "name-text": team, "pitcher": pitcher}
    header = "<br>".join(
        f'<div class="event-cell__{part}">{text}</div>'
        for part, text in parts.items()
        if text is not None
    )
    return f"<tr><th>{header}</th>{''.join(f'<td>{cell}</td>' for cell in cells)}</tr>"


def make_odds_table(date_label: str | None, *rows: str) -> str:
    title = f'<div class="sportsbook-table-header__title"><span><span>{date_label}</span></span></div>'
    header = "" if date_label is None else f"<thead><tr><th>{title}</th></tr></thead>"
    return f'<table class="sportsbook-table">{header}<tbody>{"".join(rows)}</tbody></table>'


AWAY_ROW = make_team_row(
    "ALD Owls",
    line("+7") + make_price_span("-110"),
    line("47.5") + make_price_span("-105"),
    make_price_span("+250"),
    start="6:20 pm",
    pitcher="Sam Reed",
)
HOME_ROW = make_team_row("BIR Foxes&nbsp;", "", "", make_price_span("&minus;310"))
SPORTSBOOK = make_odds_table("TODAY", AWAY_ROW, HOME_ROW, make_team_row("CED Elks"))


def make_batter_row(name: str, *stats: str, cells: int = 29) -> str:
    texts = ["1", name, *stats, *["7"] * cells][:cells]
    return f"<tr>{''.join(f'<td>{text}</td>' for text in texts)}</tr>"


def make_stats_table(*rows: str, attributes: str = "") -> str:
    header = "<thead><tr><th>Player</th></tr></thead>"
    return f"<table {attributes}>{header}<tbody>{''.join(rows)}</tbody></table>"


def scheduled_game(
    away: object = "Alder Owls", pitcher: object = None, **fields: object
) -> dict:
    teams = {
        "away": {"team": {"name": away}, "probablePitcher": pitcher},
        "home": {"team": {"name": "Birch Foxes"}},
    }
    game = {
        "gamePk": 1,
        "officialDate": "2025-11-01",
        "gameDate": "2025-11-01T18:05:00Z",
    }
    return game | {"teams": teams} | fields


def make_schedule(*days: object) -> str:
    return json.dumps({"dates": days})


def make_event(
    away: object = "Alder Owls", odds: object = None, **fields: object
) -> dict:
    competitors = [
        7,
        {"homeAway": "away", "team": {"name": away}},
        {"homeAway": "home", "team": {"name": "Birch Foxes"}},
        {"homeAway": "away", "team": {"name": "Second Visitors"}},
    ]
    competitions = [{"competitors": competitors, "odds": odds}, "ignored"]
    return {
        "id": "1",
        "date": "2025-11-02T18:00Z",
        "competitions": competitions,
    } | fields


def make_scoreboard(*events: object) -> str:
    return json.dumps({"events": events})
