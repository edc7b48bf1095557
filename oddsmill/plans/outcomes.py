"""What happened: final scores, and lines, providers and signals judged by them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    median,
    struct,
    when,
)

from oddsmill.functions.dates import local_day
from oddsmill.functions.prices import fair_home, is_valid_price, log_loss, winnings
from oddsmill.operators.frames import union_by_name
from oddsmill.operators.ranking import first_per_key, last_per_key
from oddsmill.operators.skew import salted_join
from oddsmill.plans.games import add_nicknames, attach_teams, parse_game_dates
from oddsmill.plans.history import pregame_odds
from oddsmill.plans.market import add_spread_points
from oddsmill.plans.providers import get_directional_moves, filter_steam_moves
from oddsmill.plans.signals import filter_reverse_moves
from oddsmill.schemas import (
    GAME_KEY_COLS,
    GAME_PROVIDER_KEY_COLS,
    get_snapshot_order_cols,
)
from oddsmill.session import materialize

MATCH = (*GAME_KEY_COLS, "game_day")
STAKE = 10_000
ALL_BANDS = -1

# Lifts a chance of exactly 0.6, which a double holds as slightly less, into band 6.
_BAND_EPSILON = 1e-9


def final_scores(results: DataFrame) -> DataFrame:
    """Each match's newest report, unless that withdraws the score by a null or negative one."""
    newest = last_per_key(
        results.where(isnotnull("game_day")), MATCH, ("fetched_at", "id")
    )
    is_scored = (col("home_score") >= 0) & (col("away_score") >= 0)
    return newest.where(is_scored).drop("id", "fetched_at")


def _grade_against_line(
    value: Column, line: Column, above: str, below: str, level: str
) -> Column:
    return (
        when(value > line, above).when(value < line, below).when(value == line, level)
    )


def _grade_columns() -> dict[str, Column]:
    """Who won, who covered `away_handicap`, and how the scores compare with `close_total`."""
    home = col("home_score").cast("long")
    away = col("away_score")
    return {
        "winner": _grade_against_line(home, away, "home", "away", "tie"),
        "spread_result": _grade_against_line(
            away + col("away_handicap"), home, "away", "home", "push"
        ),
        "total_result": _grade_against_line(
            home + away, col("close_total"), "over", "under", "push"
        ),
    }


def _settle_lines(
    games: DataFrame, odds: DataFrame, finals: DataFrame, year: int
) -> DataFrame:
    """The history is reduced to a row per game and provider before it meets the scores."""
    closing = last_per_key(
        pregame_odds(games, odds, year),
        GAME_PROVIDER_KEY_COLS,
        get_snapshot_order_cols(odds),
    )
    names_home, names_away = (
        col("favourite").eqNullSafe(col(f"{side}_abbr")) for side in ("home", "away")
    )
    sign = when(names_home & ~names_away, 1).when(names_away & ~names_home, -1)
    winner = col("winner")
    winning_price = when(winner == "home", col("moneyline_home")).when(
        winner == "away", col("moneyline_away")
    )
    return (
        add_spread_points(closing)
        .withColumns(
            {"game_day": local_day("start_ts"), "close_total": col("over_under")}
        )
        .join(finals, list(MATCH))
        .withColumn("away_handicap", coalesce("away_handicap", sign * col("points")))
        .withColumns(_grade_columns())
        .select(
            *("sport", "game_id", "provider", "game_day", "home_score", "away_score"),
            *(
                "away_handicap",
                "spread_result",
                "close_total",
                "total_result",
                "winner",
            ),
            winnings(winning_price).alias("winner_profit"),
            fair_home().alias("fair_home"),
        )
    )


def settle_closing_lines(
    games: DataFrame, odds: DataFrame, results: DataFrame, year: int
) -> DataFrame:
    """Each provider's last lines before the start, graded by the final score of that local day.

    A spread that names its favourite counts only if exactly one of the teams has that abbreviation.
    `winner_profit` is what a unit staked on the winner's moneyline gained.
    """
    return _settle_lines(games, odds, final_scores(results), year)


def provider_calibration(settled: DataFrame) -> DataFrame:
    """How closing home chances compare with home wins, per provider and tenth of the chance.

    Band `ALL_BANDS` sums up a provider. Ties are left out, and every game weighs the same.
    """
    chance = col("fair_home")
    home_won = (col("winner") == "home").cast("double")
    bands = array(floor(10 * chance + _BAND_EPSILON).cast("int"), lit(ALL_BANDS))
    return (
        settled.where(chance.isNotNull() & (col("winner") != "tie"))
        .withColumn("band", explode(bands))
        .groupBy("sport", "provider", "band")
        .agg(
            count("*").alias("games"),
            avg(chance).alias("mean_fair_home"),
            avg(home_won).alias("home_win_rate"),
            avg((chance - home_won) ** 2).alias("brier"),
            avg(log_loss(chance, home_won)).alias("log_loss"),
        )
    )


def team_records(
    games: DataFrame, odds: DataFrame, results: DataFrame, year: int
) -> DataFrame:
    """Each team's wins and losses: outright, against the spread, and over and under the total.

    The lines of a match are the medians of its providers' closing lines. A match without a line
    counts only outright.
    """
    finals = materialize(final_scores(results), "finals")
    medians = [median(line).alias(line) for line in ("away_handicap", "close_total")]
    lines = _settle_lines(games, odds, finals, year).groupBy(*MATCH).agg(*medians)

    def appearance(side: str, opponent: str) -> Column:
        return struct(
            col(f"{side}_nickname").alias("nickname"),
            lit(side).alias("side"),
            lit(opponent).alias("opponent"),
            col(f"{side}_score").alias("scored"),
            col(f"{opponent}_score").alias("conceded"),
        )

    def tally(grade: str, **outcomes: Column | str) -> list[Column]:
        return [
            count_if(col(grade) == value).alias(name)
            for name, value in outcomes.items()
        ]

    own, other = col("side"), col("opponent")
    return (
        add_nicknames(attach_teams(finals, games))
        .join(lines, list(MATCH), "left")
        .withColumns(_grade_columns())
        .select(
            "*", inline(array(appearance("home", "away"), appearance("away", "home")))
        )
        .where(col("nickname") != "")
        .groupBy("sport", "nickname")
        .agg(
            *tally("winner", wins=own, losses=other, ties="tie"),
            *[F.sum(points).alias(points) for points in ("scored", "conceded")],
            *tally(
                "spread_result",
                spread_wins=own,
                spread_losses=other,
                spread_pushes="push",
            ),
            *tally("total_result", overs="over", unders="under", total_pushes="push"),
        )
    )


def signal_backtest(
    games: DataFrame,
    odds: DataFrame,
    bet_shares: DataFrame,
    results: DataFrame,
    year: int,
) -> DataFrame:
    """What backing steam moves and reverse line moves would have paid, per sport and game day.

    A game's first signal of each kind before the start stakes `STAKE` on the side that it moves
    toward, at that snapshot's price; winnings are rounded down. `drawdown` is how far the running
    profit lies below its peak so far, or below zero. The windows see a row per day.
    """
    moves = materialize(get_directional_moves(odds), "moves")
    signals = union_by_name(
        filter_steam_moves(moves).select(
            *moves.columns, lit("steam").alias("signal_name")
        ),
        filter_reverse_moves(moves, bet_shares).withColumn(
            "signal_name", lit("reverse")
        ),
    )
    matches = (
        parse_game_dates(games, year)
        .select(*GAME_KEY_COLS, "start_ts", local_day("start_ts").alias("game_day"))
        .join(final_scores(results), list(MATCH))
        .select(*MATCH, "start_ts", _grade_columns()["winner"].alias("winner"))
    )
    usable = salted_join(signals, matches, GAME_KEY_COLS, salt="id", like=moves).where(
        is_valid_price("price") & (col("updated_at") <= col("start_ts"))
    )
    is_won = col("winner") == col("toward")
    loss = when(col("winner") == "tie", 0).otherwise(-STAKE)
    gain = when(is_won, floor(winnings("price", STAKE))).otherwise(loss)
    so_far = Window.partitionBy("sport", "signal_name").orderBy("game_day")
    peak = greatest(F.max("running_profit").over(so_far), lit(0))
    return (
        first_per_key(
            usable, (*GAME_KEY_COLS, "signal_name"), get_snapshot_order_cols(odds)
        )
        .groupBy("sport", "signal_name", "game_day")
        .agg(
            count("*").alias("bets"),
            count_if(is_won).alias("wins"),
            F.sum(gain).alias("profit"),
        )
        .withColumn("running_profit", F.sum("profit").over(so_far))
        .withColumn("drawdown", peak - col("running_profit"))
    )
