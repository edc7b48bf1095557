"""Model tests covering reference solutions, held-out accuracy and data leakage."""

from datetime import date, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from oddsmill.models import batters, prices, ratings
from oddsmill.plans import history
from oddsmill.queries import all_queries, defaults
from oddsmill.queries.definitions import load_sql_definitions, load_sql_statement
from oddsmill.queries.inputs import read_table, read_tables
from oddsmill.schemas import GAME_KEY_COLS, GAME_PROVIDER_KEY_COLS
from tests.comparison import assert_same_rows, assert_shape, to_records, run_sql
from tests.tables import utc_timestamp, make_df

QUERIES = all_queries()
CUTOFF = defaults.TRAINING_CUTOFF


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_query(spark, data_dir: str, query_name: str) -> pd.DataFrame:
    result_df = QUERIES[query_name](spark, data_dir)
    arrow_table = result_df.toArrow()
    assert_shape(query_name, result_df, to_records(arrow_table))
    return arrow_table.to_pandas()


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def load_standardized_profiles(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    stats = (
        run_sql(data_dir, "FROM player_stats ORDER BY id").to_pandas().set_index("id")
    )
    features = stats[batters.STYLE_METRICS].dropna()
    return (features - features.mean()) / features.std(ddof=0), stats["player_name"][
        features.index
    ]


def compute_least_squares_ratings(data_dir: str, cutoff: date = date.max) -> list[dict]:
    odds_cte = (
        f"WITH odds AS (FROM main.odds WHERE updated_at < TIMESTAMPTZ '{cutoff}')"
    )
    priced_games = run_sql(
        data_dir, f"{odds_cte} FROM ({load_sql_statement('last_priced_games')})"
    ).to_pandas()
    priced_games = priced_games.query("'' != home_nickname != away_nickname != ''")
    expected = []
    for sport, games in priced_games.groupby("sport"):
        teams = np.unique(games[["home_nickname", "away_nickname"]])
        is_home, is_away = (
            games[[f"{side}_nickname"]].to_numpy() == teams for side in ("home", "away")
        )
        design = np.c_[1.0 * is_home - is_away, np.ones(len(games))]
        log_odds = np.log(games["fair_home"] / (1 - games["fair_home"]))
        penalty = np.diag([1.0] * len(teams) + [0.0])
        *strengths, home_factor = np.exp(
            np.linalg.solve(design.T @ design + penalty, design.T @ log_odds)
        )
        expected += [
            dict(
                sport=sport,
                nickname=team,
                games=count,
                strength=strength,
                home_factor=home_factor,
            )
            for team, count, strength in zip(
                teams, (is_home | is_away).sum(axis=0), strengths
            )
        ]
    return expected


def test_team_ratings_match_least_squares_solution(spark, data_dir):
    actual_df = QUERIES["team_ratings"](spark, data_dir)
    assert_same_rows(
        actual_df, compute_least_squares_ratings(data_dir), query="team_ratings"
    )


def test_backtest_uses_ratings_as_of_week_start(spark, data_dir):
    get_ratings_as_of = cache(
        lambda week_start: compute_least_squares_ratings(data_dir, week_start)
    )
    scores_sql = load_sql_statement("final_scores")
    games_sql = load_sql_statement("named_games")
    expected = []
    for match in to_records(
        run_sql(data_dir, f"FROM ({scores_sql}) NATURAL JOIN ({games_sql})")
    ):
        home = match["home_nickname"]
        away = match["away_nickname"]
        if not (home and away) or home == away:
            continue
        week_start = match["game_day"] - timedelta(match["game_day"].weekday())
        teams = [
            team
            for team in get_ratings_as_of(week_start)
            if team["sport"] == match["sport"]
        ]
        strength_by_team = {team["nickname"]: team["strength"] for team in teams}
        home_factor = teams[0]["home_factor"] if teams else 1
        odds = (
            home_factor * strength_by_team.get(home, 1) / strength_by_team.get(away, 1)
        )
        home_prob = odds / (1 + odds)
        outcome = {"home": 1.0, "tie": 0.5, "away": 0.0}[match["winner"]]
        log_loss = -outcome * np.log(home_prob) + (1 - outcome) * np.log1p(odds)
        expected.append(
            match
            | dict(
                week_start=week_start,
                predicted_home=home_prob,
                outcome=outcome,
                log_loss=log_loss,
            )
        )
    actual_df = QUERIES["ratings_backtest"](spark, data_dir)
    assert_same_rows(actual_df, expected, query="ratings_backtest")


def test_team_ratings_match_when_split_across_blocks(spark, awkward_dir):
    games_df, odds_df = read_tables(spark, awkward_dir, "games", "odds")
    actual_df = ratings.team_ratings(games_df, odds_df, pairings_per_block=12)
    assert_same_rows(actual_df, compute_least_squares_ratings(awkward_dir))


def test_similar_batters_match_brute_force_knn(spark, data_dir):
    features, names = load_standardized_profiles(data_dir)
    neighbours = run_query(spark, data_dir, "similar_batters").sort_values(
        ["id", "place"]
    )
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - features.to_numpy(), axis=2
    )
    distances[names.to_numpy()[:, None] == names.to_numpy()] = np.inf
    pair_indices = tuple(
        features.index.get_indexer(neighbours[id_col])
        for id_col in ("id", "neighbour_id")
    )
    assert np.allclose(neighbours["distance"], distances[pair_indices])
    assert np.allclose(neighbours["distance"], np.sort(distances)[:, :5].ravel())


def test_archetype_clusters_are_compact_and_converged(spark, sample_dir):
    features, _ = load_standardized_profiles(sample_dir)
    assignments = (
        run_query(spark, sample_dir, "batter_archetypes").set_index("id").sort_index()
    )
    centroids = features.groupby(assignments["archetype"]).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.allclose(
        assignments["distance"],
        distances[range(len(assignments)), assignments["archetype"]],
    )
    assert (assignments["distance"] ** 2).sum() <= 0.45 * (
        features.to_numpy() ** 2
    ).sum()
    assert (distances.argmin(axis=1) == assignments["archetype"]).mean() >= 0.95


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_archetypes_with_few_distinct_profiles(spark, distinct):
    metric_values = [0.0] * 300 + [float(value) for value in range(distinct)]
    rows = [
        {"id": row_id, "player_name": "Reed, Sam"}
        | dict.fromkeys(batters.STYLE_METRICS, value)
        for row_id, value in enumerate(metric_values)
    ]
    assignments = to_pandas(
        batters.batter_archetypes(make_df(spark, "player_stats", rows))
    ).sort_values("id")
    assert set(assignments["archetype"]) == set(range(min(distinct, 5)))
    assert assignments["archetype"][:301].nunique() == 1


def test_xwoba_model_beats_mean_baseline(spark, sample_dir):
    predictions = run_query(spark, sample_dir, "xwoba_model")
    stats = run_sql(sample_dir, "FROM player_stats").to_pandas()
    assert sorted(predictions["id"]) == sorted(stats.query("season == 2025")["id"])
    assert np.isfinite(predictions["predicted_xwoba"]).all()
    labelled = predictions.dropna()
    train_mean = stats.query("season < 2025")["xwoba"].mean()
    assert root_mean_square(
        labelled["predicted_xwoba"] - labelled["xwoba"]
    ) <= 0.7 * root_mean_square(train_mean - labelled["xwoba"])


def test_woba_projection_beats_previous_season_baseline(spark, sample_dir):
    seasons = run_sql(sample_dir, load_sql_statement("batter_seasons")).to_pandas()
    by_season = seasons.pivot(index="player_name", columns="season")
    predictions = run_query(spark, sample_dir, "woba_projection").set_index(
        "player_name"
    )
    assert (
        predictions["previous_woba"].to_dict()
        == by_season["woba"][2024].dropna().to_dict()
    )
    is_regular = (by_season["plate_appearances"][[2024, 2025]] >= 300).all(axis=1)
    eval_set = predictions[is_regular[predictions.index]].dropna()
    actual = eval_set["actual_woba"]
    assert root_mean_square(
        eval_set["projected_woba"] - actual
    ) < 0.95 * root_mean_square(eval_set["previous_woba"] - actual)


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (batters.xwoba_model, ["id", "predicted_xwoba"]),
        (batters.woba_projection, ["player_name", "projected_woba"]),
    ],
)
def test_batter_models_have_no_target_leakage(spark, data_dir, model, columns):
    stats_df = read_table(spark, data_dir, "player_stats")
    masked_targets = {
        name: when(col("season") < 2025, col(name)) for name in ("woba", "xwoba")
    }
    masked_predictions_df = model(stats_df.withColumns(masked_targets), 2025).select(
        columns
    )
    assert np.isfinite(to_pandas(masked_predictions_df)[columns[1]]).all()
    assert_same_rows(masked_predictions_df, to_records(model(stats_df, 2025)))


def test_next_move_model_meets_held_out_auc_threshold(spark, sample_dir):
    predictions = QUERIES["next_move_model"](spark, sample_dir)
    assert_shape("next_move_model", predictions, to_records(predictions))
    held_out_sql = f"""
        SELECT *, lead(cents) OVER history AS successor, successor < cents AS shortens
        FROM ({load_sql_statement("home_prices")})
        WINDOW history AS (PARTITION BY sport, game_id, provider ORDER BY updated_at, id)
        QUALIFY successor <> cents AND updated_at >= '{CUTOFF}'
    """
    assert_same_rows(
        predictions.drop("probability"), to_records(run_sql(sample_dir, held_out_sql))
    )
    predictions = to_pandas(predictions)
    positive_ranks = predictions["probability"].rank()[predictions["shortens"]]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions) - len(positive_ranks)
    )
    assert auc >= 0.62


def test_next_move_model_has_no_lookahead_leakage(spark, awkward_dir, tiny_slices):
    odds_df = read_table(spark, awkward_dir, "odds")
    early_odds_df = odds_df.where(col("updated_at") < utc_timestamp("2025-10-15"))
    early_predictions = to_records(prices.next_move_model(early_odds_df, CUTOFF))
    all_predictions_df = prices.next_move_model(odds_df, CUTOFF)
    assert early_predictions
    assert_same_rows(
        all_predictions_df.where(
            col("id").isin([row["id"] for row in early_predictions])
        ),
        early_predictions,
    )


def test_closing_price_model_beats_opening_price_baseline(spark, sample_dir):
    predictions = QUERIES["closing_price_model"](spark, sample_dir)
    assert_shape("closing_price_model", predictions, to_records(predictions))
    held_out_sql = f"""
        FROM ({load_sql_definitions()["opening_closing_lines"]})
        WHERE closed_at > opened_at AND start_ts >= '{CUTOFF}'
          AND abs(COLUMNS('_home|_away')) >= 100
    """
    keys_df = predictions.select("sport", "game_id", "provider")
    assert_same_rows(keys_df, to_records(run_sql(sample_dir, held_out_sql)))
    predictions = to_pandas(predictions)
    assert predictions["predicted_fair"].between(0, 1, inclusive="neither").all()
    closing_prob = predictions["close_fair"]
    assert root_mean_square(
        predictions["predicted_fair"] - closing_prob
    ) < 0.97 * root_mean_square(predictions["open_fair"] - closing_prob)


def test_closing_price_model_has_no_target_leakage(spark, awkward_dir):
    games_df, odds_df = read_tables(spark, awkward_dir, "games", "odds")
    held_out_df = history.opening_closing_lines(games_df, odds_df, 2025).where(
        col("start_ts") >= CUTOFF
    )
    last_open_df = held_out_df.groupBy(*GAME_KEY_COLS).agg(
        F.max("opened_at").alias("all_open")
    )
    is_after_last_open = col("updated_at") > col("all_open")
    perturbed_price = when(is_after_last_open, 900).otherwise(col("moneyline_home"))
    perturbed_odds_df = odds_df.join(
        last_open_df, list(GAME_KEY_COLS), "left"
    ).withColumn("moneyline_home", perturbed_price)
    baseline, perturbed = (
        to_pandas(prices.closing_price_model(games_df, input_df, 2025, CUTOFF))
        for input_df in (odds_df, perturbed_odds_df)
    )
    merged = baseline.merge(perturbed, on=list(GAME_PROVIDER_KEY_COLS))
    assert (merged["close_fair_x"] != merged["close_fair_y"]).any()
    assert np.allclose(merged["predicted_fair_x"], merged["predicted_fair_y"])


def test_win_probability_is_monotonic_in_handicap(spark, data_dir):
    predictions = run_query(spark, data_dir, "win_chance_from_spread").sort_values(
        "away_handicap"
    )
    home_prob = predictions["predicted_fair_home"]
    assert (
        home_prob.is_monotonic_increasing
        and home_prob.between(0, 1, inclusive="neither").all()
    )
    assert (home_prob.groupby(predictions["away_handicap"]).nunique() == 1).all()


def test_win_probability_halves_mean_baseline_mae(spark, sample_dir):
    labelled = run_query(spark, sample_dir, "win_chance_from_spread").dropna()
    held_out = labelled[labelled["held_out"]]
    train_mean = labelled[~labelled["held_out"]]["fair_home"].mean()
    mae = (held_out["predicted_fair_home"] - held_out["fair_home"]).abs().mean()
    assert mae <= 0.5 * (train_mean - held_out["fair_home"]).abs().mean()
