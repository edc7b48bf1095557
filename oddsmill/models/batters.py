"""Batter comparables, hitting styles and forecasts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from oddsmill.models.linear import clamp, fit_least_squares
from oddsmill.operators.neighbours import nearest_neighbours
from oddsmill.plans.players import batter_seasons
from oddsmill.session import materialize

STYLE_METRICS = [
    "strikeout_rate",
    "walk_rate",
    "barrel_pct",
    "hard_hit_pct",
    "whiff_pct",
    "swing_pct",
]
XWOBA_PREDICTORS = [*STYLE_METRICS, "la_sweet_spot_pct", "ev50", "adjusted_ev"]

# Projections weight the last three seasons and add a prior of this many average plate appearances.
SEASON_WEIGHTS = (1.0, 0.8, 0.6)
PRIOR_PLATE_APPEARANCES = 240


def build_style_profiles(player_stats: DataFrame) -> DataFrame:
    """Standardise the style metrics as z-scores, dropping rows where any of them is missing."""
    profiles = player_stats.dropna(subset=STYLE_METRICS)
    metric_stats = profiles.agg(
        *[
            struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
            for name in STYLE_METRICS
        ]
    ).first()
    z_scores = [
        ((col(name) - mean) / stddev if stddev else lit(0.0)).alias(name)
        for name, (mean, stddev) in zip(STYLE_METRICS, metric_stats)
    ]
    return profiles.select("id", "player_name", "season", *z_scores)


def similar_batters(player_stats: DataFrame, k: int = 5) -> DataFrame:
    """Find each batter season's `k` nearest neighbours by style among other players' seasons."""
    points = (
        build_style_profiles(player_stats)
        .withColumnRenamed("player_name", "owner")
        .drop("season")
    )
    return nearest_neighbours(points, STYLE_METRICS, k)


def _assign_archetypes(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Cluster with k-means, or give each distinct profile its own cluster if there are few enough."""
    distinct_styles = [
        row.style for row in profiles.select("style").distinct().take(num_clusters + 1)
    ]
    if len(distinct_styles) <= num_clusters:
        centroids = lit(sorted(distinct_styles)).cast("array<array<double>>")
        cluster_id = array_position(centroids, col("style")) - 1
        return profiles.withColumn("archetype", cluster_id.cast("int"))
    vectors = profiles.withColumn("features", array_to_vector("style"))
    k_means = KMeans(
        k=num_clusters, seed=seed, tol=0.01, maxIter=40, predictionCol="archetype"
    )
    return k_means.fit(vectors).transform(vectors)


def batter_archetypes(
    player_stats: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each batter season's `archetype` cluster and its `distance` from the centroid."""
    profiles = build_style_profiles(player_stats).withColumn(
        "style", array(*STYLE_METRICS)
    )
    clustered = _assign_archetypes(profiles, num_clusters, seed)
    means = dict(
        clustered.groupBy("archetype").agg(array(*map(avg, STYLE_METRICS))).collect()
    )
    centroids = lit([means.get(cluster_id) for cluster_id in range(num_clusters)]).cast(
        "array<array<double>>"
    )
    centroid = get(centroids, "archetype")
    squared_diffs = [
        (col(name) - centroid[axis]) ** 2 for axis, name in enumerate(STYLE_METRICS)
    ]
    return clustered.select(
        "id",
        "player_name",
        "season",
        "archetype",
        sqrt(sum(squared_diffs)).alias("distance"),
    )


def xwoba_model(player_stats: DataFrame, season: int) -> DataFrame:
    """Predict a season's xwOBA from contact and plate discipline, training on earlier seasons.

    Missing predictors are imputed with the training median. Predictors are winsorised at the 1st
    and 99th percentiles, because small samples produce extreme rates.
    """
    training = player_stats.where((col("season") < season) & isnotnull("xwoba"))
    predictor_quantiles = training.approxQuantile(
        XWOBA_PREDICTORS, [0.01, 0.5, 0.99], relativeError=0.001
    )
    features = {}
    for name, quantiles in zip(XWOBA_PREDICTORS, predictor_quantiles):
        low, median, high = quantiles or (0.0, 0.0, 0.0)
        features[name] = clamp(coalesce(name, lit(median)), low, high)
    model = fit_least_squares(training, features, col("xwoba"))
    return player_stats.where(col("season") == season).select(
        "id", "player_name", "xwoba", model.score().alias("predicted_xwoba")
    )


def woba_projection(player_stats: DataFrame, season: int) -> DataFrame:
    """Forecast a season's wOBA for each batter with a wOBA in the previous season.

    Recent wOBA and xwOBA are weighted by playing time and shrunk toward a common prior, more
    strongly for batters with fewer plate appearances. The prior and the blend of the two metrics
    are fitted on the outcomes of earlier seasons.
    """
    years_back = col("years_back")
    recency_weight = get(lit([0.0, *SEASON_WEIGHTS]), years_back)
    playing_time = greatest("plate_appearances", lit(0))
    features = {}
    for metric in ("woba", "xwoba"):
        weight = when(isnotnull(metric), recency_weight * playing_time).otherwise(0.0)
        total_weight = F.sum(weight) + PRIOR_PLATE_APPEARANCES
        features[f"own_{metric}"] = (
            F.sum(weight * coalesce(metric, lit(0.0))) / total_weight
        )
        features[f"prior_share_{metric}"] = PRIOR_PLATE_APPEARANCES / total_weight
    histories = (
        batter_seasons(player_stats, "plate_appearances", "woba", "xwoba")
        .where(col("season") <= season)
        .withColumn("years_back", explode(sequence(lit(0), lit(len(SEASON_WEIGHTS)))))
        .groupBy("player_name", (col("season") + years_back).alias("target"))
        .agg(
            F.max(when(years_back == 1, col("woba"))).alias("previous_woba"),
            F.max(when(years_back == 0, col("woba"))).alias("actual_woba"),
            F.max(when(years_back == 0, playing_time)).alias("played"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .where(isnotnull("previous_woba"))
    )
    histories = materialize(histories, "batter-histories")
    model = fit_least_squares(
        histories.where(col("target") < season),
        {name: col(name) for name in features},
        label=col("actual_woba"),
        weight=col("played"),
    )
    projected = model.score() if model.weights else col("previous_woba")
    return histories.where(col("target") == season).select(
        "player_name", "previous_woba", "actual_woba", projected.alias("projected_woba")
    )
