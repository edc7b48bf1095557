"""Linear models that are fitted by MLlib and applied as plain column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, greatest, least, lit

# Minimal regularisation to keep the fit well defined when features are constant or collinear.
_REG_PARAM = 1e-5


@dataclass(frozen=True)
class LinearModel:
    """Weights for named feature expressions. A model fitted on no rows has no weights and scores 0."""

    features: Mapping[str, Column]
    weights: Mapping[str, float]
    intercept: float

    def score(self) -> Column:
        """Return the prediction as a column expression, in log odds for a logistic model."""
        terms = [weight * self.features[name] for name, weight in self.weights.items()]
        return sum(terms, lit(self.intercept))


def _fit_linear_model(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    weight: Column | float,
) -> LinearModel:
    feature_array = array(*[feature.cast("double") for feature in features.values()])
    examples = df.where(label.isNotNull() & (lit(weight) > 0)).select(
        array_to_vector(feature_array).alias("features"),
        label.cast("double").alias("label"),
        lit(weight).cast("double").alias("weight"),
    )
    if examples.isEmpty():
        return LinearModel(features, {}, 0.0)
    model = estimator.setWeightCol("weight").setRegParam(_REG_PARAM).fit(examples)
    weights = dict(zip(features, map(float, model.coefficients)))
    return LinearModel(features, weights, model.intercept)


def fit_least_squares(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    weight: Column | float = 1.0,
) -> LinearModel:
    """Fit a linear regression on labelled rows with a positive weight. Features must be non-null."""
    return _fit_linear_model(
        LinearRegression(solver="normal"), df, features, label, weight
    )


def fit_logistic(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearModel:
    """Fit a logistic regression for a boolean label. Features must be non-null."""
    return _fit_linear_model(
        LogisticRegression(family="binomial"), df, features, label, 1.0
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))
