"""Logistic regression that is trained by MLlib and applied as a plain column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, exp, lit

RIDGE_PRIOR_WEIGHT = 5.0
MAX_ITERATIONS = 50
# Round coefficients for reproducibility: further digits depend on task completion order.
_DECIMALS = 6


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with an intercept and one weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        terms = (weight * features[name] for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def fit(
    train_df: DataFrame, label: Column, features: Mapping[str, Column]
) -> LogisticModel | None:
    """Fit a binary classifier on finite features. Return None unless both classes are present."""
    row_count, positive_count = train_df.agg(count("*"), count_if(label)).first()
    if positive_count in (0, row_count):
        return None
    vectors = train_df.select(
        label.cast("double").alias("label"),
        array_to_vector(array(*features.values()).cast("array<double>")).alias(
            "features"
        ),
    )
    estimator = LogisticRegression(
        regParam=RIDGE_PRIOR_WEIGHT / row_count, maxIter=MAX_ITERATIONS, tol=1e-5
    )
    model = estimator.fit(vectors)
    weights = model.coefficients.toArray().round(_DECIMALS).tolist()
    return LogisticModel(
        round(model.intercept, _DECIMALS), dict(zip(features, weights))
    )
