"""Linear and logistic regression models, fitted with MLlib and scored with column expressions."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.operators.frames import cached

log = logging.getLogger(__name__)

_WEIGHT_COLUMN = "_copies"


@dataclass(frozen=True)
class LinearModel:
    """Coefficients for unscaled features, with the feature means and size of the training set."""

    intercept: float
    weights: Mapping[str, float]
    means: Mapping[str, float]
    observations: int

    def score(self) -> Column:
        """Return the prediction of a linear model, or the log-odds of a logistic model."""
        terms = (f"{weight!r}D * {name}" for name, weight in self.weights.items())
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.score()))

    def contribution(self, features: Sequence[str]) -> Column:
        """Return the contribution of ``features`` to a row's score, relative to the training means."""
        terms = (
            f"{self.weights[name]!r}D * ({name} - ({self.means[name]!r}D))"
            for name in features
        )
        return F.expr(" + ".join(terms))


def fit_linear(
    df: DataFrame, label_col: str, features: Sequence[str], reg_param: float = 0.0
) -> LinearModel:
    """Fit a least-squares linear regression. The label and features must be numeric and non-null."""
    return _fit(
        df.withColumn(_WEIGHT_COLUMN, F.lit(1)),
        label_col,
        features,
        "gaussian",
        reg_param,
    )


def fit_logistic(
    df: DataFrame,
    label_col: str,
    features: Sequence[str],
    reg_param: float = 0.0,
    discrete: bool = False,
) -> LinearModel:
    """Fit a logistic regression on a boolean label using Newton's method, which needs few iterations.

    If the features are ``discrete``, identical rows are first aggregated into weighted rows. Each
    iteration then scans only the distinct combinations, whose number does not grow with the data.
    """
    weighted_df = df.groupBy(label_col, *features).agg(
        F.count("*").alias(_WEIGHT_COLUMN)
    )
    return _fit(
        weighted_df if discrete else df.withColumn(_WEIGHT_COLUMN, F.lit(1)),
        label_col,
        features,
        "binomial",
        reg_param,
    )


def _fit(
    df: DataFrame,
    label_col: str,
    features: Sequence[str],
    family: str,
    reg_param: float,
) -> LinearModel:
    """Fit a GLM. Constant features get weight 0; if the label or all features are constant, predict the mean label."""
    columns = [label_col, *features]
    estimator = GeneralizedLinearRegression(
        family=family,
        labelCol=label_col,
        weightCol=_WEIGHT_COLUMN,
        regParam=reg_param,
        tol=1e-8,
    )
    with cached(
        df.selectExpr(
            _WEIGHT_COLUMN, *(f"double({name}) AS {name}" for name in columns)
        )
    ) as training_df:
        stats = training_df.selectExpr(
            f"sum({_WEIGHT_COLUMN}) AS {_WEIGHT_COLUMN}",
            *map(_feature_stats_sql, columns),
        ).first()
        weights = dict.fromkeys(features, 0.0)
        observations = stats[_WEIGHT_COLUMN] or 0
        varying_features = [name for name in features if stats[name].varies]
        if varying_features and stats[label_col].varies:
            # MLlib's initial estimate grows more extreme with the row weight, causing divergence.
            # Normalized weights have the same optimum as counts and initialize every row near even odds.
            normalized_df = training_df.withColumn(
                _WEIGHT_COLUMN, F.col(_WEIGHT_COLUMN) / observations
            )
            model = estimator.fit(
                VectorAssembler(
                    inputCols=varying_features, outputCol="features"
                ).transform(normalized_df)
            )
            if model.summary.numIterations == estimator.getMaxIter():
                log.warning(
                    "The model of %s did not converge; a feature may separate the outcomes",
                    label_col,
                )
            intercept = model.intercept
            weights.update(zip(varying_features, map(float, model.coefficients)))
        else:
            label_mean = stats[label_col].mean
            intercept = (
                _smoothed_log_odds(label_mean, observations)
                if family == "binomial"
                else label_mean
            )
    return LinearModel(
        intercept, weights, {name: stats[name].mean for name in features}, observations
    )


def _feature_stats_sql(name: str) -> str:
    mean_sql = f"coalesce(sum({name} * {_WEIGHT_COLUMN}) / sum({_WEIGHT_COLUMN}), 0D)"
    return f"struct({mean_sql} AS mean, min({name}) < max({name}) AS varies) AS {name}"


def _smoothed_log_odds(positive_rate: float, observations: int) -> float:
    return math.log(
        (positive_rate * observations + 0.5)
        / ((1 - positive_rate) * observations + 0.5)
    )
