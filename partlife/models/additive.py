"""Generalized linear models over categorical features, fitted by aggregation.

A row's score is the sum of one effect per feature, such as its type, make and account. Accounts
and names have unbounded cardinality, so the effects are stored as tables and joined in, rather
than as one coefficient vector that every task would have to hold in memory.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.operators.keyed import lookup
from partlife.storage.scratch import materialize, materialize_with_metric


@dataclass(frozen=True)
class Family:
    """A GLM response family. `start` aggregates the labels into the intercept.

    `residual` and `weight` are the gradient and the curvature of a row's log-likelihood at its
    score. `prior` is the L2 penalty: the total weight at which an effect is shrunk by half.
    """

    start: Callable[[Column], Column]
    residual: Callable[[Column, Column], Column]
    weight: Callable[[Column], Column]
    prediction: Callable[[Column], Column]
    prior: float


def _logistic(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


# A positive amount, modelled on a log scale. Residuals are clipped to limit the effect of outliers.
AMOUNT = Family(
    start=lambda label: F.avg(F.ln(label)),
    residual=lambda label, score: F.greatest(
        F.lit(-2), F.least(F.lit(2), F.ln(label) - score)
    ),
    weight=lambda score: F.lit(1),
    prediction=F.exp,
    prior=8.0,
)

# The probability that a boolean label is true, modelled by its log odds.
PROBABILITY = Family(
    start=lambda label: F.when(
        F.count(label) > 0, F.ln((F.count_if(label) + 1) / (F.count_if(~label) + 1))
    ),
    residual=lambda label, score: label.cast("double") - _logistic(score),
    weight=lambda score: _logistic(score) * _logistic(-score),
    prediction=_logistic,
    prior=2.0,
)

# Clip effects: far from the optimum, a Newton step can overshoot arbitrarily for a rare outcome.
_MAX_EFFECT = 3.0


def fit_and_predict(
    df: DataFrame, label: Column, feature_cols: Sequence[str], family: Family
) -> DataFrame:
    """Fit on the rows with a non-null `label` and add `prediction` to all rows.

    Features are fitted sequentially, each by one penalised Newton step on the residuals of the
    earlier ones, so list them from coarse to fine. Without labels, predictions are null.
    """
    df, intercept = materialize_with_metric(df, family.start(label))
    scored = df.withColumn("_score", F.lit(intercept).cast("double"))
    score = F.col("_score")
    step = F.sum(family.residual(label, score)) / (
        F.sum(family.weight(score)) + family.prior
    )
    effect = F.greatest(F.lit(-_MAX_EFFECT), F.least(F.lit(_MAX_EFFECT), step))
    for feature_col in feature_cols:
        labelled = scored.filter(label.isNotNull() & F.isnotnull(feature_col))
        effects = materialize(
            labelled.groupBy(feature_col).agg(effect.alias("_effect"))
        )
        scored = (
            lookup(scored, effects, [feature_col])
            .withColumn("_score", F.expr("_score + coalesce(_effect, 0)"))
            .drop("_effect")
        )
    return scored.withColumn("prediction", family.prediction(score)).drop("_score")
