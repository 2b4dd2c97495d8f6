"""Link prediction: estimate the probability that a user follows an account they viewed."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, greatest, least, lit, log1p, when

from linkloom.functions.aggregates import total
from linkloom.operators.edges import drop_self_loops
from linkloom.operators.pairs import PAIR_KEY, describe_pairs
from linkloom.plans.lineage import materialize

FEATURES = ("routes", "dst_followers", "dst_follows")

# Clip the log-odds so that a probability is never exactly 0 or 1.
_MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class FollowModel:
    """A logistic regression model on ln(1 + routes), ln(1 + dst_followers) and dst_follows."""

    intercept: float
    routes: float = 0.0
    dst_followers: float = 0.0
    dst_follows: float = 0.0

    def chance(self) -> Column:
        weights = (self.routes, self.dst_followers, self.dst_follows)
        log_odds = self.intercept + sum(
            w * x for w, x in zip(weights, _inputs(), strict=True)
        )
        clipped = least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS))
        return 1 / (1 + exp(-clipped))


def follow_examples(pairs: DataFrame, edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``FEATURES`` and a ``followed`` label for each distinct pair with no edge yet."""
    features = describe_pairs(drop_self_loops(pairs), edges).where("NOT src_follows")
    follows = events.where("change_kind = 'follow'").selectExpr(
        "follower AS src", "followee AS dst", "true AS followed"
    )
    labelled = features.select(*PAIR_KEY, *FEATURES).join(
        follows.distinct(), PAIR_KEY, "left"
    )
    return labelled.fillna(False, ["followed"])


def fit_follow_model(examples: DataFrame) -> FollowModel:
    """Fit by maximum likelihood, after aggregating identical examples into weighted rows."""
    weighted = materialize(
        examples.groupBy(*FEATURES, "followed").count(),
        followed=total(when(col("followed"), col("count"))),
        passed=total(when(~col("followed"), col("count"))),
    )
    num_positive = weighted.metrics["followed"]
    num_negative = weighted.metrics["passed"]
    if not num_positive or not num_negative:
        return FollowModel(math.copysign(_MAX_LOG_ODDS, num_positive - num_negative))
    training_df = weighted.df.select(
        array_to_vector(array(*_inputs())).alias("features"),
        col("followed").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count").fit(training_df)
    return FollowModel(model.intercept, *map(float, model.coefficients.toArray()))


def _inputs() -> list[Column]:
    return [log1p("routes"), log1p("dst_followers"), col("dst_follows").cast("double")]
