import math
import random

import numpy as np

from linkloom.operators.prediction import fit_follow_model
from linkloom.plans.rows import create_small_df
from linkloom.queries.paths import follow_prediction
from tests import brute_force
from tests.comparing import rows
from tests.samples import make_event, write_warehouse

EXAMPLES_SCHEMA = (
    "routes long, dst_followers long, dst_follows boolean, followed boolean"
)


def generate_examples(seed):
    rng, examples = random.Random(seed), []
    for _ in range(4000):
        routes = rng.randrange(5)
        followers = rng.randrange(500)
        dst_follows = rng.random() < 0.2
        odds = math.exp(
            1.5 * math.log1p(routes) - 0.5 * math.log1p(followers) + 2 * dst_follows
        )
        examples.append(
            (routes, followers, dst_follows, rng.random() < odds / (1 + odds))
        )
    return examples


def test_holdout_log_loss_is_near_optimal(spark):
    model = fit_follow_model(
        create_small_df(spark, generate_examples(1), EXAMPLES_SCHEMA)
    )
    holdout_df = create_small_df(
        spark, generate_examples(2), EXAMPLES_SCHEMA
    ).withColumn("score", model.chance())
    routes, followers, dst_follows, labels, scores = map(
        np.array, zip(*rows(holdout_df))
    )
    features = np.column_stack([np.log1p(routes), np.log1p(followers), dst_follows])
    min_loss = brute_force.min_logistic_loss(features, labels)
    assert brute_force.log_loss(scores, labels) <= min_loss + 0.01


def test_probabilities_are_strictly_between_zero_and_one(spark):
    for labels in ([False, False], [True, True], [False, True]):
        train_df = create_small_df(
            spark, [(0, 1, False, labels[0]), (9, 1, False, labels[1])], EXAMPLES_SCHEMA
        )
        scores = [
            row[-1]
            for row in rows(
                train_df.withColumn("p", fit_follow_model(train_df).chance())
            )
        ]
        assert all(0 < score < 1 for score in scores)
        assert brute_force.log_loss(scores, labels) < 0.01


def test_scores_only_distinct_pairs_without_existing_edge(spark, tmp_path):
    warehouse = write_warehouse(
        tmp_path,
        follow_edges=[(1, 2), (2, 3), (2, 3), (3, 1), (3, 3), (None, 3)],
        account_pairs=[
            (1, 1, 3),
            (2, 1, 3),
            (3, 1, 2),
            (4, 2, 2),
            (5, None, 2),
            (6, 1, 9),
        ],
        follow_events=[
            make_event(1, 1, 3, "follow", None),
            make_event(2, 1, 9, "FOLLOW", 0),
        ],
    )
    scored_df = follow_prediction(spark, warehouse).drop("score")
    assert rows(scored_df) == [(1, 3, 1, 1, True, True), (1, 9, 0, 0, False, False)]
