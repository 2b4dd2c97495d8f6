"""Train, save and apply the follow prediction model."""

from __future__ import annotations

from dataclasses import astuple, fields

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.prediction import FollowModel, fit_follow_model, follow_examples
from linkloom.plans.lineage import materialize
from linkloom.plans.rows import create_small_df
from linkloom.sources.publishing import OutputPublisher
from linkloom.sources.warehouse import read_edge_table, read_table

_MODEL_SCHEMA = ", ".join(f"{field.name} double" for field in fields(FollowModel))


def predict_follows(
    spark: SparkSession,
    pairs_table: str,
    edges_table: str,
    events_table: str,
    output: str,
) -> DataFrame:
    """Train and save a model of which viewed accounts get followed, then score every pair."""
    publisher = OutputPublisher(
        spark, "follow-model", [pairs_table, edges_table, events_table]
    )
    examples = materialize(
        follow_examples(
            read_table(spark, pairs_table, "account_pairs"),
            read_edge_table(spark, edges_table),
            read_table(spark, events_table, "follow_events"),
        )
    ).df
    publisher.publish(
        output, lambda path: save_follow_model(spark, fit_follow_model(examples), path)
    )
    return examples.withColumn("score", load_follow_model(spark, output).chance())


def save_follow_model(spark: SparkSession, model: FollowModel, path: str) -> None:
    create_small_df(spark, [astuple(model)], _MODEL_SCHEMA).write.parquet(path)


def load_follow_model(spark: SparkSession, path: str) -> FollowModel:
    return FollowModel(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())
