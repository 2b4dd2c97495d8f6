"""Operators for the follow/unfollow log, which may contain late, duplicate or incomplete events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from linkloom.plans.joins import lookup_join
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import OrderedRows

EVENT_ORDER = ("event_time", "event_id")


def rejection_reason() -> Column:
    """Return ``missing_value`` or ``unknown_kind`` for an invalid raw event, or null if valid."""
    required_columns = (
        "event_id",
        "follower",
        "followee",
        "change_kind",
        "event_time",
        "logged_at",
    )
    has_nulls = expr(" OR ".join(f"{column} IS NULL" for column in required_columns))
    is_unknown_kind = ~col("change_kind").isin("follow", "unfollow")
    return when(has_nulls, "missing_value").when(is_unknown_kind, "unknown_kind")


def usable_events(raw_events: DataFrame) -> DataFrame:
    """Return the valid events, without deduplicating redeliveries.

    The output columns are ``event_id``, ``src``, ``dst``, ``event_time`` and ``following``.
    """
    return raw_events.where(rejection_reason().isNull()).selectExpr(
        "event_id",
        "follower AS src",
        "followee AS dst",
        "event_time",
        "change_kind = 'follow' AS following",
    )


def latest_event_agg() -> Column:
    """Aggregate to a struct of the latest event's ``event_time``, ``event_id`` and ``following``."""
    return F.max(struct(*EVENT_ORDER, "following"))


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each ``(src, dst)`` pair. Expects validated ``events``."""
    latest = events.groupBy("src", "dst").agg(latest_event_agg().alias("last"))
    return latest.select("src", "dst", "last.*")


def apply_events(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Merge valid ``events`` into distinct ``edges``, applying the latest event for each pair."""
    merged = edges.join(get_latest_events(events), ["src", "dst"], "full")
    return merged.where("following IS NOT FALSE").select("src", "dst")


def time_bucket(timestamp: Column | str, duration: timedelta) -> Column:
    """Return a timestamp's bucket index, counting buckets of ``duration`` from the UTC epoch."""
    micros = unix_micros(timestamp)
    bucket_micros = lit(duration // timedelta(microseconds=1))
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def follow_intervals(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per interval in which ``src`` followed ``dst``, numbered by ``spell_no``.

    Each of the distinct ``edges`` starts with an interval whose ``valid_from`` is null.
    ``valid_to`` is null for open intervals. Only the events need ordering, and no single task has
    to hold all events of a pair.
    """
    edge_keys = ["src", "dst"]
    deduped_events = materialize(events.distinct()).df
    existing_edges = materialize(
        edges.join(deduped_events.select(*edge_keys).distinct(), edge_keys, "left_semi")
    )
    flagged_events = lookup_join(
        deduped_events,
        existing_edges.df.withColumn("stored", lit(True)),
        edge_keys,
        existing_edges.rows,
        "left",
    )
    following = col("following")
    initially_following = col("stored").isNotNull()
    transitions = (
        OrderedRows.of(flagged_events, edge_keys, EVENT_ORDER)
        .max_before(previous=struct(*EVENT_ORDER, following))
        .where(following != coalesce("previous.following", initially_following))
        .sum_before(opened=following.cast("int"))
    )
    interval_no = (
        initially_following.cast("int") + col("opened") + following.cast("int")
    )
    boundaries = transitions.df.select(
        *edge_keys, interval_no.cast("int").alias("spell_no"), following, "event_time"
    )
    return (
        boundaries.unionByName(
            edges.withColumn("spell_no", lit(1)), allowMissingColumns=True
        )
        .groupBy(*edge_keys, "spell_no")
        .agg(
            expr("max(event_time) FILTER (WHERE following) AS valid_from"),
            expr("max(event_time) FILTER (WHERE NOT following) AS valid_to"),
        )
    )


def sessionize_follows(
    follows: DataFrame, gap: timedelta, min_follows: int
) -> DataFrame:
    """Sessionize follows by ``src`` and return sessions with at least ``min_follows`` follows.

    Inactivity longer than ``gap`` ends a session, so follows in the same time bucket of length
    ``gap`` always share one. Pre-aggregating by bucket limits each account's window to one row per
    bucket, however active the account is.
    """
    bucketed_follows = materialize(
        follows.withColumn("slot", time_bucket("event_time", gap))
    ).df
    bucket_stats = bucketed_follows.groupBy("src", "slot").agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        count("*").alias("n"),
    )
    account_window = Window.partitionBy("src").orderBy("slot")
    is_same_session = col("first") <= lag("last").over(account_window) + lit(gap)
    started_at = F.max(when(is_same_session, None).otherwise(col("first"))).over(
        account_window
    )
    session_buckets = materialize(
        bucket_stats.withColumn("started_at", started_at)
        .withColumn("n", F.sum("n").over(Window.partitionBy("src", "started_at")))
        .where(col("n") >= min_follows)
        .select("src", "slot", "started_at")
    )
    return (
        lookup_join(
            bucketed_follows, session_buckets.df, ["src", "slot"], session_buckets.rows
        )
        .groupBy("src", "started_at")
        .agg(
            F.max("event_time").alias("ended_at"),
            count("*").alias("follow_count"),
            count_distinct("dst").alias("followees"),
        )
    )


def compare_crawl(stored_edges: DataFrame, crawled_edges: DataFrame) -> DataFrame:
    """Diff stored edges against a partial crawl and return each distinct edge's ``status``.

    The crawl replaces the adjacency list of every follower it covers. The status is ``confirmed``,
    ``added``, ``removed``, or ``untouched`` if the follower was not crawled.
    """
    crawled_followers = materialize(
        crawled_edges.select("src", lit(True).alias("covered")).distinct()
    )
    all_edges = (
        stored_edges.select("src", "dst", lit(False).alias("crawled"))
        .union(crawled_edges.select("src", "dst", lit(True)))
        .groupBy("src", "dst")
        .agg(
            bool_and("crawled").alias("only_crawled"),
            bool_or("crawled").alias("crawled"),
        )
    )
    status = (
        when(col("only_crawled"), "added")
        .when(col("crawled"), "confirmed")
        .when(col("covered"), "removed")
        .otherwise("untouched")
    )
    flagged_edges = lookup_join(
        all_edges, crawled_followers.df, "src", crawled_followers.rows, "left"
    )
    return flagged_edges.select("src", "dst", status.alias("status"))
