"""Reports on two-hop paths and connectivity between account pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.prediction import predict_follows
from linkloom.operators import pairs, paths, reach, second_degree
from linkloom.plans.lineage import scratch_path
from linkloom.queries.sql_parts import (
    CLOSED_PATHS_CTE,
    CLOSED_WALKS_CTE,
    CRAWLED_EDGES_CTE,
    DEGREES_CTE,
    EDGES_CTE,
    PATHS_CTE,
    SIMPLE_EDGES_CTE,
    VERTICES_CTE,
)
from linkloom.sources.warehouse import Warehouse


def two_hop_cardinality(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the exact number of two-hop paths in the main crawl."""
    return paths.two_hop_cardinality(Warehouse(spark, warehouse).edges())


TWO_HOP_CARDINALITY_SQL = (
    f"WITH {EDGES_CTE}, {PATHS_CTE} SELECT count(*) AS paths FROM paths"
)


def two_hop_paths_shuffle(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the later crawl's two-hop paths using a shuffle join."""
    return paths.two_hop_paths(Warehouse(spark, warehouse).crawled_edges(), "shuffle")


def two_hop_paths_broadcast(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the later crawl's two-hop paths using a broadcast join if the edges fit."""
    return paths.two_hop_paths(Warehouse(spark, warehouse).crawled_edges(), "broadcast")


TWO_HOP_PATHS_SQL = f"WITH {CRAWLED_EDGES_CTE}, {PATHS_CTE} SELECT src, dst FROM paths"


def close_paths(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the later crawl's two-hop paths, once per closing edge from ``dst`` to ``src``."""
    edges_df = Warehouse(spark, warehouse).crawled_edges()
    return paths.close_paths(paths.two_hop_paths(edges_df), edges_df)


CLOSE_PATHS_SQL = (
    f"WITH {CRAWLED_EDGES_CTE}, {CLOSED_WALKS_CTE} SELECT src, dst FROM walks"
)


def close_paths_semi(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the later crawl's two-hop paths that have at least one closing edge (semi join)."""
    edges_df = Warehouse(spark, warehouse).crawled_edges()
    return paths.close_paths(paths.two_hop_paths(edges_df), edges_df, closing="semi")


CLOSE_PATHS_SEMI_SQL = (
    f"WITH {CRAWLED_EDGES_CTE}, {CLOSED_PATHS_CTE} SELECT src, dst FROM closed"
)


def close_stored_paths(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the stored pairs that have a closing edge from ``dst`` to ``src``."""
    tables = Warehouse(spark, warehouse)
    return paths.with_closing_edges(tables.pairs(), tables.edges())


CLOSE_STORED_PATHS_SQL = """
SELECT pair_id, src, dst, count(*) AS closing_edges
FROM account_pairs JOIN follow_edges ON follower = dst AND followee = src GROUP BY ALL"""


def two_hop_hotspots(
    spark: SparkSession, warehouse: str, limit: int = 100
) -> DataFrame:
    """Return the top intermediate accounts by two-hop path count; these drive path job cost."""
    hotspots_df = paths.two_hop_hotspots(Warehouse(spark, warehouse).edges(), limit)
    return hotspots_df.withColumnRenamed("id", "account_id")


TWO_HOP_HOTSPOTS_SQL = f"""
WITH {EDGES_CTE}, {DEGREES_CTE}
SELECT (row_number() OVER (ORDER BY paths DESC, id))::INT AS place, id AS account_id,
       in_degree, out_degree, paths, paths / sum(paths) OVER () AS path_share
FROM (SELECT *, in_degree * out_degree AS paths FROM degrees)
WHERE paths > 0 QUALIFY place <= 100"""


def id_bound_for_path_budget(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the largest ID bounds that retain at most 1%, 10% and 50% of all two-hop paths."""
    return paths.bounds_for_path_budgets(
        Warehouse(spark, warehouse).edges(), [1, 10, 50]
    )


ID_BOUND_FOR_PATH_BUDGET_SQL = f"""
WITH {EDGES_CTE}, {VERTICES_CTE}, {PATHS_CTE}, entering AS (
    SELECT id, 0 AS edge, 0 AS path FROM vertices
    UNION ALL SELECT greatest(src, dst), 1, 0 FROM edges
    UNION ALL SELECT greatest(src, via, dst), 0, 1 FROM paths),
below AS (
    SELECT id, (sum(sum(edge)) OVER (ORDER BY id) - sum(edge))::BIGINT AS edges,
           (sum(sum(path)) OVER (ORDER BY id) - sum(path))::BIGINT AS paths
    FROM entering GROUP BY id),
budgets AS (
    SELECT budget_percent, (SELECT count(*) FROM paths) * budget_percent // 100 AS budget
    FROM unnest([1, 10, 50]) t(budget_percent))
SELECT budget_percent, budget, id AS max_id, edges, paths FROM budgets JOIN below ON paths <= budget
QUALIFY id = max(id) OVER (PARTITION BY budget_percent)"""


def follow_recommendations(
    spark: SparkSession, warehouse: str, limit: int = 5
) -> DataFrame:
    """Recommend new follows per account, ranked by how many of its followees follow each one."""
    recommendations_df = second_degree.recommend_follows(
        Warehouse(spark, warehouse).edges(), limit
    )
    return recommendations_df.toDF("account_id", "place", "suggested_id", "routes")


FOLLOW_RECOMMENDATIONS_SQL = f"""
WITH {SIMPLE_EDGES_CTE}, {PATHS_CTE}
SELECT src AS account_id,
       (row_number() OVER (PARTITION BY src ORDER BY count(*) DESC, dst))::INT AS place,
       dst AS suggested_id, count(*) AS routes
FROM paths ANTI JOIN edges USING (src, dst) WHERE src <> dst GROUP BY src, dst QUALIFY place <= 5"""


def two_hop_audience(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the distinct accounts each account reaches through followers and their followers."""
    audiences_df = second_degree.two_hop_audience(Warehouse(spark, warehouse).edges())
    return audiences_df.withColumnRenamed("id", "account_id")


TWO_HOP_AUDIENCE_SQL = f"""
WITH {SIMPLE_EDGES_CTE}, {DEGREES_CTE}, {PATHS_CTE},
near AS (SELECT src, dst FROM edges UNION SELECT src, dst FROM paths WHERE src <> dst)
SELECT id AS account_id, in_degree AS followers,
       (SELECT count(*) FROM near WHERE dst = id) AS audience
FROM degrees"""


def approx_three_hop_audience(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate each account's audience size within three hops, excluding the account itself."""
    audiences_df = reach.estimate_audiences(Warehouse(spark, warehouse).edges(), hops=3)
    return audiences_df.toDF("account_id", "audience_estimate")


def pair_connections(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return direct follow flags, two-hop path counts and follower overlap for each stored pair."""
    tables = Warehouse(spark, warehouse)
    return pairs.pair_connections(tables.pairs(), tables.edges()).drop(
        "src", "dst", "dst_followers"
    )


PAIR_CONNECTIONS_SQL = f"""
WITH {SIMPLE_EDGES_CTE}, {PATHS_CTE}, counted AS (
    SELECT pair_id,
           EXISTS (FROM edges e WHERE e.src = p.src AND e.dst = p.dst) AS src_follows,
           EXISTS (FROM edges e WHERE e.src = p.dst AND e.dst = p.src) AS dst_follows,
           (SELECT count(*) FROM paths r WHERE r.src = p.src AND r.dst = p.dst) AS routes,
           (SELECT count(*) FROM edges a JOIN edges b ON a.src = b.src
            WHERE a.dst = p.src AND b.dst = p.dst) AS common_followers,
           (SELECT count(*) FROM edges e WHERE e.dst = p.src)
           + (SELECT count(*) FROM edges e WHERE e.dst = p.dst) AS follows
    FROM account_pairs p WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT * EXCLUDE (follows), common_followers / nullif(follows - common_followers, 0) AS overlap
FROM counted"""


def pair_separation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the degrees of separation for each stored pair, up to three hops."""
    tables = Warehouse(spark, warehouse)
    return pairs.pair_separation(tables.pairs(), tables.edges()).select(
        "pair_id", "separation"
    )


PAIR_SEPARATION_SQL = f"""
WITH {SIMPLE_EDGES_CTE}, pairs AS (FROM account_pairs WHERE src IS NOT NULL AND dst IS NOT NULL),
one AS (SELECT pair_id, e.dst AS src, p.dst FROM pairs p JOIN edges e ON e.src = p.src),
two AS (SELECT pair_id, e.dst AS src, p.dst FROM one p JOIN edges e ON e.src = p.src),
found AS (
    SELECT pair_id, if(src = dst, 0, NULL) AS hops FROM pairs
    UNION ALL SELECT pair_id, 1 FROM one WHERE src = dst
    UNION ALL SELECT pair_id, 2 FROM two WHERE src = dst
    UNION ALL SELECT pair_id, 3 FROM two JOIN edges USING (src, dst))
SELECT pair_id, min(hops) AS separation FROM found GROUP BY pair_id"""


def follow_prediction(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict the follow probability for each viewed account that is not yet followed."""
    table_paths = map(
        Warehouse(spark, warehouse).path,
        ("account_pairs", "follow_edges", "follow_events"),
    )
    return predict_follows(spark, *table_paths, scratch_path(spark))
