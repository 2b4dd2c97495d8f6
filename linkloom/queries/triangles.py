"""Reports on triangles in the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import triangles
from linkloom.queries.sql_parts import (
    CLOSED_PATHS_CTE,
    CLOSED_WALKS_CTE,
    UNDIRECTED_EDGES_CTE,
    DEGREES_CTE,
    EDGES_CTE,
    SIMPLE_EDGES_CTE,
    VERTICES_CTE,
)
from linkloom.sources.warehouse import Warehouse

# Typical id upper bounds for bounded triangle counts.
ID_BOUNDS = (10_000, 20_000, 50_000, 65_000)


def closed_walk_count(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count closed walks of length three, counting each rotation separately."""
    return triangles.closed_walk_count(Warehouse(spark, warehouse).edges())


CLOSED_WALK_COUNT_SQL = (
    f"WITH {EDGES_CTE}, {CLOSED_WALKS_CTE} SELECT count(*) AS closed_walks FROM walks"
)


def triangle_count_shuffle(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count directed triangles using only shuffle joins."""
    edges = Warehouse(spark, warehouse).edges()
    return triangles.triangle_count(edges, strategy="shuffle").select("triangles")


def triangle_count_broadcast(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count directed triangles, using broadcast joins if the graph is small enough."""
    edges = Warehouse(spark, warehouse).edges()
    return triangles.triangle_count(edges, strategy="broadcast").select("triangles")


TRIANGLE_COUNT_SQL = (
    f"WITH {EDGES_CTE}, {CLOSED_WALKS_CTE} SELECT count(*) // 3 AS triangles FROM walks"
)


def triangle_count_semi(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count directed triangles with a semi join, so duplicate edges close a path only once."""
    edges = Warehouse(spark, warehouse).edges()
    return triangles.triangle_count(edges, closing="semi", strategy="broadcast").select(
        "triangles"
    )


TRIANGLE_COUNT_SEMI_SQL = f"""
WITH {EDGES_CTE}, {CLOSED_PATHS_CTE} SELECT count(*) // 3 AS triangles FROM closed"""


def approx_triangle_count(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the number of cycles of three distinct accounts to within 10%."""
    return triangles.estimate_triangles(Warehouse(spark, warehouse).edges())


def id_bound_sweep(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count edges, paths and triangles at each id bound."""
    return triangles.sweep_id_bounds(Warehouse(spark, warehouse).edges(), ID_BOUNDS)


ID_BOUND_SWEEP_SQL = f"""
WITH {EDGES_CTE}, {CLOSED_WALKS_CTE}
SELECT *, closed_walks // 3 AS triangles FROM (
    SELECT max_id,
           (SELECT count(*) FROM edges WHERE greatest(src, dst) < max_id) AS edges,
           (SELECT count(*) FROM paths WHERE greatest(src, via, dst) < max_id) AS paths,
           (SELECT count(*) FROM walks WHERE greatest(src, via, dst) < max_id) AS closed_walks
    FROM unnest([10000, 20000, 50000, 65000]::BIGINT[]) t(max_id))"""


def triangle_listing(spark: SparkSession, warehouse: str) -> DataFrame:
    """List every directed triangle with its three vertices."""
    return triangles.list_triangles(Warehouse(spark, warehouse).edges())


TRIANGLE_LISTING_SQL = f"""
WITH {SIMPLE_EDGES_CTE}, {CLOSED_WALKS_CTE}
SELECT src AS first_id, via AS second_id, dst AS third_id FROM walks WHERE src < least(via, dst)"""


def triangles_per_account(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each account's directed triangle count and the closure rate of paths through it."""
    counts_df = triangles.triangles_per_account(Warehouse(spark, warehouse).edges())
    return counts_df.selectExpr(
        "id AS account_id", "paths", "triangles", "closure_rate"
    )


TRIANGLES_PER_ACCOUNT_SQL = f"""
WITH {SIMPLE_EDGES_CTE}, {VERTICES_CTE}, {CLOSED_WALKS_CTE}
SELECT *, triangles / nullif(paths, 0) AS closure_rate FROM (
    SELECT id AS account_id, (SELECT count(*) FROM paths WHERE via = id AND src <> dst) AS paths,
           (SELECT count(*) FROM walks WHERE via = id) AS triangles
    FROM vertices)"""


def triangle_census(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count closed triads by pattern, distinguishing cycles, hierarchies and mutual groups."""
    return triangles.triangle_census(Warehouse(spark, warehouse).edges())


TRIANGLE_CENSUS_SQL = f"""
WITH {SIMPLE_EDGES_CTE}, links AS (
    SELECT src, dst, string_agg(way, '' ORDER BY way) AS way
    FROM (SELECT src, dst, '>' AS way FROM edges UNION ALL SELECT dst, src, '<' FROM edges)
    GROUP BY ALL),
tours AS (
    SELECT concat_ws(' ', a.way, b.way, c.way) AS shape
    FROM links a JOIN links b ON b.src = a.dst JOIN links c ON c.src = b.dst AND c.dst = a.src)
SELECT pattern, (SELECT count(*) FROM tours WHERE tours.shape = p.shape) // symmetries AS triples
FROM (VALUES ('cycle', '> > >', 3), ('transitive', '> > <', 1), ('third_follows_both', '> <> <', 2),
             ('both_follow_third', '< <> >', 2), ('mutual_chain', '> <> >', 1),
             ('two_mutual', '> <> <>', 1), ('all_mutual', '<> <> <>', 6))
     p(pattern, shape, symmetries)"""


def clustering_coefficients(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each account's local clustering coefficient, ignoring edge direction."""
    coefficients_df = triangles.clustering_coefficients(
        Warehouse(spark, warehouse).edges()
    )
    return coefficients_df.withColumnRenamed("id", "account_id")


CLUSTERING_COEFFICIENTS_SQL = f"""
WITH {UNDIRECTED_EDGES_CTE}, {DEGREES_CTE}, {CLOSED_WALKS_CTE}
SELECT *, if(contacts = 1, 0, triangles / (contacts * (contacts - 1) / 2)) AS coefficient FROM (
    SELECT id AS account_id, out_degree AS contacts,
           (SELECT count(*) FROM walks WHERE src = id AND via < dst) AS triangles
    FROM degrees)"""
