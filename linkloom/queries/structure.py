"""Reports on graph structure: vertices, degrees and adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.exports import export_follower_pages
from linkloom.jobs.ingest import gate_edge_files
from linkloom.operators import adjacency, degrees, edges
from linkloom.plans.lineage import scratch_path
from linkloom.queries.sql_parts import (
    DEGREES_CTE,
    EDGES_CTE,
    SIMPLE_EDGES_CTE,
    VERTICES_CTE,
    parse_pairs_sql,
)
from linkloom.sources.warehouse import Warehouse


def validate_edge_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count valid, blank and malformed lines per edge file, and report whether it is accepted."""
    lines_path = Warehouse(spark, warehouse).path("edge_lines")
    return gate_edge_files(spark, lines_path, scratch_path(spark))


EDGE_FILE_GATE_SQL = f"""
WITH sorted AS (
    SELECT file_name, line_id, src IS NOT NULL AS edge, trim(line_text, ' ' || chr(9)) = '' AS blank
    FROM edge_lines LEFT JOIN ({parse_pairs_sql("edge_lines", "src", "dst")}) USING (line_id))
SELECT file_name, count(*) FILTER (edge) AS edges, count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (NOT edge AND NOT blank) AS bad_lines,
       min(line_id) FILTER (NOT edge AND NOT blank) AS first_bad_line_id, bad_lines = 0 AS accepted
FROM sorted GROUP BY file_name"""


def vertices(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return every account that is the source or destination of an edge."""
    return edges.vertices(Warehouse(spark, warehouse).edges()).toDF("account_id")


VERTICES_SQL = f"WITH {EDGES_CTE}, {VERTICES_CTE} SELECT id AS account_id FROM vertices"


def vertex_reconciliation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report whether each id appears in the edges, the accounts table, or both."""
    tables = Warehouse(spark, warehouse)
    return edges.reconcile_vertices(tables.edges(), tables.accounts()).toDF(
        "account_id", "status"
    )


VERTEX_RECONCILIATION_SQL = f"""
WITH {EDGES_CTE}, {VERTICES_CTE}
SELECT coalesce(v.id, a.account_id) AS account_id,
       CASE WHEN v.id IS NULL THEN 'isolated' WHEN a.account_id IS NULL THEN 'unlisted'
            ELSE 'linked' END AS status
FROM vertices v FULL JOIN accounts a ON v.id = a.account_id"""


def filter_max_id(
    spark: SparkSession, warehouse: str, max_id: int = 50_000
) -> DataFrame:
    """Return edges with both ids below ``max_id``, giving a smaller graph for expensive jobs."""
    filtered_df = edges.filter_max_id(Warehouse(spark, warehouse).edges(), max_id)
    return filtered_df.toDF("follower", "followee")


FILTER_MAX_ID_SQL = (
    "SELECT * FROM follow_edges WHERE follower < 50000 AND followee < 50000"
)


def reverse_edges(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return edges from each account to its followers, the direction in which posts propagate."""
    return edges.reverse_edges(Warehouse(spark, warehouse).edges())


REVERSE_EDGES_SQL = f"WITH {EDGES_CTE} SELECT dst AS src, src AS dst FROM edges"


def mutual_follows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each pair of accounts that follow each other."""
    return edges.mutual_follows(Warehouse(spark, warehouse).edges()).toDF(
        "low_id", "high_id"
    )


MUTUAL_FOLLOWS_SQL = f"""
WITH {SIMPLE_EDGES_CTE}
SELECT src AS low_id, dst AS high_id FROM edges WHERE src < dst
INTERSECT SELECT dst, src FROM edges"""


def follower_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the incoming edges of each followed account."""
    counts_df = degrees.follower_counts(Warehouse(spark, warehouse).edges())
    return counts_df.toDF("account_id", "followers")


FOLLOWER_COUNTS_SQL = f"""
WITH {EDGES_CTE} SELECT dst AS account_id, count(*) AS followers FROM edges GROUP BY dst"""


def account_degrees(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the in-degree and out-degree of every vertex."""
    degrees_df = degrees.degrees(Warehouse(spark, warehouse).edges())
    return degrees_df.withColumnRenamed("id", "account_id")


ACCOUNT_DEGREES_SQL = (
    f"WITH {EDGES_CTE}, {DEGREES_CTE} SELECT * RENAME (id AS account_id) FROM degrees"
)


def graph_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile size, data quality, dangling vertices, skew and reciprocity ahead of expensive jobs."""
    return degrees.profile_edges(
        Warehouse(spark, warehouse).table("follow_edges").toDF("src", "dst")
    )


GRAPH_PROFILE_SQL = f"""
WITH {EDGES_CTE}, {DEGREES_CTE}, pairs AS (SELECT DISTINCT * FROM edges)
SELECT (SELECT count(*) FROM follow_edges) AS total_rows,
       (SELECT count(*) FROM follow_edges WHERE follower IS NULL OR followee IS NULL) AS null_rows,
       (SELECT count(*) FROM pairs) AS distinct_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_follows,
       count(*) AS vertices,
       count(*) FILTER (out_degree = 0) AS dangling,
       count(*) FILTER (in_degree = 0) AS unfollowed,
       coalesce(max(in_degree), 0) AS max_in_degree,
       coalesce(max(out_degree), 0) AS max_out_degree,
       (SELECT avg((b.src IS NOT NULL)::INT) FROM pairs a
        LEFT JOIN pairs b ON b.src = a.dst AND b.dst = a.src WHERE a.src <> a.dst) AS reciprocity
FROM degrees"""


def degree_distribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count vertices per in-degree and out-degree, with the fraction at or above each degree."""
    return degrees.degree_distribution(Warehouse(spark, warehouse).edges())


DEGREE_DISTRIBUTION_SQL = f"""
WITH {EDGES_CTE}, {DEGREES_CTE}, stacked AS (
    SELECT 'in' AS direction, in_degree AS degree FROM degrees
    UNION ALL SELECT 'out', out_degree FROM degrees)
SELECT DISTINCT direction, degree, count(*) OVER (PARTITION BY direction, degree) AS vertices,
       cume_dist() OVER (PARTITION BY direction ORDER BY degree DESC) AS share_at_least
FROM stacked"""


def top_followed(spark: SparkSession, warehouse: str, limit: int = 100) -> DataFrame:
    """Return the most followed accounts and their cumulative share of all follows."""
    top_df = degrees.top_followed(Warehouse(spark, warehouse).edges(), limit)
    return top_df.withColumnRenamed("id", "account_id")


TOP_FOLLOWED_SQL = f"""
WITH {SIMPLE_EDGES_CTE}
SELECT (row_number() OVER best)::INT AS place, dst AS account_id, count(*) AS followers,
       sum(count(*)) OVER best / (SELECT count(*) FROM edges) AS cumulative_share
FROM edges GROUP BY dst WINDOW best AS (ORDER BY count(*) DESC, dst) QUALIFY place <= 100"""


def follower_power_law_fit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure how well a power law fits the tail of the follower counts at five cutoffs."""
    counts_df = degrees.follower_counts(
        edges.simple_edges(Warehouse(spark, warehouse).edges())
    )
    return degrees.fit_power_law(counts_df, [5, 10, 20, 50, 100])


FOLLOWER_POWER_LAW_FIT_SQL = f"""
WITH {SIMPLE_EDGES_CTE}, tails AS (
    SELECT x_min, x, count(*) OVER tail AS tail_accounts,
           1 + count(*) OVER tail / sum(ln(x / (x_min - 0.5))) OVER tail AS alpha,
           cume_dist() OVER (tail ORDER BY x DESC) AS share
    FROM (SELECT count(*) AS x FROM edges GROUP BY dst), unnest([5, 10, 20, 50, 100]) t(x_min)
    WHERE x >= x_min WINDOW tail AS (PARTITION BY x_min))
SELECT x_min, tail_accounts, alpha,
       max(abs(share - pow((x - 0.5) / (x_min - 0.5), 1 - alpha))) AS max_gap
FROM tails GROUP BY ALL"""


def adjacency_lists(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each follower's followees in ascending order, keeping duplicates."""
    adjacency_df = adjacency.adjacency_lists(Warehouse(spark, warehouse).edges())
    return adjacency_df.toDF("account_id", "followees")


ADJACENCY_LISTS_SQL = f"""
WITH {EDGES_CTE}
SELECT src AS account_id, list(dst ORDER BY dst) AS followees FROM edges GROUP BY src"""


def follower_list_pages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Paginate each account's followers, 500 per page, so even the longest list can be served."""
    edges_path = Warehouse(spark, warehouse).path("follow_edges")
    return export_follower_pages(spark, edges_path, scratch_path(spark))


FOLLOWER_LIST_PAGES_SQL = f"""
WITH {SIMPLE_EDGES_CTE}
SELECT dst AS account_id, (position // 500)::INT AS page_no, list(src ORDER BY src) AS followers
FROM (SELECT *, row_number() OVER (PARTITION BY dst ORDER BY src) - 1 AS position FROM edges)
GROUP BY ALL"""


def sample_subgraph(
    spark: SparkSession, warehouse: str, share: float = 0.2, seed: int = 0
) -> DataFrame:
    """Sample an unbiased subgraph for trial runs; an id bound would favour older accounts."""
    sample_df = adjacency.sample_subgraph(
        Warehouse(spark, warehouse).edges(), share, seed
    )
    return sample_df.toDF("account_id", "followees")
