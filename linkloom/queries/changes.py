"""Reports on incremental updates to the main crawl from the later crawl and the event log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs import edge_store, refresh
from linkloom.jobs.edge_store import EdgeStore
from linkloom.jobs.exports import export_follow_history
from linkloom.operators.edges import vertices
from linkloom.operators.events import apply_events, usable_events
from linkloom.operators.triangles import compare_triangles
from linkloom.plans.lineage import scratch_path
from linkloom.queries.sql_parts import (
    EDGES_CTE,
    UNIFORM_RANKS_SQL,
    OLD_AND_NEW_EDGES_CTE,
    VALID_EVENTS_CTE,
    parse_pairs_sql,
    build_pagerank_cte,
    search,
)
from linkloom.sources.warehouse import Warehouse


def merge_crawl_into_edges(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge the later crawl and label each edge as confirmed, added, removed or untouched."""
    tables = Warehouse(spark, warehouse)
    edge_lines_path = tables.path("edge_lines")
    return edge_store.merge_crawl(
        spark, edge_lines_path, _create_loaded_store(tables), scratch_path(spark)
    )


MERGE_CRAWL_INTO_EDGES_SQL = f"""
WITH {EDGES_CTE}, stored AS (SELECT DISTINCT *, true AS was FROM edges),
crawled AS (SELECT DISTINCT src, dst, true AS seen FROM ({parse_pairs_sql("edge_lines", "src", "dst")}))
SELECT src AS follower, dst AS followee,
       CASE WHEN was AND seen THEN 'confirmed' WHEN seen THEN 'added'
            WHEN src IN (SELECT src FROM crawled) THEN 'removed' ELSE 'untouched' END AS status
FROM stored FULL JOIN crawled USING (src, dst)"""


def apply_follow_events(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge the event log into the edge store in daily batches and return the updated edges."""
    tables = Warehouse(spark, warehouse)
    return edge_store.merge_events(
        spark, tables.path("follow_events"), _create_loaded_store(tables)
    )


APPLY_FOLLOW_EVENTS_SQL = f"""
WITH {OLD_AND_NEW_EDGES_CTE}
SELECT src AS follower, dst AS followee, event_time AS last_followed_at
FROM new_edges LEFT JOIN latest USING (src, dst)"""


def follow_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the history of each follow as validity intervals (SCD Type 2)."""
    table_paths = map(
        Warehouse(spark, warehouse).path, ("follow_edges", "follow_events")
    )
    return export_follow_history(spark, *table_paths, scratch_path(spark))


FOLLOW_HISTORY_SQL = f"""
WITH {EDGES_CTE}, {VALID_EVENTS_CTE},
steps AS (FROM usable UNION ALL BY NAME SELECT DISTINCT src, dst, true AS follows FROM edges),
switches AS (
    FROM steps QUALIFY follows <> lag(follows, 1, false) OVER (
        PARTITION BY src, dst ORDER BY event_time NULLS FIRST, event_id))
SELECT src AS follower, dst AS followee, (sum(follows::INT) OVER pair)::INT AS spell_no,
       event_time AS valid_from, lead(event_time) OVER pair AS valid_to
FROM switches WINDOW pair AS (PARTITION BY src, dst ORDER BY event_time NULLS FIRST, event_id)
QUALIFY follows"""


def upsert_follower_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert the stored follower counts and return each account's gains and losses."""
    report_df = _run_before_and_after_events(
        Warehouse(spark, warehouse), refresh.refresh_counts
    )
    return report_df.withColumnRenamed("id", "account_id")


UPSERT_FOLLOWER_COUNTS_SQL = f"""
WITH {OLD_AND_NEW_EDGES_CTE}
SELECT dst AS account_id, count(o.src) AS followers_before,
       count(*) FILTER (o.src IS NULL) AS gained, count(*) FILTER (n.src IS NULL) AS lost,
       count(n.src) AS followers_after
FROM old_edges o FULL JOIN new_edges n USING (src, dst) GROUP BY ALL"""


def triangle_count_refresh(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the triangles added and removed by the events.

    Without a stored baseline count, a single search over both graphs is cheapest. To update a
    count incrementally from only the changed edges, use ``jobs.refresh.refresh_triangles``.
    """
    tables = Warehouse(spark, warehouse)
    old_edges_df = tables.edges().distinct()
    return compare_triangles(
        old_edges_df,
        apply_events(old_edges_df, usable_events(tables.table("follow_events"))),
    )


TRIANGLE_COUNT_REFRESH_SQL = f"""
WITH {OLD_AND_NEW_EDGES_CTE},
links AS (SELECT *, false AS later FROM old_edges UNION ALL SELECT *, true FROM new_edges),
cycles AS (
    SELECT bool_or(NOT a.later) AS was, bool_or(a.later) AS stays
    FROM links a JOIN links b ON b.src = a.dst AND b.later = a.later
    JOIN links c ON c.src = b.dst AND c.dst = a.src AND c.later = a.later
    WHERE a.src < b.src AND a.src < c.src AND b.src <> c.src GROUP BY a.src, b.src, c.src)
SELECT count(*) FILTER (was) AS triangles_before, count(*) FILTER (NOT was) AS formed,
       count(*) FILTER (NOT stays) AS broken, count(*) FILTER (stays) AS triangles_after
FROM cycles"""


def distances_refresh(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each account's distance from the lowest-ID source before and after the events."""
    tables = Warehouse(spark, warehouse)
    source_id = tables.sources().agg(F.min("id")).first()[0]
    if source_id is None:
        old_edges_df = tables.edges().distinct()
        new_edges_df = apply_events(
            old_edges_df, usable_events(tables.table("follow_events"))
        )
        null_dist_exprs = (
            f"bigint(NULL) AS dist_{suffix}" for suffix in ("before", "after")
        )
        return vertices(old_edges_df.union(new_edges_df)).selectExpr(
            "id AS account_id", *null_dist_exprs
        )
    report_df = _run_before_and_after_events(
        tables, refresh.refresh_distances, source_id
    )
    return report_df.withColumnRenamed("id", "account_id")


DISTANCES_REFRESH_SQL = f"""
WITH RECURSIVE {OLD_AND_NEW_EDGES_CTE}, source AS (SELECT min(account_id) AS id FROM search_sources),
{search("earlier", "source", "old_edges")}, {search("later", "source", "new_edges")}
SELECT id AS account_id, earlier.dist AS dist_before, later.dist AS dist_after
FROM (SELECT DISTINCT unnest([src, dst]) AS id FROM (FROM old_edges UNION FROM new_edges))
LEFT JOIN earlier USING (id) LEFT JOIN later USING (id)"""


def pagerank_refresh(spark: SparkSession, warehouse: str) -> DataFrame:
    """Recompute PageRank after the events, warm-starting from the previously stored ranks."""
    report_df = _run_before_and_after_events(
        Warehouse(spark, warehouse), refresh.refresh_ranks
    )
    return report_df.toDF("account_id", "saved_rank", "pagerank")


PAGERANK_REFRESH_SQL = f"""
WITH RECURSIVE {OLD_AND_NEW_EDGES_CTE},
vertices AS (SELECT DISTINCT unnest([src, dst]) AS id FROM old_edges),
{build_pagerank_cte("earlier", UNIFORM_RANKS_SQL, 10, "old_edges")},
known AS (
    SELECT id, rank AS saved_rank, 1 / count(*) OVER () AS even, coalesce(saved_rank, even) AS given
    FROM (SELECT DISTINCT unnest([src, dst]) AS id FROM new_edges)
    LEFT JOIN (FROM earlier WHERE step = 10) USING (id)),
{build_pagerank_cte("later", "SELECT id, given / sum(given) OVER (), even FROM known", 5, "new_edges")}
SELECT id AS account_id, saved_rank, rank AS pagerank
FROM later JOIN known USING (id) WHERE step = 5"""


def _create_loaded_store(tables: Warehouse) -> str:
    store_path = scratch_path(tables.spark)
    EdgeStore(tables.spark, store_path).load(tables.edges())
    return store_path


def _run_before_and_after_events(
    tables: Warehouse, job: Callable[..., DataFrame], *job_args: int
) -> DataFrame:
    """Run a refresh job on the main crawl, merge the event log, and run the job again."""
    spark = tables.spark
    store_path = _create_loaded_store(tables)
    output_path = scratch_path(tables.spark)
    job(spark, *job_args, store_path, output_path)
    EdgeStore(spark, store_path).merge_events(
        "log", usable_events(tables.table("follow_events"))
    )
    return job(spark, *job_args, store_path, output_path)
