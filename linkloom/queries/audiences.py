"""Reports on audience similarity and maximum coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import audiences
from linkloom.queries.sql_parts import SIMPLE_EDGES_CTE
from linkloom.sources.warehouse import Warehouse


def similar_audiences(
    spark: SparkSession, warehouse: str, min_overlap: float = 0.25, min_common: int = 3
) -> DataFrame:
    """Return all account pairs with similar follower sets, measured by Jaccard similarity."""
    edges_df = Warehouse(spark, warehouse).edges()
    pairs_df = audiences.similar_audiences(edges_df, min_overlap, min_common)
    return pairs_df.withColumnsRenamed({"src": "account_a", "dst": "account_b"})


SIMILAR_AUDIENCES_SQL = f"""
WITH {SIMPLE_EDGES_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY dst) AS size FROM edges)
SELECT a.dst AS account_a, b.dst AS account_b, count(*) AS common_followers,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM sized a JOIN sized b ON a.src = b.src AND a.dst < b.dst
GROUP BY a.dst, b.dst, a.size, b.size HAVING common_followers >= 3 AND overlap >= 0.25"""


def audience_cover(spark: SparkSession, warehouse: str, limit: int = 20) -> DataFrame:
    """Select accounts to maximize a campaign's unique reach, ranked by contribution."""
    selected_df = audiences.audience_cover(Warehouse(spark, warehouse).edges(), limit)
    return selected_df.withColumnRenamed("id", "account_id")
