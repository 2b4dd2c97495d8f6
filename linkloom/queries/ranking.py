"""Reports on PageRank and HITS (hubs and authorities)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.exports import publish_influence
from linkloom.jobs.ranking import rank_chains
from linkloom.operators import edges, hits, pagerank
from linkloom.operators.degrees import follower_counts
from linkloom.plans.lineage import scratch_path
from linkloom.queries.sql_parts import (
    CLOSED_WALKS_CTE,
    DEGREES_CTE,
    EDGES_CTE,
    UNIFORM_RANKS_SQL,
    SIMPLE_EDGES_CTE,
    SOURCES_CTE,
    PAGERANK_TEN_ITERATIONS_CTE,
    VERTICES_CTE,
    build_pagerank_cte,
)
from linkloom.sources.warehouse import Warehouse

_CHAINS = """size AS (
    SELECT max(k) AS k FROM range(10000) t(k) WHERE k * k * k <= (SELECT count(*) FROM accounts)),
vertices AS (SELECT unnest(range(1, k * k + 1)) AS id FROM size),
chains AS (SELECT id AS src, if(id % k = 0, 0, id + 1) AS dst FROM vertices, size)"""


def build_chain_graph(spark: SparkSession, warehouse: str) -> DataFrame:
    """Generate the edges of a synthetic chain graph sized from the account count."""
    return edges.chain_graph(spark, _get_chain_count(Warehouse(spark, warehouse)))


CHAIN_GRAPH_SQL = f"WITH {_CHAINS} FROM chains"


def chain_pagerank(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute PageRank on the chain graph, where results can be verified by hand at any size."""
    ranks_df = rank_chains(spark, _get_chain_count(Warehouse(spark, warehouse)))
    return ranks_df.toDF("vertex_id", "pagerank", "place")


CHAIN_PAGERANK_SQL = f"""
WITH RECURSIVE {_CHAINS},
{build_pagerank_cte("ranks", UNIFORM_RANKS_SQL, "(FROM size)", "(FROM chains WHERE dst <> 0)")}
SELECT id AS vertex_id, rank AS pagerank, row_number() OVER (ORDER BY rank DESC, id) AS place
FROM ranks WHERE step = (FROM size)"""


def pagerank_step(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run one undamped PageRank iteration from uniform initial ranks."""
    edges_df = Warehouse(spark, warehouse).edges()
    uniform_ranks_df = edges.vertices(edges_df).selectExpr("id", "1.0D AS rank")
    return pagerank.pagerank_step(edges_df, uniform_ranks_df).toDF(
        "account_id", "pagerank"
    )


PAGERANK_STEP_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {VERTICES_CTE}, {build_pagerank_cte("ranks", UNIFORM_RANKS_SQL, 1)}
SELECT id AS account_id, rank AS pagerank FROM ranks WHERE step = 1"""


def dangling_mass(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the total rank of dangling vertices (no outgoing edges) after one iteration."""
    edges_df = Warehouse(spark, warehouse).edges()
    return pagerank.dangling_mass(edges_df, pagerank.pagerank(edges_df, 1))


DANGLING_MASS_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {VERTICES_CTE}, {build_pagerank_cte("ranks", UNIFORM_RANKS_SQL, 1)}
SELECT coalesce(sum(rank), 0) AS mass FROM ranks ANTI JOIN edges ON src = id WHERE step = 1"""


def pagerank_undamped(
    spark: SparkSession, warehouse: str, iterations: int = 10
) -> DataFrame:
    """Compute undamped PageRank for each account."""
    ranks_df = pagerank.pagerank(Warehouse(spark, warehouse).edges(), iterations)
    return ranks_df.toDF("account_id", "pagerank")


PAGERANK_UNDAMPED_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {VERTICES_CTE}, {PAGERANK_TEN_ITERATIONS_CTE}
SELECT id AS account_id, rank AS pagerank FROM ranks WHERE step = 10"""


def pagerank_trace(
    spark: SparkSession, warehouse: str, iterations: int = 10
) -> DataFrame:
    """Return the dangling mass and L1 change in ranks for each iteration."""
    trace_df = pagerank.trace_pagerank(Warehouse(spark, warehouse).edges(), iterations)
    return trace_df.withColumnRenamed("iteration", "round_no")


PAGERANK_TRACE_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {DEGREES_CTE}, {PAGERANK_TEN_ITERATIONS_CTE}
SELECT later.step AS round_no, sum(if(out_degree = 0, earlier.rank, 0)) AS dangling_mass,
       sum(abs(later.rank - earlier.rank)) AS movement
FROM degrees JOIN ranks earlier USING (id) JOIN ranks later USING (id)
WHERE later.step = earlier.step + 1 GROUP BY later.step"""


def top_ranks(spark: SparkSession, warehouse: str, limit: int = 100) -> DataFrame:
    """Return the top accounts by PageRank, along with their rank by follower count."""
    edges_df = Warehouse(spark, warehouse).edges()
    top_ranks_df = pagerank.top_ranks(pagerank.pagerank(edges_df, 10), limit)
    return pagerank.with_follower_places(
        top_ranks_df, follower_counts(edges_df)
    ).selectExpr(
        "place", "id AS account_id", "rank AS pagerank", "followers", "follower_place"
    )


TOP_RANKS_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {DEGREES_CTE}, {PAGERANK_TEN_ITERATIONS_CTE}
SELECT (row_number() OVER (ORDER BY round(rank, 10) DESC, id))::INT AS place, id AS account_id,
       rank AS pagerank, in_degree AS followers,
       rank() OVER (ORDER BY in_degree DESC) AS follower_place
FROM ranks JOIN degrees USING (id) WHERE step = 10 QUALIFY place <= 100"""


def pagerank_damped(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute damped PageRank for each account, iterating until it converges to within 0.1%."""
    ranks_df = pagerank.converged_pagerank(Warehouse(spark, warehouse).edges())
    return ranks_df.toDF("account_id", "pagerank")


def personalized_pagerank(
    spark: SparkSession, warehouse: str, iterations: int = 20
) -> DataFrame:
    """Compute trust scores using personalized PageRank seeded from the source accounts."""
    tables = Warehouse(spark, warehouse)
    ranks_df = pagerank.personalized_pagerank(
        tables.edges(), tables.sources(), iterations
    )
    return ranks_df.toDF("account_id", "trust")


PERSONALIZED_PAGERANK_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {VERTICES_CTE}, {SOURCES_CTE}, trusted AS (
    SELECT id, (id IN (FROM sources))::INT / (SELECT count(*) FROM sources) AS share
    FROM vertices WHERE EXISTS (FROM sources)),
{build_pagerank_cte("ranks", "SELECT id, share, share FROM trusted", 20, d=0.85)}
SELECT id AS account_id, rank AS trust FROM ranks WHERE step = 20"""


def account_influence_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return PageRank and follower, followee, mutual and triangle counts per listed account."""
    table_paths = map(Warehouse(spark, warehouse).path, ("accounts", "follow_edges"))
    return publish_influence(spark, *table_paths, scratch_path(spark))


ACCOUNT_INFLUENCE_TABLE_SQL = f"""
WITH RECURSIVE {SIMPLE_EDGES_CTE}, {VERTICES_CTE}, {CLOSED_WALKS_CTE}, {PAGERANK_TEN_ITERATIONS_CTE}
SELECT account_id,
       (SELECT count(*) FROM edges WHERE dst = account_id) AS followers,
       (SELECT count(*) FROM edges WHERE src = account_id) AS followees,
       (SELECT count(*) FROM paths WHERE via = account_id AND src = dst) AS mutuals,
       (SELECT count(*) FROM walks WHERE via = account_id) AS triangles,
       (SELECT rank FROM ranks WHERE id = account_id AND step = 10) AS pagerank
FROM accounts"""


def hubs_and_authorities(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute HITS hub and authority scores for each account."""
    scores_df = hits.hubs_and_authorities(Warehouse(spark, warehouse).edges())
    return scores_df.withColumnRenamed("id", "account_id")


HUBS_AND_AUTHORITIES_SQL = f"""
WITH RECURSIVE {SIMPLE_EDGES_CTE}, {VERTICES_CTE},
turns AS (SELECT 0 AS parity, src, dst FROM edges UNION ALL SELECT 1, dst, src FROM edges),
scores(step, id, score) AS (
    SELECT 0, id, 1 / count(*) OVER () FROM vertices
    UNION ALL
    SELECT step + 1, dst, sum(score) / sum(sum(score)) OVER ()
    FROM scores JOIN turns ON src = id AND parity = step % 2 WHERE step < 20 GROUP BY step, dst)
SELECT id AS account_id, coalesce(sum(score) FILTER (step = 20), 0) AS hub_score,
       coalesce(sum(score) FILTER (step = 19), 0) AS authority_score
FROM scores GROUP BY id"""


def _get_chain_count(tables: Warehouse) -> int:
    """Return the largest k where k**3, the cost of ranking k chains, is at most the account count."""
    num_accounts = tables.accounts().count()
    rounded_root = round(num_accounts ** (1 / 3))
    return rounded_root if rounded_root**3 <= num_accounts else rounded_root - 1
