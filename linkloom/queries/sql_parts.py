"""Common table expressions shared by the ``*_SQL`` queries (DuckDB dialect)."""

from __future__ import annotations

EDGES_CTE = """edges AS (
    SELECT follower AS src, followee AS dst FROM follow_edges
    WHERE follower IS NOT NULL AND followee IS NOT NULL)"""

SIMPLE_EDGES_CTE = """edges AS (
    SELECT DISTINCT follower AS src, followee AS dst FROM follow_edges
    WHERE follower <> followee)"""

UNDIRECTED_EDGES_CTE = """edges AS (
    SELECT follower AS src, followee AS dst FROM follow_edges WHERE follower <> followee
    UNION SELECT followee, follower FROM follow_edges WHERE follower <> followee)"""

VERTICES_CTE = "vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"

DEGREES_CTE = f"""{VERTICES_CTE}, degrees AS (
    SELECT id,
           (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
           (SELECT count(*) FROM edges WHERE src = id) AS out_degree
    FROM vertices)"""

SOURCES_CTE = "sources AS (SELECT id FROM vertices WHERE id IN (SELECT account_id FROM search_sources))"

PATHS_CTE = """paths AS (
    SELECT a.src, a.dst AS via, b.dst FROM edges a JOIN edges b ON a.dst = b.src)"""

CLOSED_WALKS_CTE = f"""{PATHS_CTE}, walks AS (
    SELECT p.* FROM paths p JOIN edges e ON e.src = p.dst AND e.dst = p.src)"""

CLOSED_PATHS_CTE = f"""{PATHS_CTE}, closed AS (
    SELECT p.* FROM paths p SEMI JOIN edges e ON e.src = p.dst AND e.dst = p.src)"""

VALID_EVENTS_CTE = """usable AS (
    SELECT DISTINCT event_id, follower AS src, followee AS dst, event_time,
           change_kind = 'follow' AS follows
    FROM follow_events WHERE COLUMNS(*) IS NOT NULL AND change_kind IN ('follow', 'unfollow'))"""

LATEST_EVENTS_CTE = f"""{VALID_EVENTS_CTE}, latest AS (
    SELECT *, count(*) OVER (PARTITION BY src, dst) AS events FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1)"""

OLD_AND_NEW_EDGES_CTE = f"""{EDGES_CTE}, {LATEST_EVENTS_CTE},
old_edges AS (SELECT DISTINCT * FROM edges),
new_edges AS (
    SELECT src, dst FROM old_edges ANTI JOIN latest USING (src, dst)
    UNION ALL SELECT src, dst FROM latest WHERE follows)"""

CENTROIDS_CTE = """saved AS (
    SELECT model_name, try_cast(trim(split_part(line_text, ',', 1)) AS DOUBLE) AS centroid,
           try_cast(trim(split_part(line_text, ',', 2)) AS DOUBLE) AS mse
    FROM centroid_lines
    WHERE len(string_split(line_text, ',')) = 2 AND isfinite(centroid) AND isfinite(mse)),
centroids AS (
    SELECT model_name, centroid, max(mse) AS mse,
           (row_number() OVER (PARTITION BY model_name ORDER BY centroid) - 1)::INT AS cluster_no
    FROM saved GROUP BY model_name, centroid)"""


def parse_integer_sql(expr: str) -> str:
    """Return SQL that strictly parses ``expr`` as a 64-bit integer, yielding null if invalid."""
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS BIGINT), NULL)"


def parse_pairs_sql(table: str, first_col: str, second_col: str) -> str:
    """Return a query that parses the lines of ``table`` that begin with two integers."""
    return f"""
    SELECT line_id, {parse_integer_sql("split_part(line_text, ',', 1)")} AS {first_col},
           {parse_integer_sql("split_part(line_text, ',', 2)")} AS {second_col}
    FROM {table} WHERE {first_col} IS NOT NULL AND {second_col} IS NOT NULL"""


CRAWLED_EDGES_CTE = (
    f"edges AS (SELECT src, dst FROM ({parse_pairs_sql('edge_lines', 'src', 'dst')}))"
)

POINTS_CTE = f"points AS ({parse_pairs_sql('count_lines', 'id', 'followers')})"

ADJACENCY_CTE = f"""adjacency AS (
    SELECT {parse_integer_sql("split_part(line_text, ':', 1)")} AS id,
           [{parse_integer_sql("token")} FOR token IN string_split(split_part(line_text, ':', 2), ',')
            IF token <> ''] AS neighbors
    FROM adjacency_lines
    WHERE len(string_split(line_text, ':')) = 2
      AND id IS NOT NULL AND len(neighbors) = list_count(neighbors)),
edges AS (SELECT id AS src, unnest(neighbors) AS dst FROM adjacency),
vertices AS (SELECT id FROM adjacency UNION SELECT dst FROM edges)"""

NEIGHBOR_TEXT_CTE = """lists AS (
    SELECT src AS id, string_agg(dst, ',' ORDER BY dst) AS listed FROM edges GROUP BY src)"""


def assign_tier_sql(followers_expr: str) -> str:
    """Return SQL for the index of the current model's nearest centroid, or -1 for zero followers."""
    return f"""if({followers_expr} = 0, -1, (
        SELECT arg_min(cluster_no, (abs(centroid - {followers_expr}), cluster_no))
        FROM centroids WHERE model_name = 'current'))"""


def search(name: str, sources: str, edges: str = "edges") -> str:
    """Build the BFS CTE ``name(source_id, id, dist)`` from each ``id`` of a subquery or table."""
    return f"""{name}(source_id, id, dist) USING KEY (source_id, id) AS (
    SELECT id, id, 0::BIGINT FROM {sources}
    UNION ALL
    SELECT DISTINCT f.source_id, e.dst, f.dist + 1 FROM {name} f JOIN {edges} e ON e.src = f.id
    ANTI JOIN recurring.{name} seen ON seen.source_id = f.source_id AND seen.id = e.dst)"""


def build_pagerank_cte(
    name: str,
    initial_ranks: str,
    iterations: str | int,
    edges: str = "edges",
    d: float = 1,
) -> str:
    """Build the PageRank CTE ``name(step, id, rank, restart)``.

    ``initial_ranks`` is a query that supplies the last three columns.
    """
    return f"""{name}_shares AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM {edges}),
{name}(step, id, rank, restart) AS (
    SELECT 0, * FROM ({initial_ranks})
    UNION ALL
    SELECT step + 1, id, {d} * coalesce(incoming, 0) + (1 - {d} + {d} * mass) * restart, restart
    FROM {name}
    LEFT JOIN (SELECT dst AS id, sum(rank * share) AS incoming
               FROM {name} JOIN {name}_shares ON src = id GROUP BY dst) USING (id),
         (SELECT coalesce(sum(rank), 0) AS mass FROM {name} ANTI JOIN {name}_shares ON src = id)
    WHERE step < {iterations})"""


UNIFORM_RANKS_SQL = (
    "SELECT id, 1 / count(*) OVER (), 1 / count(*) OVER () FROM vertices"
)

PAGERANK_TEN_ITERATIONS_CTE = build_pagerank_cte("ranks", UNIFORM_RANKS_SQL, 10)
