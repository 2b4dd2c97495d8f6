"""Jobs that build adjacency files and run shortest-path searches on them.

Ids are 64-bit integers by default. With ``text_ids`` they are read verbatim as strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from linkloom.operators import distances
from linkloom.operators.adjacency import adjacency_lists, adjacency_to_edges
from linkloom.operators.edge_index import EdgeIndex
from linkloom.operators.graph import Graph
from linkloom.plans.lineage import materialize
from linkloom.plans.rows import create_small_df
from linkloom.sources import readers, writers
from linkloom.sources.lines import INTEGER_IDS, TEXT_IDS, IdFormat
from linkloom.sources.publishing import OutputPublisher, require_folder
from linkloom.sources.readers import read_lines


def build_adjacency(
    spark: SparkSession,
    edge_folder: str,
    output: str,
    strict: bool = False,
    text_ids: bool = False,
) -> DataFrame:
    """Convert edge files to adjacency lists, written as id:n1,n2 lines."""
    publisher = OutputPublisher(
        spark, "adjacency", [edge_folder], strict=strict, text_ids=text_ids
    )
    edges = _get_id_format(text_ids).edges(read_lines(spark, edge_folder), strict)
    publisher.publish(
        output, lambda folder: writers.write_adjacency(adjacency_lists(edges), folder)
    )
    return _read_adjacency(spark, output, False, text_ids)


def expand_adjacency(
    spark: SparkSession,
    adjacency_folder: str,
    strict: bool = False,
    text_ids: bool = False,
) -> DataFrame:
    """Explode id:n1,n2 adjacency lines into edges."""
    return adjacency_to_edges(
        _read_adjacency(spark, adjacency_folder, strict, text_ids)
    )


def search_distances(
    spark: SparkSession,
    source: int | str,
    graph_folder: str,
    output: str,
    max_hops: int | None = None,
    resume: bool = False,
    strict: bool = False,
    text_ids: bool = False,
) -> DataFrame:
    """Compute hop distances from one source to every account and write id:n1,n2:distance lines.

    GRAPH_FOLDER contains adjacency files or, with --resume, the output of an earlier search from
    the same source that stopped at --max-hops.
    """
    id_format = _get_id_format(text_ids)
    source = id_format.value(source)
    settings = {
        "source": source,
        "max_hops": max_hops,
        "resume": resume,
        "strict": strict,
    }
    publisher = OutputPublisher(spark, "distances", [graph_folder], **settings)

    def write(folder: str) -> None:
        if resume:
            state = _validate_search_source(
                source, readers.read_distances(spark, graph_folder, id_format)
            )
            edges = adjacency_to_edges(state)
            distances_df = distances.resume_distances(
                edges, state.drop("neighbors"), max_hops
            )
        else:
            adjacency = _read_graph(spark, graph_folder, strict, id_format)
            edges = adjacency_to_edges(adjacency)
            distances_df = distances.shortest_distances(
                edges, source, max_hops, adjacency
            )
        _write_search_state(distances_df, edges, folder)

    publisher.publish(output, write)
    return readers.read_distances(spark, output, id_format)


def extend_search(
    spark: SparkSession,
    source: int | str,
    graph_folder: str,
    output: str,
    strict: bool = False,
    text_ids: bool = False,
) -> DataFrame:
    """Extend a saved search with new adjacency lists, reading any mix of state and adjacency files.

    All files under GRAPH_FOLDER are read recursively, regardless of which tool wrote them. A line
    with three fields is search state: it sets the account's distance until a shorter path is found.
    With --strict, state that has a non-source account at distance 0 is rejected.
    """
    id_format = _get_id_format(text_ids)
    source = id_format.value(source)
    publisher = OutputPublisher(
        spark, "extended-search", [graph_folder], source=source, strict=strict
    )

    def write(folder: str) -> None:
        raw_lines = read_lines(spark, graph_folder, subfolders=True)
        state = id_format.adjacency_and_state(raw_lines, strict)
        state = (
            _validate_search_source(source, state) if strict else materialize(state).df
        )
        edges = adjacency_to_edges(state)
        distances_df = distances.resume_distances(
            edges, state.drop("neighbors"), source=source
        )
        _write_search_state(distances_df, edges, folder)

    publisher.publish(output, write)
    return readers.read_distances(spark, output, id_format)


def edges_to_distances(
    spark: SparkSession,
    source: int | str,
    edge_folder: str,
    output: str,
    strict: bool = False,
    text_ids: bool = False,
    max_hops: int | None = None,
) -> DataFrame:
    """Build OUTPUT/adjacency from edge files, then write hop distances to OUTPUT/distances."""
    source = _get_id_format(text_ids).value(source)
    adjacency_folder = f"{output}/adjacency"
    build_adjacency(spark, edge_folder, adjacency_folder, strict, text_ids)
    return search_distances(
        spark,
        source,
        adjacency_folder,
        f"{output}/distances",
        max_hops,
        strict=True,
        text_ids=text_ids,
    )


def two_source_distances(
    spark: SparkSession,
    first_source: int | str,
    second_source: int | str,
    adjacency_folder: str,
    max_hops: int = 10,
    strict: bool = False,
    text_ids: bool = False,
) -> DataFrame:
    """Compute every account's hop distance from each of two sources, up to MAX_HOPS."""
    adjacency = _read_adjacency(spark, adjacency_folder, strict, text_ids)
    sources = [
        _get_id_format(text_ids).value(source)
        for source in (first_source, second_source)
    ]
    return distances.distances_wide(
        adjacency_to_edges(adjacency), sources, max_hops, adjacency
    )


def index_edges(
    spark: SparkSession,
    edge_folder: str,
    output: str,
    strict: bool = False,
    text_ids: bool = False,
) -> DataFrame:
    """Index edge files by follower so that repeated small searches avoid a full scan."""
    publisher = OutputPublisher(
        spark, "edge-index", [edge_folder], strict=strict, text_ids=text_ids
    )
    edges = _get_id_format(text_ids).edges(read_lines(spark, edge_folder), strict)
    publisher.publish(output, lambda folder: Graph(edges).index_into(folder).keep())
    return _open_index(spark, output).edges.select("src", "dst")


def search_index(
    spark: SparkSession, sources: str, index_folder: str, max_hops: int | None = None
) -> DataFrame:
    """Compute hop distances from each of the comma-separated SOURCES using an edge index."""
    sources_df = create_small_df(spark, zip(sources.split(",")), "id string")
    return distances.indexed_distances(
        _open_index(spark, index_folder), sources_df, max_hops
    )


def _open_index(spark: SparkSession, path: str) -> EdgeIndex:
    folder = require_folder(spark, path)
    if not folder.is_complete():
        raise ValueError(f"{path} does not hold a completely written index")
    return EdgeIndex.open(spark, folder.path)


def _get_id_format(text_ids: bool) -> IdFormat:
    return TEXT_IDS if text_ids else INTEGER_IDS


def _read_adjacency(
    spark: SparkSession, folder: str, strict: bool, text_ids: bool
) -> DataFrame:
    reader = readers.read_text_adjacency if text_ids else readers.read_adjacency
    return reader(spark, folder, strict)


def _read_graph(
    spark: SparkSession, folder: str, strict: bool, id_format: IdFormat
) -> DataFrame:
    raw_lines = read_lines(spark, folder)
    adjacency = materialize(id_format.adjacency(raw_lines, strict))
    if not adjacency.rows and not id_format.state(raw_lines, False).isEmpty():
        raise ValueError(f"{folder} holds the state of a search; resume it instead")
    return adjacency.df


def _validate_search_source(source: int | str, state: DataFrame) -> DataFrame:
    is_other_source = (col("dist") == 0) & (col("id") != source)
    materialized = materialize(state, other_starts=count_if(is_other_source))
    if materialized.metrics["other_starts"]:
        raise ValueError(f"the saved state was not searched from {source}")
    return materialized.df


def _write_search_state(distances_df: DataFrame, edges: DataFrame, folder: str) -> None:
    writers.write_distances(
        distances_df.join(adjacency_lists(edges), "id", "left"), folder
    )
