"""Build full or paginated adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from linkloom.functions.hashing import uniform_hash
from linkloom.operators.edges import vertices
from linkloom.plans.joins import lookup_join
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import OrderedRows
from linkloom.plans.rows import count_copies

NEIGHBORS_PER_SORT = 1_000_000


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return one row per follower ``id`` with ``neighbors`` sorted ascending, keeping duplicates.

    Long lists are sorted in pages across several tasks, then concatenated in page order. A list
    that exceeds Spark's 2 GB limit per value fails the job; ``neighbor_pages`` has no such limit.
    """
    single_page, multi_page = _paginate_by_list_size(edges, NEIGHBORS_PER_SORT)
    if multi_page is None:
        return single_page.drop("page_no")
    pages = sort_array(collect_list(struct("page_no", "neighbors")))
    return single_page.drop("page_no").union(
        multi_page.groupBy("id").agg(flatten(pages["neighbors"]))
    )


def neighbor_pages(edges: DataFrame, page_size: int) -> DataFrame:
    """Split each follower's ascending ``neighbors`` into pages of ``page_size``, numbered from 0."""
    if page_size < 1:
        raise ValueError("page_size must be positive")
    single_page, multi_page = _paginate_by_list_size(edges, page_size)
    return single_page if multi_page is None else single_page.union(multi_page)


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency lists into one edge per neighbor."""
    return adjacency.select(col("id").alias("src"), explode("neighbors").alias("dst"))


def sample_subgraph(edges: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample each vertex with probability ``share`` and list its sampled ``neighbors``.

    Sampling uses a hash of the id, so both endpoints of an edge can be filtered without a join.
    """
    sampled_vertices = vertices(edges).where(uniform_hash(seed, "id") < share)
    sampled_edges = edges.where(
        (uniform_hash(seed, "src") < share) & (uniform_hash(seed, "dst") < share)
    )
    adjacency = sampled_vertices.join(adjacency_lists(sampled_edges), "id", "left")
    return adjacency.withColumn("neighbors", coalesce("neighbors", array()))


def _paginate_by_list_size(
    edges: DataFrame, page_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pages of single-page lists and of multi-page lists (``None`` if there are none).

    Single-page lists need only one aggregation. Only multi-page lists incur a distributed sort,
    which assigns each neighbor to a page without collecting the list in one task.
    """
    edges = edges.select("src", "dst")
    out_degrees = edges.groupBy("src").count()
    multi_page_ids = materialize(
        out_degrees.where(col("count") > page_size).select("src")
    )
    paged_edges = edges.withColumn("page_no", lit(0))
    if not multi_page_ids.rows:
        return _aggregate_pages(paged_edges), None
    single_page = lookup_join(
        paged_edges, multi_page_ids.df, "src", multi_page_ids.rows, "left_anti"
    )
    multi_page = lookup_join(
        count_copies(edges), multi_page_ids.df, "src", multi_page_ids.rows, "left_semi"
    )
    return _aggregate_pages(single_page), _aggregate_pages(
        _assign_page_numbers(multi_page, page_size)
    )


def _aggregate_pages(paged_edges: DataFrame) -> DataFrame:
    # Repartition first, since collect_list does not benefit from map-side aggregation.
    pages = paged_edges.repartition("src", "page_no").groupBy(
        col("src").alias("id"), "page_no"
    )
    return pages.agg(sort_array(collect_list("dst")).alias("neighbors"))


def _assign_page_numbers(edge_counts: DataFrame, page_size: int) -> DataFrame:
    """Return one row per edge occurrence with its ``page_no``. Duplicates may span many pages."""
    with_offsets = (
        OrderedRows.of(edge_counts, ["src"], ["dst"]).sum_before(start=col("copies")).df
    )
    pages_expr = (
        f"sequence(start DIV {page_size}, (start + copies - 1) DIV {page_size})"
    )
    page_start = col("page_no").cast("long") * page_size
    first_position = greatest("start", page_start)
    last_position = least(col("start") + col("copies"), page_start + page_size) - 1
    return (
        with_offsets.withColumn("page_no", explode(expr(pages_expr).cast("array<int>")))
        .repartition("src", "page_no")
        .withColumn("position", explode(sequence(first_position, last_position)))
        .select("src", "dst", "page_no")
    )
