"""Command-line interface: ``python -m linkloom COMMAND ...``.

Each command's arguments are derived from its job function's signature. Required parameters become
positional arguments, and parameters with defaults become options.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import (
    clustering,
    counts,
    distances,
    edge_store,
    exports,
    ingest,
    numbering,
    prediction,
    ranking,
    refresh,
    sharding,
    triangles,
)
from linkloom.queries.catalog import run_report
from linkloom.session import build_session
from linkloom.sources.publishing import require_folder
from linkloom.streaming import clustering as live_clusters
from linkloom.streaming import counts as live_counts
from linkloom.streaming import follows as live_follows
from linkloom.streaming.runner import StreamingJob

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "ingest": ingest.ingest_edge_files,
    "number-lines": ingest.number_lines,
    "gate": ingest.gate_edge_files,
    "renumber": numbering.renumber_accounts,
    "shard": sharding.shard_graph,
    "count-followers": counts.count_followers,
    "count-followers-as-tuples": counts.count_followers_as_tuples,
    "count-paths": triangles.count_two_hop_paths,
    "store-paths": triangles.store_two_hop_paths,
    "close-paths": triangles.close_two_hop_paths,
    "store-closed-paths": triangles.store_closed_paths,
    "count-triangles": triangles.count_triangles,
    "build-adjacency": distances.build_adjacency,
    "expand-adjacency": distances.expand_adjacency,
    "search": distances.search_distances,
    "search-edges": distances.edges_to_distances,
    "extend-search": distances.extend_search,
    "search-two-sources": distances.two_source_distances,
    "index-edges": distances.index_edges,
    "search-index": distances.search_index,
    "rank-chains": ranking.rank_chains,
    "rank": ranking.rank_accounts,
    "cluster": clustering.cluster_counts,
    "resume-clustering": clustering.resume_clustering,
    "score-counts": clustering.score_counts,
    "tiers": clustering.edges_to_tiers,
    "choose-k": clustering.choose_k,
    "roles": clustering.cluster_roles,
    "predict-follows": prediction.predict_follows,
    "export-follower-pages": exports.export_follower_pages,
    "export-history": exports.export_follow_history,
    "publish-influence": exports.publish_influence,
    "load-edges": edge_store.load_edges,
    "merge-events": edge_store.merge_events,
    "merge-crawl": edge_store.merge_crawl,
    "refresh-counts": refresh.refresh_counts,
    "refresh-distances": refresh.refresh_distances,
    "refresh-triangles": refresh.refresh_triangles,
    "refresh-ranks": refresh.refresh_ranks,
    "track-counts": live_counts.track_follower_counts,
    "track-trending": live_counts.track_trending_accounts,
    "track-tiers": live_counts.track_tier_changes,
    "track-follow-state": live_follows.track_follow_state,
    "track-follow-backs": live_follows.track_follow_backs,
    "track-bursts": live_follows.track_follow_bursts,
    "track-closures": live_follows.track_triangle_closures,
    "track-clusters": live_clusters.track_clusters,
    "report": run_report,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Follower graph jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_arguments(subparser, job)
        if _is_streaming(job):
            _add_arguments(subparser, StreamingJob)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="also write the result as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    name, show_rows, save_path = (
        arguments.pop(key) for key in ("command", "show", "save")
    )
    spark = build_session(f"linkloom {name}")
    try:
        result = _run(spark, COMMANDS[name], arguments)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.error(str(error))
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if show_rows > 0:
        result.show(show_rows, truncate=80)


def _run(
    spark: SparkSession, job: Callable[..., DataFrame], arguments: dict[str, Any]
) -> DataFrame:
    for name, value in arguments.items():
        if name.endswith(("_folder", "_table")):
            require_folder(spark, value)
    if not _is_streaming(job):
        return job(spark, **arguments)
    options = {
        parameter.name: arguments.pop(parameter.name)
        for parameter in _cli_parameters(StreamingJob)
    }
    return job(StreamingJob(spark, **options), **arguments)


def _is_streaming(job: Callable[..., DataFrame]) -> bool:
    return "stream" in inspect.signature(job).parameters


def _cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return all parameters except the first, which is the session or the stream."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    hints = get_type_hints(function)
    for parameter in _cli_parameters(function):
        options = _argparse_options(hints[parameter.name])
        if parameter.default is parameter.empty:
            parser.add_argument(
                parameter.name, metavar=parameter.name.upper(), **options
            )
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            help_text = f"default: {parameter.default}"
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **options
            )


def _argparse_options(hint: Any) -> dict[str, Any]:
    """Map a type hint to ``add_argument`` keyword arguments."""
    if hint == int | str:
        return {"type": str}
    if isinstance(hint, UnionType):
        (hint,) = (arg for arg in get_args(hint) if arg is not NoneType)
    if hint is bool:
        return {"action": "store_true"}
    if get_origin(hint) is Literal:
        return {"choices": get_args(hint)}
    if get_origin(hint) is list:
        return {"type": get_args(hint)[0], "nargs": "+"}
    return {"type": hint}
