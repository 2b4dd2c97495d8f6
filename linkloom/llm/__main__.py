"""Command-line entry point: ``python -m linkloom.llm JOB INPUT OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linkloom.llm import quality, queries
from linkloom.llm.lines import drop_common_lines
from linkloom.llm.manifest import Manifest, build_manifest
from linkloom.llm.revisits import resolve_revisits
from linkloom.llm.warc import read_warc
from linkloom.session import build_session

POLICIES = {policy.version: policy for policy in quality.POLICIES}

# Jobs that read one input folder and produce one table.
JOBS = {
    "identify-languages": queries.language_id,
    "remove-repeats": queries.repeated_passages,
    "drop-common-lines": lambda spark, folder: drop_common_lines(
        _documents(spark, folder)
    ),
    "extract-pages": queries.page_texts,
    "resolve-revisits": lambda spark, folder: resolve_revisits(
        read_warc(spark, folder)
    ),
    "mix-sources": queries.mixed_sources,
    "scan-secrets": queries.secret_spans,
    "group-near-duplicates": queries.near_duplicates,
    "measure-quality": queries.quality_ledger,
    "ablate-quality-rules": lambda spark, folder: quality.compute_ablations(
        spark.read.parquet(folder)
    ),
    "mine-phrases": queries.top_phrases,
    "pack": queries.packed_pieces,
    "search-embeddings": queries.nearest_embeddings,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkloom.llm", description="Corpus jobs on Spark."
    )
    parser.add_argument(
        "job", choices=[*JOBS, "judge-quality", "build-manifest", "audit"]
    )
    parser.add_argument(
        "input",
        help="a folder of tables; WARC files for resolve-revisits; the output of measure-quality"
        " for judge-quality and ablate-quality-rules",
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    default_version = quality.STANDARD_POLICY.version
    parser.add_argument(
        "--policy",
        type=int,
        choices=POLICIES,
        default=default_version,
        help="for judge-quality",
    )
    parser.add_argument("--manifest", help="for audit: the output of build-manifest")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.job == "audit" and not args.manifest:
        parser.error("audit needs --manifest")
    spark = build_session(f"linkloom {args.job}")
    if args.job == "build-manifest":
        manifest = build_manifest(_documents(spark, args.input))
        manifest.write(args.output)
        print(manifest.root)
        return
    if args.job == "audit":
        result = Manifest.read(spark, args.manifest).differences(
            _documents(spark, args.input)
        )
    elif args.job == "judge-quality":
        result = quality.apply_policy(
            spark.read.parquet(args.input), POLICIES[args.policy]
        )
    else:
        result = JOBS[args.job](spark, args.input)
    result.write.parquet(args.output)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return queries.read_table(spark, folder, "documents")


if __name__ == "__main__":
    main()
