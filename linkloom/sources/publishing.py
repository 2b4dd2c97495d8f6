"""Atomic, idempotent publishing of output folders, so an interrupted job can safely be rerun."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from linkloom.plans.lineage import scratch_scope
from linkloom.sources.folders import SUCCESS_MARKER, HadoopFolder


class OutputPublisher:
    """Publishes the output folders of a single job run.

    Each folder is staged under a hidden name and renamed once complete. A marker file records a
    digest of the job's name, input folders and settings, plus a digest of the output file listing,
    since object store renames are not atomic. A later run with a matching marker keeps the folder
    and skips the write; anything else at the path raises an error and is left untouched.
    """

    def __init__(
        self, spark: SparkSession, job: str, inputs: Sequence[str], **settings: object
    ) -> None:
        self._spark = spark
        self._inputs = [HadoopFolder(spark, path) for path in inputs]
        self._run = compute_run_digest(spark, job, inputs, **settings)

    def publish(self, path: str, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` with a staging folder, then move that folder to ``path``.

        Snapshots created by ``write_fn`` are removed when it returns.
        """
        target = HadoopFolder(self._spark, path)
        for source in self._inputs:
            if source.contains(target) or target.contains(source):
                raise ValueError(f"output {target.path} overlaps input {source.path}")
        if target.exists():
            if target.is_complete() and (target / self._stamp(target)).exists():
                return
            raise FileExistsError(
                f"{target.path} exists and is not the whole output of this job"
            )
        staging = target.parent / f".{target.name}.{uuid.uuid4().hex}"
        try:
            with scratch_scope(self._spark):
                write_fn(staging.path)
            if not staging.is_complete():
                staging.write_text(SUCCESS_MARKER, "")
            staging.write_text(self._stamp(staging), "")
            staging.move_to(target)
        except BaseException:
            staging.remove()
            raise

    def _stamp(self, folder: HadoopFolder) -> str:
        return f"_MADE_BY_{self._run}_WITH_{_compute_digest(folder.listing())}"


def compute_run_digest(
    spark: SparkSession, job: str, inputs: Sequence[str], **settings: object
) -> str:
    """Return a digest that is stable across runs of a job with unchanged inputs and settings."""
    paths = [require_folder(spark, path).path for path in inputs]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    # Only file metadata is read, not file contents.
    [(listing_hash,)] = files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).collect()
    return _compute_digest((job, paths, listing_hash, sorted(settings.items())))


def require_folder(spark: SparkSession, path: str) -> HadoopFolder:
    folder = HadoopFolder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"input {folder.path} does not exist")
    return folder


def _compute_digest(value: object) -> str:
    return hashlib.blake2b(repr(value).encode(), digest_size=16).hexdigest()
