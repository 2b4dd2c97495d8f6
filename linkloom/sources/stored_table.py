"""A keyed, merge-on-read Parquet table updated by batch and streaming jobs.

Each commit is a new versioned folder that is visible only once its success marker exists, so an
interrupted write leaves the table unchanged. An upsert writes only the changed rows; reads return
the latest row per key. Rows are stored sorted by key. A table supports one writer at a time, and
old folders are never removed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, isnull, lit, row_number
from pyspark.sql.types import StructType

from linkloom.plans.bloom import BloomFilter
from linkloom.plans.joins import lookup_join
from linkloom.plans.lineage import Snapshot, materialize
from linkloom.plans.pruning import WRITE_SETTINGS, build_in_list
from linkloom.plans.rows import create_small_df
from linkloom.plans.sizing import fits_broadcast, estimate_table_bytes
from linkloom.session import temporary_settings
from linkloom.sources.folders import HadoopFolder

UPSERTS_BEFORE_COMPACTION = 16

_LABEL = r"[\w-]+"
_COMMIT_FOLDER = re.compile(rf"(\d+)\.(full|upsert|merged)\.({_LABEL})\.[0-9a-f]+")


@dataclass(frozen=True)
class _Commit:
    version: int
    kind: str
    label: str
    path: str


class StoredTable:
    """A versioned table with the given ``schema`` and one row per ``key``.

    Each write carries a label, and a write whose label is already committed is a no-op, which
    makes replays idempotent. When rows share a key, the one with the greatest ``newest_by`` value
    takes precedence, with ties resolved by the latest write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._schema = f"{schema}, _deleted boolean, _version int"
        self._columns = StructType.fromDDL(schema).names
        self._key = list(key)
        self._newest_by = list(newest_by)
        self._commits = [
            _Commit(int(match[1]), match[2], match[3], f"{self._folder.path}/{name}")
            for name in self._folder.subfolders()
            if (match := _COMMIT_FOLDER.fullmatch(name))
            and (self._folder / name).is_complete()
        ]

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if the table has never been written."""
        return self._commits[-1].version if self._commits else 0

    @property
    def last_label(self) -> str | None:
        return self._commits[-1].label if self._commits else None

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self._commits)

    def read(
        self,
        version: int | None = None,
        matching: Snapshot | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``matching`` holds distinct values for a subset of the key columns, and ``where`` is a
        predicate on key columns. Both are applied before any shuffle. Filtering on the first key
        column also enables data skipping.
        """
        version = self.version if version is None else version
        return self._visible(self._versions(version, matching, where))

    def keys_written_after(self, version: int) -> DataFrame:
        """Return the distinct keys written or deleted by upserts after ``version``."""
        return self._upserts_after(version).select(*self._key).distinct()

    def before_and_after(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the old and current rows for keys upserted after ``version``, in one table scan."""
        changed_keys = materialize(self.keys_written_after(version))
        before_df = materialize(self._versions(version, changed_keys)).df
        after_df = self._newest(before_df.unionByName(self._upserts_after(version)))
        return self._visible(before_df), self._visible(after_df)

    def replace(self, label: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        if not self.has(label):
            self._commit("full", label, rows.withColumn("_deleted", lit(False)))

    def upsert(
        self, label: str, rows: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Insert, update or delete rows by key. Keys must be unique within ``rows``."""
        if self.has(label):
            return
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        self._commit("upsert", label, rows.withColumn("_deleted", is_deleted))
        base, *upserts = self._live_commits(self.version)
        if len(upserts) >= UPSERTS_BEFORE_COMPACTION:
            self._compact(label, base, upserts)

    def replace_matching(self, label: str, matching: Snapshot, rows: DataFrame) -> None:
        """Overwrite the part of the table selected by ``matching`` with ``rows``."""
        self.exchange(label, self.read(matching=matching), rows)

    def exchange(self, label: str, old_df: DataFrame, new_df: DataFrame) -> None:
        """Upsert ``new_df`` and delete the keys that appear only in ``old_df``."""
        joined_df = new_df.withColumn("_stays", lit(True)).join(
            old_df.select(*self._key), self._key, "full"
        )
        self.upsert(label, joined_df, delete_where=isnull("_stays"))

    def _versions(
        self, version: int, matching: Snapshot | None, where: Column | None = None
    ) -> DataFrame:
        commits = self._live_commits(version)
        where = lit(True) if where is None else where
        if matching is None and len(commits) > 1:
            base, upserts = (
                self._scan(group).where(where) for group in (commits[:1], commits[1:])
            )
            return self._overlay(base, upserts)
        rows = self._scan(commits).where(where)
        if matching is not None:
            rows = self._among(rows, matching)
        return self._newest(rows) if len(commits) > 1 else rows

    def _overlay(self, base: DataFrame, upserts: DataFrame) -> DataFrame:
        """Return the latest row per key, avoiding a shuffle for nearly all keys not in ``upserts``."""
        changed_keys = upserts.select(*self._key)
        row_count = changed_keys.count()
        if not fits_broadcast(
            self._spark, estimate_table_bytes(changed_keys, row_count)
        ):
            flagged_df = BloomFilter(changed_keys, row_count).mark(base, "_maybe")
            candidates_df, unmatched_df = (
                flagged_df.where(c).drop("_maybe") for c in ("_maybe", "NOT _maybe")
            )
            return unmatched_df.unionByName(
                self._newest(candidates_df.unionByName(upserts))
            )
        unchanged_df = base.join(broadcast(changed_keys), self._key, "left_anti")
        if self._newest_by:
            upserts = upserts.unionByName(
                base.join(broadcast(changed_keys), self._key, "left_semi")
            )
        return unchanged_df.unionByName(self._newest(upserts))

    def _among(self, rows: DataFrame, matching: Snapshot) -> DataFrame:
        join_keys = [column for column in self._key if column in matching.df.columns]
        keys_df = matching.df.select(*join_keys)
        if in_list := build_in_list(keys_df, join_keys[0]):
            rows = rows.where(f"{join_keys[0]} IN {in_list}")
            if len(join_keys) == 1:
                return rows
        if join_keys == self._key:
            if fits_broadcast(
                self._spark, estimate_table_bytes(keys_df, matching.rows)
            ):
                return rows.join(broadcast(keys_df), join_keys, "left_semi")
            # Use an inner join: Spark would push a semi join below the filter and shuffle all rows.
            candidates_df = BloomFilter(keys_df, matching.rows).sift(rows)
            return candidates_df.join(keys_df.distinct(), join_keys)
        return lookup_join(rows, keys_df, join_keys, matching.rows, "left_semi")

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.where("NOT _deleted").select(*self._columns)

    def _upserts_after(self, version: int) -> DataFrame:
        return self._scan(
            [c for c in self._commits if c.version > version and c.kind == "upsert"]
        )

    def _compact(self, label: str, base: _Commit, upserts: Sequence[_Commit]) -> None:
        """Compact upserts into one commit. A full base is rewritten once they reach half its size."""
        base_bytes, *upsert_bytes = (
            HadoopFolder(self._spark, c.path).size() for c in (base, *upserts)
        )
        if base.kind == "full" and 2 * sum(upsert_bytes) < base_bytes:
            self._commit("merged", label, self._newest(self._scan(upserts)))
        else:
            self._commit("full", label, self.read().withColumn("_deleted", lit(False)))

    def _live_commits(self, version: int) -> list[_Commit]:
        live_commits: list[_Commit] = []
        for commit in self._commits:
            if commit.version <= version:
                retained_commits = {
                    "full": [],
                    "merged": live_commits[:1],
                    "upsert": live_commits,
                }[commit.kind]
                live_commits = [*retained_commits, commit]
        return live_commits

    def _newest(self, rows: DataFrame) -> DataFrame:
        sort_order = [desc(column) for column in (*self._newest_by, "_version")]
        row_num = row_number().over(Window.partitionBy(*self._key).orderBy(*sort_order))
        return rows.withColumn("_age", row_num).where("_age = 1").drop("_age")

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return create_small_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*(c.path for c in commits))

    def _commit(self, kind: str, label: str, rows: DataFrame) -> None:
        if not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"a label has only letters, digits, '_' and '-', unlike {label!r}"
            )
        version = self.version + 1
        path = f"{self._folder.path}/{version:09d}.{kind}.{label}.{uuid.uuid4().hex}"
        typed_columns = [
            col(f.name).cast(f.dataType) for f in StructType.fromDDL(self._schema)
        ]
        rows = rows.withColumn("_version", lit(version)).select(*typed_columns)
        if self._key:
            # Upserts have few files and are compacted soon, so skip the global sort.
            sort_fn = rows.sortWithinPartitions if kind == "upsert" else rows.sort
            rows = sort_fn(self._key)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        with temporary_settings(self._spark, WRITE_SETTINGS):
            writer.parquet(path)
        self._commits.append(_Commit(version, kind, label, path))
