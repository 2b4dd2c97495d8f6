"""Tests for snapshots, output publishing and stored tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkloom.plans.lineage import materialize, scratch_path, scratch_scope
from linkloom.plans.pruning import READ_SETTINGS
from linkloom.session import temporary_settings
from linkloom.sources import stored_table
from linkloom.sources.publishing import OutputPublisher
from linkloom.sources.stored_table import StoredTable
from tests.comparing import read_output_lines, rows, count_scanned_rows, rows_shuffled

SCHEMA = "src long, dst long"


def get_snapshot_files(snapshot):
    return [Path(urlparse(uri).path) for uri in snapshot.df.inputFiles()]


def test_snapshot_collects_row_count_and_metrics_on_write(edges_of):
    snapshot = materialize(edges_of("1,2 3,4"), largest=F.max("dst"))
    assert (snapshot.rows, snapshot.metrics, rows(snapshot.df)) == (
        2,
        {"largest": 4},
        [(1, 2), (3, 4)],
    )
    empty = snapshot.succeeded_by(snapshot.df.where("false"), largest=F.max("dst"))
    assert (empty.rows, empty.metrics, rows(empty.df)) == (0, {"largest": None}, [])
    assert not any(path.exists() for path in get_snapshot_files(snapshot))


def test_scratch_scope_deletes_only_its_own_snapshots(spark, edges_of):
    outer_snapshot = materialize(edges_of("1,2"))
    with scratch_scope(spark):
        scoped_files = get_snapshot_files(materialize(outer_snapshot.df))
        assert scoped_files and all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert rows(outer_snapshot.df) == [(1, 2)]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_publish_is_atomic_and_idempotent(spark, edges_of, text_folder, tmp_path):
    source = text_folder("input", "1,2")
    output = f"{tmp_path}/output"

    def write_then_interrupt(staging_dir):
        edges_of("9,9").write.csv(staging_dir)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        OutputPublisher(spark, "job", [source]).publish(output, write_then_interrupt)
    assert [path.name for path in tmp_path.iterdir()] == ["input"]
    OutputPublisher(spark, "job", [source]).publish(output, edges_of("1,2").write.csv)
    OutputPublisher(spark, "job", [source]).publish(output, write_then_interrupt)
    assert read_output_lines(output) == ["1,2"]


def test_publish_rejects_existing_output_when_parameters_or_inputs_change(
    spark, edges_of, text_folder, tmp_path
):
    source = text_folder("input", "1,2")
    output = f"{tmp_path}/output"
    OutputPublisher(spark, "job", [source], k=1).publish(
        output, edges_of("1,2").write.csv
    )
    with pytest.raises(FileExistsError):
        OutputPublisher(spark, "job", [source], k=2).publish(
            output, edges_of("3,4").write.csv
        )
    Path(source, "file-0.txt").write_text("3,4")
    with pytest.raises(FileExistsError):
        OutputPublisher(spark, "job", [source], k=1).publish(
            output, edges_of("3,4").write.csv
        )
    assert read_output_lines(output) == ["1,2"]


def test_publish_rejects_existing_output_with_missing_part_file(
    spark, text_folder, tmp_path
):
    publisher = OutputPublisher(spark, "job", [text_folder("input", "1,2")])

    def write(staging_dir):
        spark.range(0, 10, 1, 2).write.csv(f"{staging_dir}/table")

    publisher.publish(f"{tmp_path}/output", write)
    next(tmp_path.glob("output/table/part-*")).unlink()
    with pytest.raises(FileExistsError, match="not the whole output"):
        publisher.publish(f"{tmp_path}/output", write)


def test_publisher_rejects_missing_and_overlapping_paths(
    spark, edges_of, text_folder, tmp_path
):
    source = text_folder("input", "1,2")
    with pytest.raises(FileNotFoundError):
        OutputPublisher(spark, "job", [f"{tmp_path}/absent"])
    for output in (source, f"{source}/inside", str(tmp_path)):
        with pytest.raises(ValueError, match="overlaps"):
            OutputPublisher(spark, "job", [source]).publish(
                output, edges_of("1,2").write.csv
            )


def test_table_supports_upserts_deletes_and_time_travel(spark, edges_of, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["src"])
    assert rows(table.read()) == []
    table.replace("first", edges_of("1,10 2,20 3,30"))
    table.upsert("second", edges_of("2,21 3,0 4,40"), delete_where=col("dst") == 0)
    reopened = StoredTable(spark, str(tmp_path), SCHEMA, ["src"])
    reopened.upsert("second", edges_of("1,99"))
    assert rows(reopened.read()) == [(1, 10), (2, 21), (4, 40)]
    assert rows(reopened.read(version=1)) == [(1, 10), (2, 20), (3, 30)]
    assert rows(reopened.keys_written_after(1)) == [(2,), (3,), (4,)]
    assert rows(reopened.read(matching=materialize(edges_of("2,0 3,0")))) == [(2, 21)]


def test_failed_write_leaves_table_unchanged(spark, edges_of, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["src"])
    table.replace("first", edges_of("1,10"))
    failing_df = spark.range(4).selectExpr(
        "id AS src", "if(id = 3, raise_error('stop'), 1) AS dst"
    )
    with pytest.raises(PySparkException):
        table.replace("second", failing_df)
    reopened = StoredTable(spark, str(tmp_path), SCHEMA, ["src"])
    assert rows(reopened.read()) == [(1, 10)]
    reopened.replace("second", edges_of("2,20"))
    assert rows(StoredTable(spark, str(tmp_path), SCHEMA, ["src"]).read()) == [(2, 20)]


def test_compaction_keeps_latest_rows_despite_stale_upserts(
    spark, edges_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "UPSERTS_BEFORE_COMPACTION", 2)
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["src"], newest_by=["dst"])
    for batch_id, batch in enumerate(["1,5 2,5", "1,4 2,6", "3,1", "1,3 3,2"]):
        table.upsert(f"batch-{batch_id}", edges_of(batch))
    assert rows(table.read()) == [(1, 5), (2, 6), (3, 2)]
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) == 2


def test_small_upserts_are_compacted_without_rewriting_base_files(
    spark, edges_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "UPSERTS_BEFORE_COMPACTION", 2)
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["src"])
    table.replace("first", edges_of([(n, n) for n in range(5000)]))
    base_files = set(table.read().inputFiles())
    for batch_id, batch in enumerate(["1,-1 2,20", "2,21", "3,30"]):
        table.upsert(f"batch-{batch_id}", edges_of(batch), delete_where=col("dst") < 0)
    latest_df = StoredTable(spark, str(tmp_path), SCHEMA, ["src"]).read()
    assert rows(latest_df.where("src < 5")) == [(0, 0), (2, 21), (3, 30), (4, 4)]
    assert (
        len({Path(uri).parent for uri in set(latest_df.inputFiles()) ^ base_files}) == 1
    )


def test_replace_matching_overwrites_only_matching_rows(spark, edges_of, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["src", "dst"])
    table.replace("first", edges_of("1,1 1,2 2,1 3,1"))
    table.replace_matching(
        "second", materialize(edges_of("1,0 2,0").drop("dst")), edges_of("1,2 1,3")
    )
    assert rows(table.read()) == [(1, 2), (1, 3), (3, 1)]


@pytest.mark.parametrize("newest_by", [[], ["dst"]])
def test_read_after_small_upsert_avoids_full_table_shuffle(
    spark, edges_of, tmp_path, newest_by
):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["src"], newest_by)
    table.replace("first", spark.range(50_000).selectExpr("id AS src", "id AS dst"))
    table.upsert("second", edges_of("5,6 7,0 -1,1"))
    assert rows_shuffled(table.read()) <= 5
    assert rows(table.read().where("src IN (5, 7)")) == [
        (5, 6),
        (7, 7 if newest_by else 0),
    ]


@pytest.mark.parametrize("kind", ["long", "timestamp"])
def test_small_key_lookup_avoids_full_table_scan(spark, tmp_path, kind):
    table = StoredTable(spark, str(tmp_path), f"key {kind}, n long", ["key", "n"])
    table.replace(
        "first", spark.range(1_000_000).selectExpr("id * 7919 % 500000 key", "id n")
    )
    keys = materialize(spark.range(12).selectExpr(f"CAST(pow(id, 5) AS {kind}) AS key"))
    with temporary_settings(spark, READ_SETTINGS):
        result_df = table.read(matching=keys)
        assert result_df.count() == 24 and count_scanned_rows(result_df) < 200_000
