"""End-to-end tests for file-based batch jobs. The malformed input lines are synthetic."""

import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from linkloom.jobs import (
    clustering,
    counts,
    distances,
    exports,
    ingest,
    numbering,
    triangles,
)
from linkloom.plans.lineage import scratch_path
from linkloom.session import temporary_settings
from linkloom.sources.folders import HadoopFolder
from tests.comparing import collect_by_id, read_output_lines, rows
from tests.samples import TINY_EDGES_TEXT, write_table

INVALID_LINES = "follower,followee\n\n5\n"
UNREACHED = "9223372036854775807"
SEARCH_STATE_LINES = [
    "1:2:0",
    "2:1,3:1",
    "3:1,4:2",
    "4:5:3",
    "5:3,6:4",
    "6::5",
    f"7:1:{UNREACHED}",
]


@pytest.fixture
def edge_folder(text_folder):
    return text_folder("edges", TINY_EDGES_TEXT, INVALID_LINES)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


def test_ingest_quarantines_malformed_lines_and_is_idempotent(
    spark, text_folder, output
):
    input_dir = text_folder("edges", "1,2\n01,+2,x\n", INVALID_LINES)
    for _ in range(2):
        assert ingest.ingest_edge_files(spark, input_dir, output).count() == 4
    assert rows(spark.read.parquet(f"{output}/edges")) == [(1, 2), (1, 2)]
    quarantine = rows(spark.read.parquet(f"{output}/quarantine"))
    assert quarantine == [("5", "short"), ("follower,followee", "bad_id")]


def test_number_lines_preserves_order_across_input_splits(spark, text_folder, output):
    files = [[f"{n},{n * n}" for n in range(200, 0, -1)], ["", "x"]]
    input_dir = text_folder("edges", *("\n".join(lines) for lines in files))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        numbered = rows(ingest.number_lines(spark, input_dir, output))
    expected = [
        (f"file-{n}.txt", line) for n, lines in enumerate(files) for line in lines
    ]
    assert numbered == [
        (line_id, *row) for line_id, row in enumerate(expected, start=1)
    ]


def test_quality_gate_rejects_entire_file_with_malformed_line(spark, tmp_path, output):
    input_lines = [
        (1, "a", "1,2"),
        (2, "a", " "),
        (3, "A", "3,4"),
        (4, "A", "x"),
        (5, "A", "5,"),
    ]
    lines_path = write_table(tmp_path / "lines.parquet", "edge_lines", input_lines)
    report_df = ingest.gate_edge_files(spark, lines_path, output)
    assert rows(report_df) == [("A", 1, 0, 2, 4, False), ("a", 1, 1, 0, None, True)]
    assert rows(spark.read.parquet(f"{output}/edges")) == [(1, 2)]


def test_follower_counts_support_plain_and_tuple_formats(spark, text_folder, output):
    input_dir = text_folder("edges", "1,7\n2,07\n2,7\n,7\n")
    assert rows(counts.count_followers(spark, input_dir, f"{output}/plain")) == [(7, 3)]
    assert read_output_lines(f"{output}/plain") == ["7,3"]
    tuples_df = counts.count_followers_as_tuples(spark, input_dir, f"{output}/tuples")
    assert rows(tuples_df) == [("07", 1, "(07,1)"), ("7", 3, "(7,3)")]


def test_strict_mode_failure_writes_no_output(spark, edge_folder, output):
    with pytest.raises(PySparkException, match="unreadable line"):
        counts.count_followers(spark, edge_folder, output, strict=True)
    assert not Path(output).exists()


def test_both_walk_count_stages_apply_max_id(spark, edge_folder, output):
    triangles.store_two_hop_paths(spark, edge_folder, output, max_id=5)
    assert read_output_lines(output) == ["1,1", "1,3", "2,1", "2,2", "2,4", "3,2"]
    assert rows(triangles.count_two_hop_paths(spark, edge_folder, max_id=5)) == [(6,)]
    assert rows(
        triangles.close_two_hop_paths(spark, edge_folder, output, max_id=5)
    ) == [(6, 3)]


def test_partially_written_paths_and_state_are_rejected(
    spark, edge_folder, text_folder, output
):
    with pytest.raises(ValueError, match="completely written"):
        triangles.close_two_hop_paths(spark, edge_folder, text_folder("paths", "1,3"))
    with pytest.raises(ValueError, match="completely written"):
        distances.search_distances(
            spark, 1, text_folder("state", "1:2:0"), output, resume=True
        )


def test_edges_to_distances_reuses_completed_adjacency_files(
    spark, edge_folder, output
):
    distances.build_adjacency(spark, edge_folder, f"{output}/adjacency")
    files = sorted(Path(output, "adjacency").iterdir())
    distances.edges_to_distances(spark, 1, edge_folder, output)
    assert sorted(Path(output, "adjacency").iterdir()) == files
    assert read_output_lines(f"{output}/adjacency") == [
        "1:2",
        "2:1,3",
        "3:1,4",
        "4:5",
        "5:3,6",
        "7:1",
    ]
    assert read_output_lines(f"{output}/distances") == SEARCH_STATE_LINES
    assert sorted(path.name for path in Path(output).iterdir()) == [
        "adjacency",
        "distances",
    ]


def test_bfs_cleans_up_snapshots(spark, text_folder, output):
    scratch_dir = HadoopFolder(spark, scratch_path(spark)).parent
    subfolders_before = scratch_dir.subfolders()
    state_df = distances.search_distances(
        spark, 1, text_folder("adjacency", "1:2"), output
    )
    assert scratch_dir.subfolders() == subfolders_before
    assert rows(state_df) == [(1, [2], 0), (2, [], 1)]


def test_bfs_resumes_from_saved_state_only(spark, text_folder, output):
    input_dir = text_folder(
        "adjacency", "1:2\n2:3\n3:4,1\n4:5\n", "2:1\n5:6,3\n7:1\n8:\n9:1:0\n"
    )
    partial_df = distances.search_distances(
        spark, 1, input_dir, f"{output}/stopped", max_hops=2
    )
    assert collect_by_id(partial_df.where("dist IS NOT NULL").drop("neighbors")) == {
        1: 0,
        2: 1,
        3: 2,
    }
    with pytest.raises(ValueError, match="resume it"):
        distances.search_distances(spark, 1, f"{output}/stopped", f"{output}/done")
    with pytest.raises(ValueError, match="not searched from"):
        distances.search_distances(
            spark, 2, f"{output}/stopped", f"{output}/done", resume=True
        )
    distances.search_distances(
        spark, 1, f"{output}/stopped", f"{output}/done", resume=True
    )
    assert read_output_lines(f"{output}/done") == [
        *SEARCH_STATE_LINES,
        f"8::{UNREACHED}",
    ]


def test_extend_search_traverses_new_adjacency_lists(
    spark, text_folder, tmp_path, output
):
    text_folder(
        "mixed/from another tool",
        f"1:3,2:0\n2::1\n3:4:1\n4:5:2\n5::3\n9:8:{UNREACHED}\n",
    )
    text_folder("mixed/crawled", "1:5\n2:9\nbad\n7:1\n", f"8::{UNREACHED}\n6:\n")
    distances.extend_search(spark, 1, f"{tmp_path}/mixed", output)
    reached = ["1:2,3,5:0", "2:9:1", "3:4:1", "4:5:2", "5::1", "8::3", "9:8:2"]
    assert read_output_lines(output) == sorted(
        [*reached, f"6::{UNREACHED}", f"7:1:{UNREACHED}"]
    )
    with pytest.raises(PySparkException, match="unreadable line: bad"):
        distances.extend_search(
            spark, 1, f"{tmp_path}/mixed", f"{output}-3", strict=True
        )


def test_extend_search_seeds_from_all_saved_distances_unless_strict(
    spark, text_folder, output
):
    input_dir = text_folder("state", "1:2:0\n3:4:-5\n7:1,5:+9\n")
    result_df = distances.extend_search(spark, 7, input_dir, output).drop("neighbors")
    assert rows(result_df) == [(1, 0), (2, 1), (3, -5), (4, -4), (5, 1), (7, 0)]
    with pytest.raises(ValueError, match="not searched from"):
        distances.extend_search(spark, 7, input_dir, f"{output}-2", strict=True)


def test_string_id_preserves_byte_order_mark_at_start_of_file(
    spark, text_folder, output
):
    input_dir = text_folder("edges", "\n\ufeffann,ann\n")
    state_df = distances.edges_to_distances(
        spark, "\ufeffann", input_dir, output, text_ids=True
    )
    assert rows(state_df) == [("ann", [], 1), ("\ufeffann", ["ann"], 0)]


def test_account_surrogate_keys_are_stable_across_crawls(spark, text_folder, output):
    crawls = [
        text_folder("first", "90,-4\n90,-4\n7,7\n"),
        text_folder("later", "3,90\n1,3\nx\n"),
    ]
    first_run, second_run, rerun = (
        rows(
            numbering.renumber_accounts(
                spark, input_dir, f"{output}/numbers", f"{output}/{run}"
            )
        )
        for run, input_dir in enumerate([*crawls, crawls[0]])
    )
    assert first_run == rerun == [(7, 7, 2, 2), (90, -4, 3, 1), (90, -4, 3, 1)]
    assert second_run == [(1, 3, 4, 5), (3, 90, 5, 3)]
    assert rows(
        numbering.numbers_table(spark, f"{output}/numbers").keys_written_after(1)
    ) == [
        (1,),
        (3,),
    ]


@pytest.fixture
def count_folder(text_folder):
    return text_folder("counts", "1,0\n2,20\n3,40\n4,60\n5,100\n6,104\nid,count\n")


def test_clustering_writes_one_model_directory_per_iteration(
    spark, count_folder, output
):
    history_df = clustering.cluster_counts(
        spark, count_folder, output, 3, [30.0, 100.0, 1000.0]
    )
    assert rows(history_df)[:2] == [
        (0, 0, 30.0, 500.0, 4, 508),
        (0, 1, 102.0, 8.0, 2, 508),
    ]
    assert sorted(p.name for p in Path(output).iterdir()) == [
        f"iteration-{n}" for n in range(4)
    ]
    assert read_output_lines(f"{output}/iteration-0") == ["102.0,8.0", "30.0,500.0"]
    scored_df = clustering.score_counts(spark, count_folder, f"{output}/iteration-3")
    assert [row[2] for row in rows(scored_df)] == [0, 0, 0, 1, 2, 2]


def test_clustering_with_random_initialization_produces_k_clusters(
    spark, count_folder, output
):
    history = rows(clustering.cluster_counts(spark, count_folder, output, 2))
    assert [row[4] for row in history if row[0] == 0] == [6]
    assert [row[1] for row in history if row[0] == history[-1][0]] == [0, 1]


def test_clustering_resumes_multiple_models(
    spark, count_folder, text_folder, tmp_path, output
):
    text_folder("models/short one", "30.0,500.0\n", "102.0,8.0\nNaN,1\n")
    text_folder("models/settled", "20,266.7\n60,0\n102,4\n")
    text_folder("models/unreadable", "centroid,error\n")
    models_df = clustering.resume_clustering(
        spark, count_folder, f"{tmp_path}/models", output, 3
    )
    assert rows(models_df.select("model_name", "round_no", "centroid")) == [
        (name, iteration, centroid)
        for name, iteration in (("settled", 1), ("short one", 3))
        for centroid in (20, 60, 102)
    ]
    assert len(read_output_lines(f"{output}/model-short%20one/iteration-3")) == 3


def test_tiers_match_saved_counts_and_model(spark, edge_folder, output):
    tiers = collect_by_id(clustering.edges_to_tiers(spark, edge_folder, output, 2))
    assert (tiers[1], tiers[3], tiers[6]) == ((3, 1, 2.5), (2, 1, 2.5), (1, 0, 1.0))
    assert read_output_lines(f"{output}/counts") == [
        "1,3",
        "2,1",
        "3,2",
        "4,1",
        "5,1",
        "6,1",
    ]
    assert read_output_lines(f"{output}/model") == ["1.0,0.0", "2.5,0.25"]


def test_choose_k_saves_model_for_each_k(spark, count_folder, output):
    clustering.choose_k(spark, count_folder, output, max_k=3)
    assert [line.partition(",")[0] for line in read_output_lines(f"{output}/k-2")] == [
        "20.0",
        "88.0",
    ]
    assert read_output_lines(f"{output}/k-3") == [
        "10.0,100.0",
        "102.0,4.0",
        "50.0,100.0",
    ]


def test_cluster_roles_saves_centroids(spark, tmp_path, output):
    crawl = write_table(
        tmp_path / "crawl.parquet", "follow_edges", [(1, 9), (2, 9), (2, 9)]
    )
    roles = collect_by_id(clustering.cluster_roles(spark, crawl, output))
    assert roles == {1: (0, 1, 0, 0), 2: (0, 1, 0, 0), 9: (2, 0, 0, 1)}
    centroids = [
        pytest.approx((0, 0, math.log(2), 0)),
        pytest.approx((1, math.log(3), 0, 0)),
    ]
    assert rows(spark.read.parquet(output)) == centroids


def test_publish_influence_replaces_previous_version(spark, tmp_path, output):
    accounts = write_table(tmp_path / "accounts.parquet", "accounts", [(1,), (9,)])
    for day, edges in enumerate([[(1, 2)], [(1, 2), (2, 1)]]):
        crawl = write_table(tmp_path / f"crawl-{day}.parquet", "follow_edges", edges)
        exports.publish_influence(spark, accounts, crawl, output, iterations=0)
    published_df = exports.influence_table(spark, output).read()
    assert collect_by_id(published_df) == {1: (1, 1, 1, 0, 0.5), 9: (0, 0, 0, 0, None)}
    for _ in range(2):
        crawl = f"{tmp_path}/crawl-0.parquet"
        republished_df = exports.publish_influence(
            spark, accounts, crawl, output, iterations=0
        )
        assert collect_by_id(republished_df)[1] == (0, 1, 0, 0, 0.5)
    assert exports.influence_table(spark, output).version == 3
