"""Tests for the text readers and writers. The malformed lines in this file are synthetic."""

import pytest
from pyspark.errors import PySparkException

from linkloom.plans.rows import create_small_df
from linkloom.sources import lines, readers, writers
from tests.comparing import read_output_lines, rows
from tests.samples import LARGEST_ID, SMALLEST_ID

VALID_EDGE_LINES = {
    "1,2": (1, 2),
    "1,2,9": (1, 2),
    "3,4,,retry": (3, 4),
    "07,+7": (7, 7),
    "-1,-0": (-1, 0),
    f"{SMALLEST_ID},{LARGEST_ID}": (SMALLEST_ID, LARGEST_ID),
    "0" * 40 + "5,6": (5, 6),
    "8,9" + ",x" * 30_000: (8, 9),
}
BAD_ID_LINES = [
    *(
        "1,",
        ",1",
        ",",
        "a,2",
        "follower,followee",
        "1, 2",
        "1,2 ",
        "1,2.0",
        '"1","2"',
        "1,NULL",
    ),
    *("１,２", "1,1e3", "+-1,2", "#1,2", "1,2 ", "\x001\x00,2", f"{LARGEST_ID + 1},1"),
]
SHORT_LINES = ["1", "1\t2", " "]
BLANK_LINES = ["", " \t "]
ALL_LINES = "\n".join([*VALID_EDGE_LINES, *BAD_ID_LINES, *BLANK_LINES, *SHORT_LINES])


def test_both_edge_parsers_keep_only_valid_lines(spark, text_folder):
    input_dir = text_folder("edges", ALL_LINES)
    expected = sorted(VALID_EDGE_LINES.values())
    assert rows(readers.read_edges(spark, input_dir)) == expected
    assert rows(lines.parse_edges(readers.read_lines(spark, input_dir))) == expected


def test_classifies_every_edge_line(spark, text_folder):
    raw_df = readers.read_lines(spark, text_folder("edges", ALL_LINES))
    expected = [(line, "ok", *edge) for line, edge in VALID_EDGE_LINES.items()]
    for status, status_lines in (
        ("bad_id", BAD_ID_LINES),
        ("short", SHORT_LINES),
        ("blank", BLANK_LINES),
    ):
        expected += [(line, status, None, None) for line in status_lines]
    assert rows(lines.classify_edge_lines(raw_df)) == sorted(expected)
    assert [line for line, _ in rows(lines.get_invalid_edge_lines(raw_df))] == sorted(
        BAD_ID_LINES + SHORT_LINES
    )


@pytest.mark.parametrize(
    ("reader", "good", "bad"),
    [
        (readers.read_edges, "1,2,9", "1"),
        (readers.read_edges, "1,2", ","),
        (readers.read_counts, "1,2", "a,2"),
        (readers.read_text_edges, "a,b", "a,"),
        (readers.read_adjacency, "1:", "1:2,x"),
        (readers.read_centroids, "1,2", "NaN,1"),
    ],
)
def test_strict_mode_fails_on_malformed_line_despite_column_pruning(
    spark, text_folder, reader, good, bad
):
    assert (
        reader(spark, text_folder("good", f"{good}\n\n \t\n"), strict=True).count() == 1
    )
    with pytest.raises(PySparkException, match="unreadable line"):
        reader(spark, text_folder("bad", f"{good}\n{bad}\n"), strict=True).count()


def test_text_ids_are_read_verbatim(spark, text_folder):
    input_dir = text_folder("edges", '2,01\n3,1,9\n, NULL\nx,"7"\n4,\n5')
    expected = [("", " NULL"), ("2", "01"), ("3", "1"), ("x", '"7"')]
    assert rows(readers.read_text_edges(spark, input_dir)) == expected


def test_adjacency_lines_are_never_partially_parsed(spark, text_folder):
    many_neighbors = list(range(50_000))
    valid_lines = [
        "6:",
        "2:1,,3,",
        "02:+3,3",
        f"9:{','.join(map(str, many_neighbors))}",
    ]
    invalid_lines = [
        "1",
        ":1",
        "1:2:3",
        "1:2,x",
        "1:2, 3",
        "1:2,-",
        "1:2-3",
        f"1:{LARGEST_ID + 1}",
    ]
    input_dir = text_folder("adjacency", "\n".join(valid_lines + invalid_lines))
    expected = [(2, [1, 3]), (2, [3, 3]), (6, []), (9, many_neighbors)]
    assert rows(readers.read_adjacency(spark, input_dir)) == expected


def test_reads_centroids_from_all_model_files(spark, text_folder):
    invalid_lines = (
        "centroid,error\nNaN,1\n1,Infinity\n1e999,1\n1,2,3\n77000.\n1d,2\n0x10,1"
    )
    model_dir = text_folder(
        "model", "9000.0,4.1875E8\n", f" -.5 ,\t3.\n{invalid_lines}"
    )
    assert rows(readers.read_centroids(spark, model_dir)) == [
        (-0.5, 3.0),
        (9000.0, 4.1875e8),
    ]


def test_pairs_and_tuples_are_written_without_a_header(edges_of, tmp_path):
    pairs_df = edges_of("1,3 -2,10")
    writers.write_pairs(pairs_df, f"{tmp_path}/commas")
    writers.write_pairs(pairs_df, f"{tmp_path}/colons", separator=":")
    writers.write_tuples(pairs_df, f"{tmp_path}/tuples")
    assert read_output_lines(tmp_path / "commas") == ["-2,10", "1,3"]
    assert read_output_lines(tmp_path / "colons") == ["-2:10", "1:3"]
    assert read_output_lines(tmp_path / "tuples") == ["(-2,10)", "(1,3)"]


def test_search_state_round_trip(spark, tmp_path):
    state = [(2, [1, 3], 1), (6, None, 5), (7, [1], None)]
    state_df = create_small_df(
        spark, state, "id long, neighbors array<long>, dist long"
    )
    writers.write_distances(state_df, f"{tmp_path}/state")
    assert read_output_lines(tmp_path / "state") == [
        "2:1,3:1",
        "6::5",
        "7:1:9223372036854775807",
    ]
    loaded_df = readers.read_distances(spark, f"{tmp_path}/state")
    assert rows(loaded_df) == [(2, [1, 3], 1), (6, [], 5), (7, [1], None)]


def test_centroids_round_trip_without_precision_loss(spark, tmp_path):
    model = [(1 / 3, 1e-7), (30.0, 2.5e22)]
    writers.write_centroids(spark, model, f"{tmp_path}/model")
    assert (
        rows(readers.read_centroids(spark, f"{tmp_path}/model", strict=True)) == model
    )
    with pytest.raises(FileExistsError):
        writers.write_centroids(spark, model, f"{tmp_path}/model")
