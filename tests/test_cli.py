import pytest

from linkloom import cli
from tests.comparing import read_output_lines, rows
from tests.samples import TINY_EDGES_TEXT


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_has_help_and_requires_arguments(command, capsys):
    for arguments, exit_code in (([command, "--help"], 0), ([command], 2)):
        with pytest.raises(SystemExit) as exc_info:
            cli.main(arguments)
        assert exc_info.value.code == exit_code
    assert "required" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("count-triangles {edges} --max-id many", "invalid int"),
        ("count-triangles {edges} --strategy fastest", "invalid choice"),
        ("count-triangles {edges} surplus", "unrecognized"),
        ("count-triangles {edges}-absent", "does not exist"),
        ("count-followers {edges} {edges}", "overlaps"),
        ("cluster {edges} {edges}-out 0 --start 1", "must be positive"),
        ("search ann {edges} {edges}-out", "invalid literal"),
        ("report unknown {edges}", "top_followed"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, text_folder, capsys, arguments, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.format(edges=text_folder("edges", TINY_EDGES_TEXT)).split())
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err


def test_count_triangles_prints_and_saves_result(spark, text_folder, tmp_path, capsys):
    edges_path = text_folder("edges", TINY_EDGES_TEXT)
    output_path = f"{tmp_path}/saved"
    cli.main(
        [
            "count-triangles",
            edges_path,
            "--max-id",
            "5",
            "--strict",
            "--save",
            output_path,
        ]
    )
    assert "|3|1|" in capsys.readouterr().out.replace(" ", "")
    assert rows(spark.read.parquet(output_path)) == [(3, 1)]


def test_list_option_accepts_multiple_values(spark, text_folder, tmp_path):
    counts_path = text_folder("counts", "1,1\n2,3\n3,12\n")
    cli.main(["cluster", counts_path, f"{tmp_path}/models", "2", "--start", "0", "10"])
    assert read_output_lines(tmp_path / "models" / "iteration-0") == [
        "12.0,4.0",
        "2.0,5.0",
    ]


def test_search_with_text_ids_can_be_resumed(spark, text_folder, tmp_path):
    edges_path = text_folder("edges", "ann,bob\nbob,07\nbob,Zoë\n07,7\nc:d,ann\n,ann\n")
    cli.main(
        [
            "search-edges",
            "ann",
            edges_path,
            f"{tmp_path}/stopped",
            "--text-ids",
            "--max-hops",
            "1",
        ]
    )
    assert "07:7:9223372036854775807" in read_output_lines(
        tmp_path / "stopped" / "distances"
    )
    resume_args = [
        "ann",
        f"{tmp_path}/stopped/distances",
        f"{tmp_path}/done",
        "--text-ids",
        "--resume",
    ]
    cli.main(["search", *resume_args])
    assert read_output_lines(tmp_path / "done") == [
        "07:7:2",
        "7::3",
        "Zoë::2",
        "ann:bob:0",
        "bob:07,Zoë:1",
    ]


def test_streaming_command_prints_follower_counts(spark, text_folder, tmp_path, capsys):
    edges_path = text_folder("edges", "1,7\n2,7\n")
    cli.main(
        ["track-counts", edges_path, f"{tmp_path}/state", "--files-per-batch", "1"]
    )
    assert "|7|2|" in capsys.readouterr().out.replace(" ", "")
