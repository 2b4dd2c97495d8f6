import random
import string
from collections import defaultdict

import pytest

from linkloom.llm import queries
from linkloom.llm.lines import LineRule, drop_common_lines, with_keep_runs
from linkloom.plans.rows import create_small_df
from linkloom.session import temporary_settings
from tests.comparing import collect_by_id, get_physical_plan, rows
from tests.llm.samples import (
    generate_prose,
    collect_by_key,
    run_sql,
    add_conflicting_columns,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
NOTICE = "All rights are reserved by whoever wrote this page"


def brute_force_line_removal(texts, rule):
    """Yield (cleaned text, total line count, dropped line count) for each text."""
    doc_lines = [(text or "").split("\n") for text in texts]
    locations_by_line = defaultdict(list)
    for doc_id, lines in enumerate(doc_lines):
        for position, line in enumerate(lines):
            locations_by_line[
                line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_MAP)
            ].append((doc_id, position))
    dropped = set()
    for key, locations in locations_by_line.items():
        doc_ids = {doc_id for doc_id, _ in locations}
        if len(key) >= rule.min_chars and len(doc_ids) >= rule.min_documents:
            retained_id = max(doc_ids) if rule.keep_largest_id else min(doc_ids)
            retained = [
                location for location in locations if location[0] == retained_id
            ]
            dropped |= set(locations) - set(
                retained[:1] if rule.keep_once else retained
            )
    for doc_id, lines in enumerate(doc_lines):
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped
        ]
        yield texts[doc_id] and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def assert_matches_brute_force(docs_of, texts, rule=LineRule()):
    result_df = drop_common_lines(docs_of(texts), rule).drop("keep_runs")
    assert collect_by_id(result_df) == dict(
        enumerate(brute_force_line_removal(texts, rule))
    )


@pytest.mark.parametrize(
    "rule",
    [
        LineRule(2, 5),
        LineRule(3, 12, keep_largest_id=False),
        LineRule(0, 1, keep_largest_id=False, keep_once=True),
    ],
)
def test_deduplicates_lines_across_range_partitions_and_batches(
    spark, docs_of, as_if_large, rule
):
    rng = random.Random(0)

    def generate_line():
        return "hot" if rng.random() < 0.3 else "".join(rng.choices("aAbÉé \t\r", k=4))

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(9))) for _ in range(150)
    ]
    settings = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with temporary_settings(spark, settings):
        assert_matches_brute_force(docs_of, [*texts, None, "", "\n"], rule)


def test_min_chars_and_min_documents_boundaries(docs_of):
    long = "é" * 40
    short = "😀" * 39
    rare = "x" * 40
    texts = [f" {long}\t\n{short}   \n{rare}\n{rare}"] * 4 + [
        f"{short}\n{long}\n{long}"
    ]
    assert_matches_brute_force(docs_of, [*texts, long.upper(), f"\xa0{long}"])
    assert [dropped for *_, dropped in brute_force_line_removal(texts, LineRule())] == [
        1,
        1,
        1,
        1,
        0,
    ]


def test_bitmaps_are_run_length_encoded_and_text_is_not_shuffled(docs_of):
    texts = [f"a\nb\n{NOTICE}\n{NOTICE.upper()}\nc\n{NOTICE}\nd", *[NOTICE] * 4]
    result_df = with_keep_runs(docs_of(texts))
    assert "Exchange hashpartitioning" not in get_physical_plan(result_df)
    assert list(collect_by_id(result_df.drop("text")).values()) == [
        [2, 2, 1, 1],
        *[[0, 1]] * 3,
        [],
    ]


def test_very_long_texts_and_lines(docs_of):
    long_line = generate_prose(300_000)
    many_lines = "\n".join(NOTICE if n % 3 else str(n) for n in range(100_000))
    assert_matches_brute_force(
        docs_of, [many_lines, *[f"{NOTICE}\n{long_line}"] * 2], LineRule(40, 2)
    )


def test_duplicate_rows_duplicate_ids_and_null_ids(docs_of):
    records = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "b\nc"),
        (None, "c\nd"),
        (3, "e\nf"),
        (3, "e\ng"),
    ]
    actual = rows(
        drop_common_lines(docs_of(records), LineRule(1, 2)).select("doc_id", "text")
    )
    assert actual[:4] == [(None, "d"), (1, "a"), (1, "a"), (2, "b\nc")]
    assert actual[4:] in ([(3, "e\nf"), (3, "g")], [(3, "e\ng"), (3, "f")])


def test_custom_and_conflicting_column_names(spark):
    column_names = "id doc lines high low position dropped gone _key _facts"
    docs_df = create_small_df(
        spark, [("b", "x\ny"), ("a", "x\nz")], "url string, body string"
    )
    docs_df = add_conflicting_columns(docs_df, f"{column_names} KEEP_RUNS n_lines")
    row = collect_by_key(
        drop_common_lines(docs_df, LineRule(1, 2), "url", "body"), "url"
    )["a"]
    assert (row["body"], row["n_lines"], row["keep_runs"]) == ("z", 2, [0, 1])
    assert {row[name] for name in column_names.split()} == {"mine"}


def test_empty_input(docs_of):
    assert rows(drop_common_lines(docs_of([]))) == []


def test_query_matches_reference_sql(spark, warehouse):
    actual = rows(queries.common_lines(spark, warehouse))
    assert actual == run_sql(queries.COMMON_LINES_SQL, warehouse)
    assert any(dropped for _, _, dropped, _ in actual)
