import random
import re
from collections import Counter
from itertools import pairwise

import duckdb
import pytest

from linkloom.llm import queries
from linkloom.llm.__main__ import main
from linkloom.llm.quality import (
    POLICIES,
    RULES,
    Rule,
    compute_ablations,
    apply_policy,
    build_ledger,
)
from tests.comparing import collect_by_id, rows
from tests.llm.samples import (
    generate_prose,
    collect_by_key,
    read_table_rows,
    add_conflicting_columns,
)

# Synthetic low-quality texts, keyed by the rule each one must fail.
LOW_QUALITY_TEXTS = {
    "too_short": "Just a few words.",
    "repeated_phrases": f"{generate_prose(10)} " * 6,
    "many_symbols": generate_prose(60).replace(" ", "$$ "),
    "repeated_lines": "".join(
        f"{generate_prose(3, n)}.\n{generate_prose(4, 99)}.\n" for n in range(10)
    ),
    "odd_word_length": " ".join(
        generate_prose(4, n).replace(" ", "") for n in range(60)
    ),
    "few_letter_words": " ".join(map(str, range(100, 160))),
    "shouting": generate_prose(60).upper(),
    "one_word_dominates": generate_prose(60).replace(" ", " buy "),
    "bullet_list": "".join(f"- {generate_prose(6, n)}.\n" for n in range(10)),
    "teaser_lines": "".join(f"{generate_prose(6, n)}…\n" for n in range(10)),
    "stuttering": " ".join(
        word for word in generate_prose(20).split() for _ in range(3)
    ),
    "few_sentences": generate_prose(60),
    "short": f"{generate_prose(30)}.",
}


def assert_matches_sql(spark, data_dir):
    actual_df = queries.quality_verdicts(spark, str(data_dir))
    with duckdb.connect() as connection:
        documents = queries.read_table(spark, str(data_dir), "documents").toArrow()
        connection.from_arrow(documents).create_view("documents")
        expected = connection.sql(queries.QUALITY_MEASURES_SQL)
        assert rows(actual_df.select(expected.columns)) == sorted(expected.fetchall())
    assert actual_df.where("base_failed AND kept").isEmpty()


def test_query_matches_reference_sql(spark, warehouse):
    assert_matches_sql(spark, warehouse)


def test_edge_case_text_metrics_match_reference_sql(spark, docs_of, tmp_path):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "b\n", "\n", "\r\n", "é\xa0#", "\x0b", "\x1c", "😀<"]
    texts = ["".join(rng.choices(parts[: rng.randint(4, 10)], k=n)) for n in range(120)]
    texts += [None, " \n \n", "x " * 8, "x " * 8, "x " * 9]
    docs_of(texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(spark, tmp_path)


def reference_quality_metrics(text):
    word_pattern = r"[^ \t-\r]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    last_chars = [line.rstrip().rstrip("\"'”’»)")[-1:] for line in lines]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "dup_line_chars": sum(map(len, duplicate_lines)),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_capital_words": sum(map(str.isupper, words)),
        "top_word_count": max(Counter(words).values(), default=0),
        "n_doubled_words": sum(a == b for a, b in pairwise(words)),
        "n_bullet_lines": sum(
            line.lstrip().startswith(("- ", "* ", "• ")) for line in lines
        ),
        "n_ellipsis_lines": sum(line.rstrip().endswith(("...", "…")) for line in lines),
        "n_sentence_lines": sum(char in set(".!?。！？") for char in last_chars),
    }


def test_all_metrics_match_python_reference(docs_of, warehouse):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        *(doc["text"] for doc in read_table_rows(warehouse, "documents")),
        "",
        "É 1.)",
    ]
    actual = collect_by_key(build_ledger(docs_of(texts)).drop("text", "failure_bits"))
    assert actual == {
        doc_id: {"doc_id": doc_id, **reference_quality_metrics(text)}
        for doc_id, text in enumerate(texts)
    }


def test_cli_reuses_ledger_for_policies_and_ablations(spark, warehouse, tmp_path):
    main(["measure-quality", warehouse, f"{tmp_path}/ledger"])
    main(["judge-quality", f"{tmp_path}/ledger", f"{tmp_path}/strict", "--policy", "3"])
    main(["ablate-quality-rules", f"{tmp_path}/ledger", f"{tmp_path}/ablations"])
    verdicts_df, ablations_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("strict", "ablations")
    )
    assert set(verdicts_df.columns) > set(reference_quality_metrics(""))
    kept_count = verdicts_df.where("kept AND policy_version = 3").count()
    assert kept_count and rows(
        ablations_df.where("policy_version = 3").select("kept").distinct()
    ) == [(kept_count,)]


def test_each_rule_sets_its_bit_and_clean_text_sets_none(docs_of):
    texts = [
        *(LOW_QUALITY_TEXTS[rule.name] for rule in RULES),
        f"{generate_prose(200_000)}.",
    ]
    *low_quality_bits, clean_bits = collect_by_id(
        build_ledger(docs_of(texts)).select("doc_id", "failure_bits")
    ).values()
    assert [
        rule.name for rule, bits in zip(RULES, low_quality_bits) if not bits & rule.mask
    ] == []
    assert clean_bits == 0


def test_policies_and_ablations_require_only_failure_bits(spark, docs_of, tmp_path):
    docs = docs_of(
        [
            *LOW_QUALITY_TEXTS.values(),
            LOW_QUALITY_TEXTS["shouting"],
            f"{generate_prose(80)}.",
        ]
    )
    build_ledger(docs).select("failure_bits").write.parquet(f"{tmp_path}/ledger")
    ledger_df = spark.read.parquet(f"{tmp_path}/ledger")
    failures_per_doc = [
        {rule for rule in RULES if bits & rule.mask} for (bits,) in rows(ledger_df)
    ]
    expected = []
    for policy in POLICIES:
        policy_failures = [rules & set(policy.rules) for rules in failures_per_doc]
        kept_count = policy_failures.count(set())
        assert apply_policy(ledger_df, policy).where("kept").count() == kept_count
        for rule in policy.rules:
            rule_failures = [rules for rules in policy_failures if rule in rules]
            implied_mask = sum(other.mask for other in set.intersection(*rule_failures))
            counts = (
                len(failures_per_doc),
                kept_count,
                len(rule_failures),
                kept_count + policy_failures.count({rule}),
            )
            expected.append((policy.version, rule.name, *counts, implied_mask))
    assert rows(compute_ablations(ledger_df)) == sorted(expected)


def test_preserves_duplicate_rows_and_extra_columns(docs_of):
    docs = add_conflicting_columns(
        docs_of([(None, "a b"), (None, "a b")]), "n_words kept count _fields"
    )
    verdicts_df = apply_policy(build_ledger(docs))
    row = collect_by_key(verdicts_df)[None]
    assert verdicts_df.count() == 2
    assert (row["n_words"], row["kept"], row["count"], row["_fields"]) == (
        2,
        False,
        "mine",
        "mine",
    )


def test_empty_input(docs_of):
    ledger_df = build_ledger(docs_of([]))
    assert rows(apply_policy(ledger_df)) == []
    assert {row[2:] for row in rows(compute_ablations(ledger_df))} == {
        (0, 0, 0, 0, None)
    }


def test_rules_cannot_share_a_bit(docs_of):
    with pytest.raises(ValueError, match="bit of its own"):
        build_ledger(docs_of([]), [*RULES, Rule(0, "again", "true")])
