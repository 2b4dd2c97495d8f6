import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm import collocations, queries
from linkloom.llm.collocations import find_collocations, lift, top_collocations
from linkloom.llm.transducers import Phrases, Transducer
from linkloom.plans.rows import create_small_df
from linkloom.session import temporary_settings
from tests.comparing import rows
from tests.llm.samples import (
    generate_prose,
    run_sql,
    read_table_rows,
    add_conflicting_columns,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_collocations(docs, min_count=100, max_words=5, absorb_percent=100):
    counts = Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWERCASE_MAP)
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[i : i + size]) for i in range(len(words) - size + 1)
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words)
        and 100 * count >= absorb_percent * counts[lang, words[start:end]]
    }
    results = []
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], counts[lang, ()]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * count * total // (split[0] * split[1])
        )
        results.append(
            (
                lang,
                " ".join(words),
                count,
                left,
                right,
                total,
                1000 * count * total // (left * right),
            )
        )
    return sorted(results)


def table(spark, docs):
    return create_small_df(spark, docs, "lang string, text string").coalesce(3)


def build_transducer(counts):
    phrases = Phrases.parse(pa.array(list(counts)), np.array(list(counts.values())))
    return Transducer.build(phrases.sorted())


def listed(phrases):
    return dict(
        zip(phrases.spelled().cast(pa.string()).to_pylist(), phrases.weights.tolist())
    )


def test_transducer_shares_prefixes_and_sums_weights():
    transducer = build_transducer(
        {"b ": 1, "a b c ": 2, "a b ": 4, "a c ": 8, "a\1 ": 16}
    )
    counts, is_boundary = transducer.prefix_weights()
    prefixes = listed(transducer.phrases(np.arange(len(counts)), counts))
    assert prefixes == {
        "a\1 ": 16,
        "a ": 14,
        "a b ": 6,
        "a b c ": 2,
        "a c ": 8,
        "b ": 1,
    }
    assert list(prefixes) == sorted(prefixes)
    assert is_boundary.tolist() == [True, False, False, False, False, True]


@pytest.mark.parametrize("seed", range(20))
def test_union_adds_and_composition_multiplies_weights(seed):
    rng = random.Random(seed)

    def generate_counts(vocabulary, max_words):
        sizes = rng.choices(range(1, max_words + 1), k=rng.randint(1, 80))
        return Counter(
            " ".join([*rng.choices(vocabulary, k=size), ""]) for size in sizes
        )

    left = generate_counts("abc", rng.choice([2, 4, 40]))
    right = generate_counts("bcd", rng.randint(1, 4))
    slices = [
        build_transducer(counts).slices(np.array([0])) for counts in (left, right)
    ]
    merged = Transducer.union(pa.Table.from_batches(slices))
    assert listed(merged.phrases(merged.finals, merged.weights)) == left + right
    products = {phrase: left[phrase] * right[phrase] for phrase in left & right}
    assert listed(build_transducer(left).compose(build_transducer(right))) == products


@pytest.mark.parametrize(
    ("min_count", "max_words", "percent"), [(4, 5, 100), (1, 3, 60)]
)
def test_matches_brute_force_across_shards_ranges_and_lookup_partitions(
    spark, monkeypatch, min_count, max_words, percent
):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 150)
    monkeypatch.setattr(collocations, "LOOKUPS_PER_TASK", 300)
    monkeypatch.setattr(collocations, "_UNION_BYTES", 200)
    rng = random.Random(min_count)
    fragments = [
        *["of the "] * 6,
        "The ",
        "a ",
        "a\0 ",
        "É\t",
        "é  ",
        "x" * 90,
        "b ",
        *".\v\n?",
    ]
    langs = ["en", "en", "en", "EN", None, "und", "", "a b"]
    docs = [
        (rng.choice(langs), "".join(rng.choices(fragments, k=25))) for _ in range(150)
    ]
    docs += [*docs[:20], ("en", None), ("en", ""), ("mute", " ., "), (None, None)]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}
    ):
        thresholds = min_count, max_words, percent
        result_df = find_collocations(table(spark, docs), *thresholds, range_bytes=999)
        assert rows(result_df) == brute_force_collocations(docs, *thresholds)


def test_hot_bigram_is_split_across_ranges(spark):
    texts = [
        " ".join(f"of the {word}" for word in generate_prose(300, seed).split())
        for seed in range(60)
    ]
    encoded_df = create_small_df(
        spark, [(b"00 ", t.encode()) for t in texts], "lang binary, text binary"
    )
    bounds = collocations._compute_range_bounds(encoded_df, 10_000)
    assert sum(bound.startswith(b"00 of the ") for bound in bounds) > 4


def test_long_text_without_punctuation(spark):
    docs = [
        ("en", " ".join(random.Random(0).choices("abc", k=700_000))),
        ("ho", "ho " * 104),
    ]
    assert rows(find_collocations(table(spark, docs))) == brute_force_collocations(docs)


def test_scores_are_exact_beyond_64_bits(spark):
    base = 10**15
    cases = [
        (base + 7, 10 * base + 1, 3 * base, base + 9),
        (base - 1, base + 1, base, base),
    ]
    counts_df = create_small_df(spark, cases, "a long, n long, l long, r long")
    expected = sorted(
        (1000 * count * total // (left * right),) for count, total, left, right in cases
    )
    assert rows(counts_df.select(lift("a", "n", "l", "r"))) == expected


def test_ranking_breaks_ties_by_count_then_byte_order(spark):
    records = [("en", phrase, 5, 9) for phrase in ("😀 a", "\uffff a", "z a")]
    records += [("en", "b b", 6, 9), ("en", "c c", 1, 10), ("de", "d d", 1, 1)]
    scored_df = create_small_df(
        spark, records, "lang string, phrase string, count long, score long"
    )
    top_rows = rows(top_collocations(scored_df, 4).select("lang", "rank", "phrase"))
    assert [phrase for *_, phrase in top_rows] == [
        "d d",
        "c c",
        "b b",
        "z a",
        "\uffff a",
    ]


def test_custom_and_conflicting_column_names(spark):
    docs_df = add_conflicting_columns(
        table(spark, [("en", "a b. a b")]).toDF("tongue", "body"), "lang text key"
    )
    result_df = find_collocations(docs_df, 2, text_col="body", lang_col="tongue")
    assert rows(result_df) == [("en", "a b", 2, 2, 2, 4, 2000)]


@pytest.mark.parametrize("docs", [[], [("en", " . ")]])
def test_input_without_words_returns_no_rows(spark, docs):
    assert rows(find_collocations(table(spark, docs), 1)) == []


def test_query_matches_brute_force_and_reference_sql(spark, warehouse):
    actual = rows(queries.top_phrases(spark, warehouse))
    docs = [
        (doc["lang"], doc["text"]) for doc in read_table_rows(warehouse, "documents")
    ]
    assert actual and sorted(
        (lang, *rest) for lang, _, *rest in actual
    ) == brute_force_collocations(docs)
    assert actual == run_sql(queries.TOP_PHRASES_SQL, warehouse)


def test_partition_without_lookups_returns_empty_table():
    string_fields = dict.fromkeys(("key", "lang", "phrase", "side"), pa.string())
    lookups = pa.schema(
        string_fields | {"count": pa.int64(), "cut": pa.int32()}
    ).empty_table()
    result = collocations._lookup_part_counts(
        lookups, pa.table({"key": ["a b"], "count": [2]})
    )
    assert result.column_names == [
        "lang",
        "phrase",
        "count",
        "cut",
        "side",
        "part_count",
    ]
    assert len(result) == 0
