import hashlib
import random
import time
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from linkloom.llm import queries, repeats
from linkloom.llm.repeats import remove_repeats
from linkloom.plans.joins import SkewJoinGrid
from tests.comparing import collect_by_id, rows
from tests.llm.samples import (
    generate_prose,
    collect_by_key,
    read_table_rows,
    add_conflicting_columns,
)


def brute_force_span_removal(texts, window):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        raw[i : i + window] for raw in encoded for i in range(len(raw) - window + 1)
    )
    for data in encoded:
        removal_mask = [False] * len(data)
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                removal_mask[i : i + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield [{"start": run[0], "end": run[-1] + 1} for run in runs], kept_bytes


def repeated_words(texts, ngram_size):
    """Yield each text's word positions covered by an n-gram repeated within or across texts."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    ngrams_per_text = [
        [words[i : i + ngram_size] for i in range(len(words) - ngram_size + 1)]
        for words in tokenized
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    for ngrams in ngrams_per_text:
        yield {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(ngram_size)
        }


def assert_matches_brute_force(docs_of, texts, window, **options):
    actual = collect_by_id(
        remove_repeats(docs_of(texts), window, **options).drop("text")
    )
    assert actual == dict(enumerate(brute_force_span_removal(texts, window)))


@pytest.mark.parametrize("window", [1, 9, 13])
def test_random_small_alphabet_texts_match_brute_force(docs_of, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("a\0é", k=rng.randrange(90))) for _ in range(40)]
    assert_matches_brute_force(docs_of, [*texts, None, "", "z"], window)


def test_matches_require_full_window_within_one_document(docs_of):
    at_threshold, too_short, split_text = (
        generate_prose(100, seed)[:400] for seed in range(3)
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{too_short[1:]}6",
        f"7{too_short[1:]}8",
    ]
    assert_matches_brute_force(
        docs_of,
        [*texts, split_text, split_text[:200], split_text[200:], "x" * 400, "y" * 401],
        400,
    )


def test_finds_all_repeats_when_buckets_are_split(docs_of, as_if_large):
    passage = generate_prose(12, 1)
    line = generate_prose(3, 2)
    texts = [
        f"{generate_prose(8, n // 2)}{n % 7}{passage}{generate_prose(8, -n // 3)}"
        for n in range(60)
    ]
    texts += [
        f"{generate_prose(3, n % 35)} {line} {generate_prose(5, n + 100)}"
        for n in range(50)
    ]
    assert_matches_brute_force(
        docs_of,
        [*texts, *[generate_prose(9, 999)] * 30, "ab" * 900],
        36,
        bucket_bytes=600,
    )


def test_long_texts_match_across_chunk_boundaries(docs_of):
    long_text = generate_prose(20_000)
    boundary = repeats.WINDOWS_PER_PIECE
    assert_matches_brute_force(
        docs_of,
        [long_text, long_text[boundary - 300 : boundary + 500], "ho " * 30_000],
        400,
    )


def test_repeated_word_ngrams_are_flagged_regardless_of_whitespace(docs_of):
    rng = random.Random(0)
    texts = ["".join(rng.choices(["a ", "bb\n", " é\t"], k=n)) for n in range(30)] + [
        None,
        " ",
    ]
    actual = collect_by_key(remove_repeats(docs_of(texts), window_words=6))
    flagged_positions = [
        {
            pos
            for span in actual[doc_id]["repeated_words"]
            for pos in range(*span.values())
        }
        for doc_id in range(len(texts))
    ]
    assert any(flagged_positions) and flagged_positions == list(
        repeated_words(texts, 6)
    )


def test_skew_join_spreads_frequent_passage_across_partitions(docs_of, monkeypatch):
    original_join = SkewJoinGrid.join
    rows_per_partition = Counter()

    def spy_on_join(*args):
        joined_df = original_join(*args)
        rows_per_partition.update(rows(joined_df.select(spark_partition_id())))
        return joined_df

    monkeypatch.setattr(SkewJoinGrid, "join", spy_on_join)
    assert_matches_brute_force(docs_of, ["the same in all of them"] * 800, 23)
    assert rows_per_partition.total() == 800 and max(rows_per_partition.values()) < 200


def test_removes_many_spans_from_long_text_in_one_pass():
    spans = [{"start": start, "end": start + 99} for start in range(0, 20_000_000, 100)]
    text_array = pa.array([(b"-" * 99 + b"x") * len(spans)])
    spans_array = pa.array([spans])
    start_time = time.process_time()
    assert repeats._remove_spans(text_array, spans_array).to_pylist() == [
        b"x" * len(spans)
    ]
    assert time.process_time() - start_time < 10


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(docs_of):
    docs = docs_of(
        [(1, "abcdef"), (1, "abcdef"), (1, "uvwxyz"), (None, "-abcd"), (None, "1234")]
    )
    actual = rows(remove_repeats(docs, 4).select("doc_id", "kept_bytes"))
    assert actual == [(None, b"-"), (None, b"1234"), (1, b""), (1, b""), (1, b"uvwxyz")]


def test_preserves_extra_columns(docs_of):
    column_names = "doc data start _key _facts _fields"
    docs = add_conflicting_columns(
        docs_of(["abcd-abcd"]), f"{column_names} kept_bytes REMOVED_SPANS"
    )
    actual = collect_by_key(remove_repeats(docs, 4))[0]
    assert actual["kept_bytes"] == b"-"
    assert {actual[name] for name in column_names.split()} == {"mine"}


def test_empty_input(docs_of):
    assert rows(remove_repeats(docs_of([]))) == []


def test_query_matches_brute_force(spark, warehouse):
    docs = read_table_rows(warehouse, "documents")
    texts = [doc["text"] for doc in docs]
    expected = {}
    for doc, (spans, kept_bytes), word_positions in zip(
        docs, brute_force_span_removal(texts, 400), repeated_words(texts, 51)
    ):
        num_bytes = len((doc["text"] or "").encode())
        remaining_fields = (
            hashlib.sha256(kept_bytes).hexdigest(),
            len(word_positions),
            kept_bytes.decode(errors="replace"),
        )
        expected[doc["doc_id"]] = (
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            *remaining_fields,
        )
    assert collect_by_id(queries.repeated_passages(spark, warehouse)) == expected
