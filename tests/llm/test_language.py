import math
import random
import re
import string
import zlib
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from linkloom.llm import arrays, queries
from linkloom.llm.language import viterbi_decode, fit_languages, identify_languages
from linkloom.plans.rows import create_small_df
from tests.comparing import rows
from tests.llm.samples import (
    SYLLABLES,
    generate_gibberish,
    generate_prose,
    collect_by_key,
    read_table_rows,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    train_rows = [
        (generate_prose(200, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    train_rows += [
        (generate_prose(50, 9), "soft"),
        (None, "unseen"),
        (generate_prose(50), None),
        ("", "soft"),
    ]
    return fit_languages(create_small_df(spark, train_rows, "text string, lang string"))


@pytest.mark.parametrize("chunk", [1, 2, 500])
def test_viterbi_matches_brute_force(monkeypatch, chunk):
    monkeypatch.setattr(arrays, "SCAN_CHUNK", chunk)
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 6, 1, 6, 4])
    scores = rng.normal(size=(3, lengths.sum()))
    offsets = np.cumsum(lengths)[:-1]
    for emissions, path in zip(
        np.split(scores, offsets, 1),
        np.split(viterbi_decode(scores, lengths, 1), offsets),
    ):
        path_scores = {
            labels: sum(emissions[label, i] for i, label in enumerate(labels))
            - sum(a != b for a, b in pairwise(labels))
            for labels in product(range(3), repeat=len(path))
        }
        assert tuple(path) == max(path_scores, key=path_scores.get)


@pytest.mark.parametrize("telling_word", [0, 1700, 2999])
def test_single_informative_word_determines_labels_across_chunks(telling_word):
    scores = np.zeros((3, 3002))
    scores[2, telling_word] = 1
    assert (
        viterbi_decode(scores, np.array([0, 3000, 2]), 5).tolist()
        == [2] * 3000 + [0] * 2
    )


def test_span_offsets_are_correct_for_long_text(docs_of, model):
    segments = [
        (lang, generate_prose(25_000, seed, lang))
        for seed in range(2)
        for lang in SYLLABLES
    ]
    text = " 😀 ".join(segment for _, segment in segments)
    predictions = collect_by_key(
        identify_languages(docs_of(["lami", text, "", text]).coalesce(1), model)
    )
    spans = predictions[1]["lang_spans"]
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in spans
    ] == segments
    assert predictions[3]["lang_spans"] == spans


@pytest.mark.parametrize("penalty", [-1, float("inf"), float("nan")])
def test_rejects_invalid_switch_penalty(docs_of, model, penalty):
    with pytest.raises(ValueError, match="switch_penalty"):
        identify_languages(docs_of([]), model, switch_penalty=penalty)


def test_splits_multilingual_text_into_spans(docs_of, model):
    segments = {
        "soft": generate_prose(20, 7),
        "hard": generate_prose(60, 7, "hard"),
        "cyrillic": "Да",
    }
    text = "İ😀 " + " 12, ".join(segments.values())
    prediction = collect_by_key(identify_languages(docs_of([text]), model))[0]
    spans = {
        span["lang"]: text[span["start"] : span["end"]]
        for span in prediction["lang_spans"]
    }
    assert spans == {**segments, "soft": f"İ😀 {segments['soft']}"}
    assert prediction["lang_pred"] == "hard" and 0.7 < prediction["score"] < 0.9


def test_switch_penalty_prevents_split_on_single_foreign_word(docs_of, model):
    docs_df = docs_of([f"{generate_prose(10, 1)} krug {generate_prose(10, 2)}"])
    assert len(collect_by_key(identify_languages(docs_df, model))[0]["lang_spans"]) == 1
    assert (
        len(
            collect_by_key(identify_languages(docs_df, model, switch_penalty=0.1))[0][
                "lang_spans"
            ]
        )
        == 3
    )


def test_gibberish_scores_low_but_api_key_in_short_text_is_not_penalized(
    docs_of, model
):
    # The gibberish and the API key are synthetic test data.
    texts = [
        generate_gibberish(30),
        f"{generate_prose(3, 7)} token = {'b64b244acde2e3b0aa8f' * 3}",
    ]
    predictions = collect_by_key(identify_languages(docs_of(texts), model))
    letter_counts = dict.fromkeys(model.languages, 0)
    for span in predictions[1]["lang_spans"]:
        letter_counts[span["lang"]] += sum(
            map(str.isalpha, texts[1][span["start"] : span["end"]])
        )
    dominant_share = max(letter_counts.values()) / sum(letter_counts.values())
    assert predictions[0]["score"] < 0.01 and predictions[1]["score"] == pytest.approx(
        dominant_share, rel=0.01
    )


def test_edge_case_texts(docs_of, model):
    texts = [
        None,
        "",
        "12 + 3 ́",
        "ελληνικά",
        generate_prose(60_000, 1, "hard").upper(),
    ]
    docs_df = add_conflicting_columns(
        docs_of([*texts, (None, "lami"), (None, "lami")]), "score _fields lang"
    )
    actual = rows(
        identify_languages(docs_df, model).select(
            "doc_id", "lang_pred", "score", "_fields"
        )
    )
    assert [row[1] for row in actual] == [
        "soft",
        "soft",
        "und",
        "und",
        "und",
        "soft",
        "hard",
    ]
    assert [row[2] for row in actual[2:]] == [0, 0, 0, 0, 1]
    assert {row[3] for row in actual} == {"mine"}


@pytest.mark.parametrize("wanted", [20, 50])
def test_duplicates_do_not_reduce_training_sample_size(spark, wanted):
    unique_rows = [
        (generate_prose(30, seed, lang), lang)
        for lang in ("hard", "soft")
        for seed in range(40)
    ]
    duplicated_df = create_small_df(
        spark, unique_rows + unique_rows[-1:] * 5000, "text string, lang string"
    )
    baseline_model = fit_languages(duplicated_df.distinct(), texts_per_language=wanted)
    skewed_model = fit_languages(duplicated_df, texts_per_language=wanted)
    assert (baseline_model.languages, skewed_model.languages) == (
        ("hard", "soft"),
        ("soft", "hard"),
    )
    np.testing.assert_array_equal(
        skewed_model.gram_scores[::-1], baseline_model.gram_scores
    )


def reference_ngrams(word):
    padded = f" {word} "
    ngrams = (padded[i : i + size] for i in range(len(word)) for size in (2, 3, 4))
    return [*word, *(ngram for ngram, _ in groupby(ngrams))]


def test_labels_match_brute_force_naive_bayes(spark, docs_of):
    train_texts = {
        "hard": generate_prose(300, 0, "hard"),
        "soft": generate_prose(300, 0, "soft"),
    }
    ngram_counts = {
        lang: Counter(
            ngram for word in text.split() for ngram in reference_ngrams(word)
        )
        for lang, text in train_texts.items()
    }

    def score_word(word, lang):
        total = 0
        for ngram in reference_ngrams(word):
            freqs = {
                name: counts[ngram] / counts.total()
                for name, counts in ngram_counts.items()
            }
            lift = 2 * freqs[lang] / sum(freqs.values()) if any(freqs.values()) else 1
            total += math.log(0.99 * lift + 0.01) / 4
        return total

    rng = random.Random(0)
    texts = [
        " ".join(
            generate_prose(1, rng.random(), rng.choice(list(train_texts)))
            for _ in range(7)
        )
        for _ in range(30)
    ]
    fitted_model = fit_languages(
        create_small_df(spark, train_texts.items(), "lang string, text string")
    )
    predictions = collect_by_key(identify_languages(docs_of(texts), fitted_model))
    for doc_id, text in enumerate(texts):
        words = list(re.finditer("[a-z]+", text))
        scores = [
            {lang: score_word(word[0], lang) for lang in train_texts} for word in words
        ]
        path_scores = {
            path: sum(map(dict.get, scores, path))
            - 12 * sum(a != b for a, b in pairwise(path))
            for path in product(train_texts, repeat=len(words))
        }
        spans, letter_counts = predictions[doc_id]["lang_spans"], Counter(
            dict.fromkeys(train_texts, 0)
        )
        labels = [
            s["lang"]
            for w in words
            for s in spans
            if s["start"] <= w.start() < s["end"]
        ]
        assert path_scores[tuple(labels)] == pytest.approx(max(path_scores.values()))
        letter_counts.update(lang for word, lang in zip(words, labels) for _ in word[0])
        [(top_lang, top_count)] = letter_counts.most_common(1)
        assert predictions[doc_id]["lang_pred"] == top_lang
        assert predictions[doc_id]["score"] == pytest.approx(
            top_count / letter_counts.total(), rel=1e-3
        )


def test_model_with_300_languages_respects_size_limit(spark, docs_of):
    def generate_text(lang, seed):
        rng = random.Random(lang)
        vocabulary = [
            "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(10)
        ]
        return " ".join(random.Random(seed).choices(vocabulary, k=40))

    train_rows = [(generate_text(n, 0), f"l{n}") for n in range(300)]
    train_df = create_small_df(spark, train_rows, "text string, lang string")
    fitted_model = fit_languages(train_df, max_model_bytes=10**7)
    assert fitted_model.gram_scores.nbytes + fitted_model.gram_counts.nbytes <= 10**7
    result_df = identify_languages(
        docs_of([generate_text(n, 1) for n in range(300)]), fitted_model
    )
    assert rows(result_df.select("doc_id", "lang_pred")) == [
        (n, f"l{n}") for n in range(300)
    ]


def test_empty_training_or_prediction_input(spark, docs_of, model):
    empty_model = fit_languages(create_small_df(spark, [], "text string, lang string"))
    assert rows(identify_languages(docs_of(["words"]), empty_model)) == [
        (0, "words", "und", 0, [])
    ]
    assert rows(identify_languages(docs_of([]), model)) == []


def test_query_is_accurate_on_held_out_documents(spark, warehouse):
    predictions = collect_by_key(queries.language_id(spark, warehouse))
    docs = read_table_rows(warehouse, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert len(predictions) == len(docs)
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == {
        d["doc_id"] for d in held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        > 0.97
    )
