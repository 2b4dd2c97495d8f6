"""All credentials in this file are synthetic test data."""

import base64
import hashlib
import math
import random
import re
import string
import uuid

import numpy as np
import pytest

from linkloom.llm import queries
from linkloom.llm.automata import CHAR_CLASSES, infer_automaton
from linkloom.llm.secrets import (
    generate_example_credentials,
    find_secrets,
    fit_secrets,
    redact_secrets,
)
from linkloom.plans.rows import create_small_df
from tests.comparing import collect_by_id, rows
from tests.llm.samples import (
    generate_prose,
    collect_by_key,
    read_table_rows,
    add_conflicting_columns,
)

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_spans(text):
    text = text or ""
    matches = [
        ("assign", m)
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def generate_internal_key(seed):
    return "HK-" + "".join(
        random.Random(seed).choices(string.ascii_uppercase + "23456789", k=24)
    )


def collect_secret_spans(docs, model):
    spans_by_doc = collect_by_id(find_secrets(docs, model).select("doc_id", "secrets"))
    return [
        [(s["kind"], s["start"], s["end"]) for s in spans]
        for spans in spans_by_doc.values()
    ]


@pytest.fixture(scope="module")
def model(spark, warehouse):
    labelled = [("house", generate_internal_key(seed)) for seed in range(80)]
    labelled += [
        ("house", None),
        (None, generate_internal_key(0)),
        ("house", "not a credential at all"),
    ]
    credentials = create_small_df(spark, labelled, "kind string, value string")
    docs = queries.read_table(spark, warehouse, "documents")
    return fit_secrets(credentials.union(generate_example_credentials(spark)), docs)


def test_state_merging_preserves_prefix_and_generalizes_random_suffix():
    automaton = infer_automaton([generate_internal_key(seed) for seed in range(200)])

    def log_likelihood(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return automaton.log_likelihoods(data, np.array([0]), np.array([len(text)]))[0]

    unseen_key = generate_internal_key(999)
    assert len(automaton.scores) <= 6
    np.testing.assert_allclose(np.exp(automaton.scores).sum(axis=1), 1)
    assert log_likelihood(unseen_key) == pytest.approx(
        -24 * np.log(34) - np.log(25) - 1, abs=3
    )
    assert log_likelihood(f"XY{unseen_key[2:]}") < log_likelihood(unseen_key) - 10
    assert log_likelihood(unseen_key.lower()) == -np.inf
    assert log_likelihood(unseen_key[:-1]) == pytest.approx(
        log_likelihood(unseen_key) + np.log(34), abs=0.5
    )


def test_acyclic_format_scores_all_lengths_and_peaks_at_training_length():
    rng = random.Random(0)
    automaton = infer_automaton(
        ["".join(rng.choices(string.digits, k=16)) for _ in range(200)]
    )
    data = np.array(rng.choices(string.digits.encode(), k=200), np.uint8)
    starts = np.zeros(201, int)
    lengths = np.arange(201)
    batch_scores = automaton.log_likelihoods(data, starts, lengths)
    individual_scores = [
        automaton.log_likelihoods(data, starts[:1], lengths[[n]])[0] for n in lengths
    ]
    np.testing.assert_allclose(batch_scores, individual_scores)
    length_terms = batch_scores + lengths * np.log(10)
    assert length_terms.argmax() == 16 and length_terms.min() > -25


def test_fully_redacts_credentials_of_unseen_lengths(docs_of, model):
    rng = random.Random(0)

    def random_string(length, extra_chars=""):
        return "".join(
            rng.choices(string.ascii_letters + string.digits + extra_chars, k=length)
        )

    def generate_jwt(length):
        return f"eyJ{random_string(33, '_-')}.eyJ{random_string(length - 383, '_-')}.{random_string(342, '_-')}"

    credentials = [
        ("jwt", generate_jwt(length)) for length in (*range(600, 900), 100_000)
    ]
    credentials += [("stripe", f"sk_live_{random_string(99)}")]
    credentials += [
        ("house", generate_internal_key(500)[:-2]),
        ("house", generate_internal_key(500) + generate_internal_key(501)[3:]),
    ]
    docs = docs_of([f"Bearer {value} is mine" for _, value in credentials])
    assert collect_secret_spans(docs, model) == [
        [(f"like_{kind}", 7, 7 + len(v))] for kind, v in credentials
    ]
    assert {text for _, text in rows(redact_secrets(docs, model))} == {
        "Bearer [SECRET] is mine"
    }


def test_detects_held_out_credentials_without_keyword(spark, docs_of, model):
    held_out = set(rows(generate_example_credentials(spark, 180))) - set(
        rows(generate_example_credentials(spark))
    )
    held_out = [
        *held_out,
        *(("house", generate_internal_key(seed)) for seed in range(100, 130)),
    ]
    actual = collect_secret_spans(
        docs_of([f"é😀 use {value}. Thanks" for _, value in held_out]), model
    )
    hits = [
        (f"like_{kind}", 7, 7 + len(v)) in spans
        for (kind, v), spans in zip(held_out, actual)
    ]
    assert np.mean(hits) > 0.97


def test_ordinary_long_words_are_not_flagged(docs_of, model):
    words = "internationalization AbstractSingletonProxyFactoryBean HK-THEINTENTIONOFTHEORATION"
    texts = [
        words,
        "https://www.example.com/a/long/path_to-some.html",
        generate_prose(500).upper(),
    ]
    assert collect_secret_spans(docs_of(texts), model) == [[], [], []]


def generate_benign_identifiers(count):
    rng = random.Random(0)

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    url_safe = string.ascii_letters + string.digits + "_-"
    uppercase = string.ascii_uppercase
    factories = {
        "uuid": lambda: f"order {uuid.UUID(int=rng.getrandbits(128), version=4)} was sent",
        "image": lambda: f"data:image/png;base64,{base64.b64encode(rng.randbytes(600)).decode()}",
        "url": lambda: f"https://docs.example.com/document/d/{random_string(url_safe, 44)}/edit",
        "parcel": lambda: f"parcel 1Z{random_string(uppercase + string.digits, 16)} is on its way",
    }
    return {
        kind: [factory() for _ in range(count)] for kind, factory in factories.items()
    }


@pytest.mark.parametrize("kind", generate_benign_identifiers(0))
def test_benign_identifiers_have_low_false_positive_rate(docs_of, model, kind):
    assert (
        sum(
            map(
                bool,
                collect_secret_spans(
                    docs_of(generate_benign_identifiers(500)[kind]), model
                ),
            )
        )
        <= 5
    )


def test_learned_spans_match_reference_automaton_traversal(spark, docs_of, model):
    def predict_kind(value):
        baseline_log_prob = -math.log(
            sum(len(chars) for chars in CHAR_CLASSES if set(chars) & set(value))
        )
        scores_by_kind = {}
        for kind, automaton in model.formats.items():
            state = log_likelihood = max_log_ratio = 0
            for prefix_length, byte in enumerate(value.encode(), start=1):
                log_likelihood += automaton.scores[state, byte]
                state = automaton.successors[state, byte]
                max_log_ratio = max(
                    max_log_ratio, log_likelihood - prefix_length * baseline_log_prob
                )
            if max_log_ratio >= 8 and log_likelihood > -math.inf:
                scores_by_kind[f"like_{kind}"] = (
                    log_likelihood + automaton.scores[state, 0]
                )
        return max(scores_by_kind, key=scores_by_kind.get, default=None)

    tokens = [value for _, value in rows(generate_example_credentials(spark, 20))]
    values = [
        *tokens,
        *(token[::-1] for token in tokens),
        *(token[2:] for token in tokens),
    ]
    actual = collect_secret_spans(docs_of(values), model)
    full_match_kinds = [
        {kind for kind, *bounds in spans if bounds == [0, len(v)]}
        for v, spans in zip(values, actual)
    ]
    assert full_match_kinds == [{predict_kind(value)} - {None} for value in values]
    assert len(tokens) <= sum(map(bool, full_match_kinds)) < 2 * len(tokens)


def test_fit_handles_many_kinds_and_long_examples(spark, docs_of):
    def generate_long_key(seed):
        return "LONGKEY-" + "".join(
            random.Random(seed).choices(string.ascii_letters, k=2000)
        )

    labelled = [("long", generate_long_key(seed)) for seed in range(80)]
    labelled += [(f"kind {n}", str(n)) for n in range(300)]
    credentials = create_small_df(spark, labelled, "kind string, value string")
    fitted_model = fit_secrets(credentials, docs_of([generate_prose(500)]))
    assert len(fitted_model.formats) == 301
    assert collect_secret_spans(docs_of([generate_long_key(99)]), fitted_model) == [
        [("like_long", 0, 2008)]
    ]


def test_query_combines_learned_and_base_spans(spark, docs_of, tmp_path):
    token = "ghp_" + "".join(
        random.Random(7).choices(string.ascii_letters + string.digits, k=36)
    )
    docs_of([f"{token} {'0' * 16}", generate_prose(2000)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_by_key(queries.secret_spans(spark, str(tmp_path)))
    assert [actual[n]["spans"] for n in range(2)] == ["like_github:0:40,hex:41:57", ""]
    assert actual[0]["base_sha256"] == hashlib.sha256(b"hex:41:57").hexdigest()


def test_base_patterns_match_reference_regexes(spark, docs_of):
    rng = random.Random(0)
    fragments = [
        *"=: \"'é",
        "ToKen",
        "api_key",
        "toKen=",
        "secret=",
        "AKIA",
        "0123abcd",
        "XY456789",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [None, "", f"{generate_prose(100_000)} passwd: {'f' * 100_000}"]
    empty_model = fit_secrets(
        create_small_df(spark, [], "kind string, value string"), docs_of([])
    )
    assert collect_secret_spans(docs_of(texts), empty_model) == [
        reference_secret_spans(text) for text in texts
    ]


def test_redaction_merges_overlapping_spans(docs_of, model):
    text = f'é token = "{"ab12" * 5}XY" and {generate_internal_key(500)}, {"0" * 16}'
    docs = add_conflicting_columns(
        docs_of([(1, text), (1, text), (None, None), (2, "")]), "secrets found"
    )
    assert rows(find_secrets(docs, model).selectExpr("size(secrets)")) == [
        (0,),
        (0,),
        (4,),
        (4,),
    ]
    redacted_rows = rows(redact_secrets(docs, model).drop("found"))
    expected_text = 'é token = "[SECRET]" and [SECRET], [SECRET]'
    assert redacted_rows == [
        (None, None, "mine"),
        *[(1, expected_text, "mine")] * 2,
        (2, "", "mine"),
    ]


def test_empty_input(docs_of, model):
    assert rows(find_secrets(docs_of([]), model)) == []


def test_query_matches_reference_regexes(spark, warehouse):
    actual = collect_by_key(queries.secret_spans(spark, warehouse))
    for doc in read_table_rows(warehouse, "documents"):
        row, spans = actual.pop(doc["doc_id"]), reference_secret_spans(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["spans"] == serialized_spans
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == serialized_spans.count(kind)
    assert not actual
