"""Secret detection and redaction using regex patterns and formats learned from examples.

The regex patterns find high-confidence matches. Labelled credentials, such as those matches, are
used to train one automaton per kind. Each run of credential characters is scored by every automaton
and flagged only if a format outscores two baselines: ordinary corpus text, and random characters
from the run's own alphabet. The random baseline prevents false positives on UUIDs, base64 data and
other harmless identifiers.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, octet_length

from linkloom.functions.aggregates import max_or_zero
from linkloom.functions.hashing import uniform_hash
from linkloom.llm import arrays
from linkloom.llm.automata import CHAR_CLASSES, Automaton, infer_automaton
from linkloom.llm.frames import (
    TEXT_BLOCK_BYTES,
    map_texts,
    materialize_and_free_shuffle,
)
from linkloom.plans.joins import lookup_join
from linkloom.plans.rows import create_small_df

EXAMPLES_PER_KIND = 300
MIN_SECRET_LENGTH = 12
MIN_LOG_ODDS = 12.0
# At most one random string in 3,000 reaches this threshold for a given format.
MIN_LOG_ODDS_VS_RANDOM = 8.0
PLACEHOLDER = "[SECRET]"

# Maps kind to (regex, minimum secret length). The last capture group, if any, is the secret value.
BASE_PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
}

_ALNUM = string.ascii_letters + string.digits
_URL_SAFE = _ALNUM + "_-"

# Publicly documented token formats. Each part is a literal or (alphabet, min length, max length).
PUBLISHED_FORMATS = {
    "github": ["gh", ("pousr", 1, 1), "_", (_ALNUM, 36, 36)],
    "gitlab": ["glpat-", (_URL_SAFE, 20, 20)],
    "google": ["AIza", (_URL_SAFE, 35, 35)],
    "jwt": [
        "eyJ",
        (_URL_SAFE, 17, 50),
        ".eyJ",
        (_URL_SAFE, 10, 150),
        ".",
        (_URL_SAFE, 43, 86),
    ],
    "slack": [
        "xox",
        ("bp", 1, 1),
        *["-", (string.digits, 10, 13)] * 2,
        "-",
        (_ALNUM, 24, 32),
    ],
    "stripe": [("sr", 1, 1), "k_live_", (_ALNUM, 24, 48)],
}

_CANDIDATE_ALPHABETS = (_ALNUM, _URL_SAFE, _URL_SAFE + ".", _ALNUM + "+/=")
_PROSE_SYMBOLS = (
    *(c + c.upper() for c in string.ascii_lowercase),
    string.digits,
    *"+/_.=-",
)
_NUM_SYMBOLS = len(_PROSE_SYMBOLS) + 1
_UNSEEN_SHARE = 0.05
_CASE_SWITCH_SCORE = -2.0
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, value_start: long, log_odds: double>>"


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    log_odds: float | None = None


@dataclass(frozen=True)
class SecretModel:
    """One automaton per secret kind, plus the bigram log-probabilities of ordinary text."""

    formats: Mapping[str, Automaton]
    prose_scores: np.ndarray


def generate_example_credentials(spark: SparkSession, per_kind: int = 150) -> DataFrame:
    """Generate synthetic ``kind`` and ``value`` rows for each of the ``PUBLISHED_FORMATS``."""
    rng = random.Random(0)

    def generate_part(part: str | tuple[str, int, int]) -> str:
        if isinstance(part, str):
            return part
        return "".join(rng.choices(part[0], k=rng.randint(*part[1:])))

    formats = list(PUBLISHED_FORMATS.items()) * per_kind
    rows = [(kind, "".join(map(generate_part, parts))) for kind, parts in formats]
    return create_small_df(spark, rows, "kind string, value string")


def extract_credentials(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the ``kind`` and ``value`` of every secret matched by ``BASE_PATTERNS``."""

    def extract_values(texts: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        for row, text, spans in _find_pattern_spans(texts):
            matches[row] = [
                (span.kind, text[span.value_start : span.end]) for span in spans
            ]
        return pa.array(
            matches, pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
        )

    credentials = map_texts(
        extract_values, text_col, "array<struct<kind: string, value: string>>"
    )
    return docs.select(credentials.alias("found")).select(inline("found"))


def fit_secrets(
    credentials: DataFrame,
    docs: DataFrame,
    text_col: str = "text",
    examples_per_kind: int = EXAMPLES_PER_KIND,
) -> SecretModel:
    """Fit secret formats on ``kind`` and ``value`` rows, and a prose model on all of ``docs``.

    Kinds with more than ``examples_per_kind`` distinct values are downsampled by hash to about that
    many, and each kind's automaton is inferred in a single task. There is no limit on the number of
    kinds or on value length. Rows with nulls, empty values or non-credential characters are ignored.
    """
    is_valid = col("value").rlike(r"\A[A-Za-z0-9+/_.=-]++\z")
    labelled = materialize_and_free_shuffle(
        credentials.select("kind", "value").dropna().where(is_valid).distinct()
    )
    kind_counts = materialize_and_free_shuffle(
        labelled.df.groupBy("kind").count(), widest=max_or_zero(octet_length("kind"))
    )
    with_counts = lookup_join(
        labelled.df,
        kind_counts.df,
        "kind",
        kind_counts.rows,
        widest_value=kind_counts.metrics["widest"],
    )
    sample = with_counts.where(
        uniform_hash(0, "value") * col("count") < examples_per_kind
    )
    schema = "kind string, scores array<array<double>>, successors array<array<long>>"
    automaton_rows = sorted(
        sample.groupBy("kind").applyInArrow(_infer_secret_format, schema).collect()
    )
    labelled.discard()
    formats = {
        kind: Automaton(*map(np.array, tables)) for kind, *tables in automaton_rows
    }
    return SecretModel(
        formats, _fit_prose(docs.select(col(text_col).alias("text")).dropna())
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_col: str = "text",
    min_log_odds: float = MIN_LOG_ODDS,
) -> DataFrame:
    """Add a ``secrets`` column of spans, sorted by ``start`` and then by ``BASE_PATTERNS`` order.

    Offsets are in code points, with exclusive ends. The secret value begins at ``value_start``,
    which is greater than ``start`` only for assignments. Spans of different base kinds may overlap.
    A learned span has the kind ``like_<kind>`` and its ``log_odds`` against ordinary text, and is
    omitted if another span already covers it.

    Null and empty texts have no secrets. Each text is scanned independently and in full; no rows
    are added or dropped.
    """
    scan = partial(_scan, model=model, min_log_odds=min_log_odds)
    return docs.withColumn("secrets", map_texts(scan, text_col, _SPANS_TYPE))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_col: str = "text",
    min_log_odds: float = MIN_LOG_ODDS,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects with ``placeholder``, merging overlaps.

    Assignments keep their key name. Null texts, texts without secrets and all other columns are
    unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, _find_spans_per_text(texts, model, min_log_odds))
        redacted = [
            _redact_text(text.as_py(), s, placeholder) if s else None
            for text, s in text_spans
        ]
        return pa.array(redacted, pa.string())

    redacted = map_texts(redact_batch, text_col, "string")
    return docs.withColumn(text_col, coalesce(redacted, text_col))


def _infer_secret_format(examples: pa.Table) -> pa.Table:
    automaton = infer_automaton(sorted(examples["value"].to_pylist()))
    tables = {name: [table.tolist()] for name, table in vars(automaton).items()}
    return pa.table({"kind": examples["kind"][:1], **tables})


def _redact_text(text: str, spans: list[_Span], placeholder: str) -> str:
    parts, max_end = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= max_end:
            parts += [text[max_end:start], placeholder]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])


def _scan(texts: pa.Array, model: SecretModel, min_log_odds: float) -> pa.Array:
    field_types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
    arrow_type = pa.list_(pa.struct(zip(_Span._fields, field_types)))
    return pa.array(_find_spans_per_text(texts, model, min_log_odds), arrow_type)


def _find_spans_per_text(
    texts: pa.Array, model: SecretModel, min_log_odds: float
) -> list[list[_Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for row, _, spans in _find_pattern_spans(texts):
        spans_by_row[row] = spans
    for row, span in _find_learned_spans(texts, model, min_log_odds):
        spans_by_row[row].append(span)
    return [_sort_and_deduplicate_spans(spans) for spans in spans_by_row]


def _sort_and_deduplicate_spans(spans: list[_Span]) -> list[_Span]:
    """Sort spans by start offset and drop learned spans covered by an earlier span."""
    deduplicated, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.log_odds is None or span.end > max_end:
            deduplicated.append(span)
            max_end = max(max_end, span.end)
    return deduplicated


def _find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, str, list[_Span]]]:
    combined_pattern = "|".join(f"({pattern})" for pattern, _ in BASE_PATTERNS.values())
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).to_pylist():
        text = texts[row].as_py()
        spans = [
            _Span(kind, *match.span(), match.start(match.lastindex or 0))
            for kind, (pattern, min_length) in BASE_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[match.lastindex or 0]) >= min_length
        ]
        yield row, text, spans


def _find_learned_spans(
    texts: pa.Array, model: SecretModel, min_log_odds: float
) -> Iterator[tuple[int, _Span]]:
    if not model.formats:
        return
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    starts, lengths = _find_candidates(data)
    random_log_probs = -np.log(_alphabet_sizes(data, starts, lengths))
    format_scores = [
        automaton.read(data, starts, lengths, random_log_probs)
        for automaton in model.formats.values()
    ]
    log_likelihoods, log_odds_vs_random = np.stack(format_scores, axis=1)
    log_likelihoods[log_odds_vs_random < MIN_LOG_ODDS_VS_RANDOM] = -np.inf
    has_match = np.isfinite(log_likelihoods).any(axis=0)
    starts, lengths, log_likelihoods = (
        starts[has_match],
        lengths[has_match],
        log_likelihoods[:, has_match],
    )
    log_odds = log_likelihoods.max(axis=0) - _prose_log_likelihoods(
        data, starts, lengths, model.prose_scores
    )
    accepted = np.flatnonzero(log_odds >= min_log_odds)
    if not len(accepted):
        return
    kinds = [f"like_{kind}" for kind in model.formats]
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    rows = np.searchsorted(offsets, starts, "right") - 1
    char_starts, row_char_starts = (
        pos - np.searchsorted(continuation_offsets, pos)
        for pos in (starts, offsets[rows])
    )
    for i in accepted:
        start = char_starts[i] - row_char_starts[i]
        kind = kinds[log_likelihoods[:, i].argmax()]
        yield rows[i], _Span(kind, start, start + lengths[i], start, log_odds[i])


def _find_candidates(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of each alphabet's maximal runs that meet the minimum length.

    Results are sorted by start offset, then by descending length.
    """
    candidates = []
    for alphabet in _CANDIDATE_ALPHABETS:
        in_alphabet = np.concatenate(
            ([False], _encode_char_groups([alphabet], data).view(bool), [False])
        )
        starts, ends = (
            np.flatnonzero(in_alphabet[1:] != in_alphabet[:-1]).reshape(-1, 2).T
        )
        meets_min_length = ends - starts >= MIN_SECRET_LENGTH
        starts = starts[meets_min_length]
        ends = ends[meets_min_length]
        has_trailing_dot = data[ends - 1] == ord(".")
        candidates.append((starts, ends - has_trailing_dot - starts))
    starts, lengths = np.concatenate(candidates, axis=1)
    order = np.lexsort((-lengths, starts))
    order = order[
        arrays.run_start_mask(starts[order]) | arrays.run_start_mask(lengths[order])
    ]
    return starts[order], lengths[order]


def _alphabet_sizes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the combined size of the ``CHAR_CLASSES`` that occur in each range."""
    class_bits = np.uint16(1) << _encode_char_groups(
        CHAR_CLASSES, data[arrays.concat_ranges(starts, lengths)]
    )
    class_masks = np.bitwise_or.reduceat(
        class_bits, arrays.lengths_to_offsets(lengths)[:-1]
    )
    return sum(
        len(chars) * (class_masks >> i & 1).astype(float)
        for i, chars in enumerate(CHAR_CLASSES, 1)
    )


def _encode_char_groups(groups: Iterable[str], data: np.ndarray) -> np.ndarray:
    """Map each byte to the 1-based index of its character group, or 0 if it is in none."""
    group_ids = {
        ord(char): group_id
        for group_id, chars in enumerate(groups, 1)
        for char in chars
    }
    table = bytes(group_ids.get(code, 0) for code in range(256))
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def _fit_prose(texts: DataFrame) -> np.ndarray:
    def count_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_SYMBOLS**2, np.int64)
        for batch in batches:
            for block in arrays.blocks(
                arrays.byte_lengths(batch["text"]), TEXT_BLOCK_BYTES
            ):
                symbols = _encode_char_groups(
                    _PROSE_SYMBOLS, arrays.flatten_bytes(batch["text"][block])[0]
                )
                bigrams = symbols[:-1] * np.uint16(_NUM_SYMBOLS) + symbols[1:]
                counts += np.bincount(bigrams, minlength=len(counts))
        yield pa.record_batch({"pair": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        texts.mapInArrow(count_bigrams, "pair long, n long")
        .groupBy("pair")
        .sum("n")
        .toArrow()
    )
    counts = np.ones((_NUM_SYMBOLS, _NUM_SYMBOLS))
    counts.flat[totals[0].to_numpy()] += totals[1].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True)
    scores = np.log((1 - _UNSEEN_SHARE) * probs + _UNSEEN_SHARE / _NUM_SYMBOLS)
    scores[:, 1 + _PROSE_SYMBOLS.index(string.digits)] -= np.log(len(string.digits))
    return scores


def _prose_log_likelihoods(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return each range's log-likelihood as an ordinary word, with a penalty per case switch."""
    chars = data[arrays.concat_ranges(starts, lengths)]
    range_starts = arrays.lengths_to_offsets(lengths)[:-1]
    symbols = _encode_char_groups(_PROSE_SYMBOLS, chars)
    prev_symbols = np.roll(symbols, 1)
    case_switches = arrays.run_start_mask(
        _encode_char_groups([string.ascii_uppercase], chars)
    )
    prev_symbols[range_starts], case_switches[range_starts] = 0, False
    return np.add.reduceat(
        scores[prev_symbols, symbols] + _CASE_SWITCH_SCORE * case_switches, range_starts
    )
