"""Rule-based quality filtering, backed by a ledger of measurements and failure bits.

Texts are read once to build the ledger, which stores each document's measurements and a bitmask of
the rules it fails. A policy is a versioned mask over those bits, so evaluating another policy or
the impact of a single rule only scans one long-typed column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from linkloom.llm import arrays
from linkloom.llm.frames import map_texts, with_struct_fields

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

# Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored.
MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of SYMBOLS",
    "n_dup_lines": "lines that equal an earlier line",
    "n_repeat_words": "words in windows of REPEAT_WINDOW_WORDS that occur twice or more",
    "n_lines": "lines",
    "dup_line_chars": "code points in lines that equal an earlier line",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words with capitals and no small letter",
    "top_word_count": "occurrences of the most frequent word",
    "n_doubled_words": "words that equal the word before them",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_sentence_lines": "lines that end like a sentence",
}

_BLOCK_BYTES = 256 * 1024


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the measurements. Ledgers are persisted, so never reassign a bit."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[Rule, ...]

    def failures(self) -> Column:
        """Return the ledger's ``failure_bits`` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(sum({rule.mask for rule in self.rules}))


RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "10 * n_symbols > n_words"),
    Rule(
        3,
        "repeated_lines",
        "10 * n_dup_lines > 3 * n_lines AND 5 * dup_line_chars > word_chars",
    ),
    Rule(4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"),
    Rule(5, "few_letter_words", "10 * n_letter_words < 7 * n_words"),
    Rule(6, "shouting", "2 * n_capital_words > n_words"),
    Rule(7, "one_word_dominates", "10 * top_word_count > 3 * n_words"),
    Rule(8, "bullet_list", "10 * n_bullet_lines > 9 * n_lines"),
    Rule(
        9,
        "teaser_lines",
        "10 * n_ellipsis_lines > 3 * n_lines AND n_ellipsis_lines > 1",
    ),
    Rule(10, "stuttering", "10 * n_doubled_words > 3 * n_words"),
    Rule(11, "few_sentences", "2 * n_sentence_lines < n_lines"),
    Rule(12, "short", "n_words < 50"),
)
BASE_POLICY = Policy(1, RULES[:2])
STANDARD_POLICY = Policy(2, RULES[:11])
STRICT_POLICY = Policy(3, RULES[:13])
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def build_ledger(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add the ``MEASUREMENTS`` of each full text and the ``failure_bits`` for all ``rules``.

    Null text is treated as empty: all its measurements are 0 and it fails only the length rules.
    Rows are evaluated independently on ``text_col`` alone, and none are added or dropped.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    measured_df = with_struct_fields(
        docs, map_texts(_compute_measurements, text_col, schema, _BLOCK_BYTES)
    )
    failure_masks = (
        when(expr(rule.fails_if), rule.mask).otherwise(0) for rule in rules
    )
    return measured_df.withColumn(
        "failure_bits",
        reduce(
            lambda acc, mask: acc.bitwiseOR(mask), failure_masks, lit(0).cast("long")
        ),
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``policy_version`` and a ``kept`` flag that is true if the document passes the policy."""
    return ledger.withColumns(
        {"policy_version": lit(policy.version), "kept": policy.failures() == 0}
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule in each policy, in one pass over ``failure_bits``.

    Each row counts all ``documents``, those ``kept`` by the policy, those ``failing`` the rule, and
    those that would be ``kept_without`` it. ``implied_bits`` marks the rules failed by every
    document that fails this one, and is null if none fails it. An empty ledger gives zero counts.
    """

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def build_rule_stats(policy: Policy, rule: Rule) -> Column:
        fails_rule = policy.failures().bitwiseAND(rule.mask) != 0
        return struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            count_where(lit(True)).alias("documents"),
            count_where(policy.failures() == 0).alias("kept"),
            count_where(fails_rule).alias("failing"),
            count_where(policy.failures().bitwiseAND(~rule.mask) == 0).alias(
                "kept_without"
            ),
            bit_and(when(fails_rule, policy.failures())).alias("implied_bits"),
        )

    rule_stats = array(
        *(
            build_rule_stats(policy, rule)
            for policy in policies
            for rule in policy.rules
        )
    )
    bitmask_counts = ledger.groupBy("failure_bits").count()
    return bitmask_counts.agg(rule_stats.alias("lines")).select(inline("lines"))


class _TextParts:
    """The words or lines of a batch of texts. Properties are computed once per distinct value."""

    def __init__(self, split_texts: pa.ListArray) -> None:
        parts = split_texts.flatten()
        is_non_blank = pc.and_not(pc.not_equal(parts, ""), pc.ascii_is_space(parts))
        encoded = parts.filter(is_non_blank).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.text = split_texts.value_parent_indices().filter(is_non_blank).to_numpy()
        self.ids = _pair_ids(self.text, self.codes)
        self._bounds = np.searchsorted(self.text, np.arange(len(split_texts) + 1))

    def each(self, values_by_code: pa.Array) -> np.ndarray:
        return values_by_code.to_numpy(zero_copy_only=False)[self.codes]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(arrays.lengths_to_offsets(values)[self._bounds])

    def count(self, pattern: str | None = None) -> np.ndarray:
        if pattern is None:
            return np.diff(self._bounds)
        return self.per_text(
            self.each(pc.match_substring_regex(self.distinct, pattern))
        )


def _compute_measurements(texts: pa.Array) -> pa.Array:
    words = _TextParts(pc.ascii_split_whitespace(texts))
    lines = _TextParts(pc.split_pattern(texts, "\n"))
    data, offsets = arrays.flatten_bytes(texts)
    symbol_positions = np.flatnonzero(
        reduce(np.logical_or, (data == symbol for symbol in SYMBOLS))
    )
    is_duplicate_line = ~arrays.run_start_mask(np.maximum.accumulate(lines.ids))
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, words.text, np.bincount(words.ids)[words.ids])
    return arrays.make_struct_array(
        n_words=words.count(),
        word_chars=words.per_text(words.each(pc.utf8_length(words.distinct))),
        n_symbols=np.diff(np.searchsorted(symbol_positions, offsets)),
        n_dup_lines=lines.per_text(is_duplicate_line),
        n_repeat_words=words.per_text(_repeated_window_mask(words)),
        n_lines=lines.count(),
        dup_line_chars=lines.per_text(
            is_duplicate_line * lines.each(pc.utf8_length(lines.distinct))
        ),
        n_letter_words=words.count(r"\pL"),
        n_capital_words=words.per_text(words.each(pc.utf8_is_upper(words.distinct))),
        top_word_count=top_word_count,
        n_doubled_words=words.per_text(~arrays.run_start_mask(words.ids)),
        n_bullet_lines=lines.count(r"^\s*[-*•‣◦▪]\s"),
        n_ellipsis_lines=lines.count(r"(\.\.\.|…)\s*$"),
        n_sentence_lines=lines.count(r"""[.!?。！？]["'”’»)]*\s*$"""),
    )


def _pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based id, in order of first appearance."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _repeated_window_mask(words: _TextParts) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram of ``REPEAT_WINDOW_WORDS`` words.

    Prefix doubling gives each n-gram a collision-free id from two shorter ones that cover it.
    """
    ngram_ids, width = words.ids, 1
    while width < REPEAT_WINDOW_WORDS:
        step = min(width, REPEAT_WINDOW_WORDS - width)
        ngram_ids = _pair_ids(ngram_ids[:-step], ngram_ids[step:])
        width += step
    # Texts never share word ids, so an n-gram that spans two texts cannot repeat.
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[repeat_starts + offset] = True
    return is_covered
