"""Language identification that labels the spans of mixed-language text.

A word is a run of letters in a single script. The script determines the candidate languages, which
are scored with naive Bayes over the word's character n-grams. The Viterbi algorithm then finds the
best language for every word, with a fixed penalty for each language switch.

This only ranks the languages seen in training. To detect out-of-distribution text, a Markov chain
over the same n-grams must also predict the text better than a baseline of random letters does.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    make_valid_utf8,
    xxhash64,
)

from linkloom.functions.hashing import uniform_hash
from linkloom.llm import arrays
from linkloom.llm.frames import map_texts, with_struct_fields
from linkloom.plans.rows import create_small_df

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
TEXTS_PER_LANGUAGE = 5_000
MAX_MODEL_BYTES = 64 * 1024**2
MIN_SCRIPT_SHARE = 0.02

# Unicode blocks of the major scripts. All other letters are treated as one additional script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_MAX_NGRAM_LENGTH = 4
_FEWEST_BUCKETS, _MOST_BUCKETS = 2**6, 2**17
_BYTES_PER_BUCKET = 8
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SHARED_WEIGHT = 0.01
_BACKOFF_COUNT = 5
# Names, identifiers and quotations occur in any text, so cap the evidence per word in both directions.
_FOREIGN_WORD_SHARE = 0.05
_RARE_LETTER_SHARE = 1e-4
# Prior log-odds that a text is in a known language, so that a few unusual words do not reject it.
_KNOWN_LOG_ODDS = 12.0
_NGRAM_BLOCK_BYTES = 256 * 1024
_LATTICE_BYTES = 12 * 1024**2
_SEGMENT_CHARS = 128 * 1024
# ASCII spaces, digits and punctuation, and the full stops and commas of scripts without spaces.
_WORD_SEPARATOR_PATTERN = re.compile("[\0-@、。，။។།]")


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model parameters. Each array has one row per language, most frequent language first.

    A symbol is a letter or the end of a word. Bucket 0 of ``gram_counts`` counts word ends.
    """

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    uses_script: np.ndarray
    gram_counts: np.ndarray
    symbol_totals: np.ndarray
    alphabet_sizes: np.ndarray


def fit_languages(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Fit a language identification model on the rows with a non-null text and language.

    Texts are deduplicated, and each language is downsampled by hash to about ``texts_per_language``
    texts if it has more. N-grams are counted on the executors, so only the model is collected to
    the driver. Empty input gives a model with no languages.

    The model is copied to every task, so its size is capped at ``max_model_bytes`` by reducing the
    number of hash buckets per language. Raises ``ValueError`` if there are too many labels to fit
    even with the minimum number of buckets.
    """
    spark = labelled_df.sparkSession
    bucket_budget = max_model_bytes // _BYTES_PER_BUCKET
    training_df = labelled_df.select(text_col, lang_col).toDF("text", "lang").dropna()
    text_counts = (
        training_df.groupBy("lang")
        .agg(
            F.count("*").alias("rows"), count_distinct(xxhash64("text")).alias("texts")
        )
        .orderBy(desc("rows"), "lang")
        .select("lang", "texts")
        .take(bucket_budget // _FEWEST_BUCKETS + 1)
    )
    if len(text_counts) * _FEWEST_BUCKETS > bucket_budget:
        raise ValueError(
            f"a model of all labels in {lang_col} needs more than max_model_bytes"
        )
    buckets = min(
        1 << (bucket_budget // max(len(text_counts), 1)).bit_length() - 1, _MOST_BUCKETS
    )
    sample_rates = [
        (lang, lang_idx, texts_per_language / n)
        for lang_idx, (lang, n) in enumerate(text_counts)
    ]
    rates_df = create_small_df(spark, sample_rates, "lang string, no int, rate double")
    sample_df = (
        training_df.join(broadcast(rates_df), "lang")
        .where(uniform_hash(0, "text") < col("rate"))
        .select("no", make_valid_utf8("text").alias("text"))
        .distinct()
        .repartition(spark.sparkContext.defaultParallelism)
    )
    count_fn = partial(_count_features, alphabet=_build_alphabet(), buckets=buckets)
    partial_counts_df = sample_df.mapInArrow(count_fn, "no long, slot long, n long")
    totals = (
        partial_counts_df.groupBy("no", "slot").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(text_counts), 2 * buckets + _NUM_SCRIPTS), np.float32)
    counts[totals["no"].to_numpy(), totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return _estimate_model(tuple(lang for lang, _ in text_counts), counts, buckets)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to each row, based only on its full text.

    Each span has a ``lang`` and extends from its first word to its last, as code point offsets with
    an exclusive end. ``lang_pred`` is the language with the most letters; ties go to the language
    more frequent in training. ``score`` is its share of the letters multiplied by two probabilities
    computed over its spans: one against the other languages, and one against random letters. The
    second is near 0 for gibberish and unknown languages, unless the text has only a few words or
    resembles a known language.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the
    model has no languages. Letters in a script that no language uses count towards no language, so
    a text with only such letters gets the most frequent language with score 0. No rows are added or
    dropped.
    """
    if not 0 <= switch_penalty < math.inf:
        raise ValueError("switch_penalty must be finite and not negative")
    predict_fn = partial(
        _predict_languages,
        model=model,
        alphabet=_build_alphabet(),
        penalty=switch_penalty,
    )
    spans_type = "array<struct<start: long, end: long, lang: string>>"
    result_schema = f"lang_pred string, score double, lang_spans {spans_type}"
    block_bytes = _LATTICE_BYTES // max(4, len(model.languages))
    return with_struct_fields(
        docs, map_texts(predict_fn, text_col, result_schema, block_bytes)
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi label of each column of ``scores``, split into sequences by ``lengths``."""

    def forward_step(prev_scores: np.ndarray, word_scores: np.ndarray) -> np.ndarray:
        return word_scores + np.maximum(prev_scores - prev_scores.max(axis=0), -penalty)

    def backtrack_step(next_labels: np.ndarray, backpointers: np.ndarray) -> np.ndarray:
        return backpointers[next_labels, np.arange(next_labels.shape[1])]

    lattice = arrays.scan(
        forward_step, np.zeros(len(scores), scores.dtype), scores, lengths
    )
    labels = np.arange(len(scores), dtype=np.min_scalar_type(len(scores) - 1))
    keep_label = lattice >= lattice.max(axis=0) - penalty
    keep_label[:, np.cumsum(lengths) - 1] = False
    # For each label of the next word, store the best label of the current word.
    backpointers = np.where(keep_label, labels[:, None], labels[lattice.argmax(axis=0)])
    return arrays.scan(
        backtrack_step, labels[:1], backpointers[:, ::-1].copy(), lengths[::-1]
    )[0, ::-1]


@dataclass(frozen=True)
class _Alphabet:
    """Lookup tables by code point: a letter flag and a script id (0 for non-word characters)."""

    is_letter: np.ndarray
    script: np.ndarray


@cache
def _build_alphabet() -> _Alphabet:
    is_letter = np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )
    script = is_letter.astype(np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
        codes = (code for first, last in ranges for code in range(first, last + 1))
        script[
            [code for code in codes if unicodedata.category(chr(code))[0] in "LM"]
        ] = script_id
    return _Alphabet(is_letter, script)


class _Words:
    """The words in a batch of text segments, in order, with their hashed n-grams.

    ``owners`` holds the index of each segment's source text, and ``offsets`` its start in that text.
    """

    def __init__(
        self,
        segments: pa.Array,
        owners: np.ndarray,
        offsets: np.ndarray,
        alphabet: _Alphabet,
    ) -> None:
        # Unlike str.lower, Arrow maps each code point to exactly one, which keeps offsets valid.
        joined = " ".join(
            ["", *pc.utf8_lower(segments).to_pylist(), " " * _MAX_NGRAM_LENGTH]
        )
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        scripts = alphabet.script[codes]
        self._runs = np.flatnonzero(arrays.run_start_mask(scripts))
        self._codes = np.where(scripts > 0, codes, np.uint32(ord(" ")))
        letter_counts = np.add.reduceat(
            alphabet.is_letter[codes], self._runs, dtype=np.int32
        )
        self._words = np.flatnonzero(letter_counts)

        starts = self._runs[self._words]
        ends = self._runs[self._words + 1]
        segment_starts = (
            arrays.lengths_to_offsets(pc.utf8_length(segments).to_numpy() + 1) + 1
        )
        words_per_segment = np.diff(np.searchsorted(starts, segment_starts))
        shifts = np.repeat(offsets - segment_starts[:-1], words_per_segment)
        self.owners = np.repeat(owners, words_per_segment)
        self.bounds = np.stack((starts + shifts, ends + shifts)).astype(np.int32)
        self.scripts, self.letters = scripts[starts], letter_counts[self._words]
        self._after_digit = (codes[starts - 1] >= ord("0")) & (
            codes[starts - 1] <= ord("9")
        )

    def grams(self, buckets: int) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash bucket at every position (0 if there is no n-gram).

        A unigram is a single letter. Longer n-grams start one position before a letter, so they may
        include the word's leading or trailing space, but never extend into the next word.
        """
        codes = self._codes
        in_word = self._codes != ord(" ")
        shift = np.uint32(33 - buckets.bit_length())
        yield ((codes * _NGRAM_HASH_MULTIPLIER >> shift) * in_word).astype(np.intp)
        hashes = np.roll(codes, 1) * _NGRAM_HASH_MULTIPLIER
        is_valid = in_word
        for offset in range(_MAX_NGRAM_LENGTH - 1):
            hashes = (
                hashes ^ (hashes >> shift) ^ np.roll(codes, -offset)
            ) * _NGRAM_HASH_MULTIPLIER
            yield ((hashes >> shift) * is_valid).astype(np.intp)
            is_valid = is_valid & np.roll(in_word, -offset)

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Return the log-likelihood of each word, with one row per language."""
        ngrams = list(self.grams(model.gram_scores.shape[1]))
        is_known_script = model.uses_script.any(axis=0)[self.scripts]
        scores = np.tile(
            np.where(is_known_script, -np.inf, 0).astype(np.float32),
            (len(model.languages), 1),
        )
        for row, ngram_scores, uses_script in zip(
            scores, model.gram_scores, model.uses_script
        ):
            is_candidate = uses_script[self.scripts]
            if is_candidate.any():
                run_scores = np.add.reduceat(
                    sum(ngram_scores.take(ngram) for ngram in ngrams), self._runs
                )
                np.copyto(row, run_scores[self._words], where=is_candidate)
        return scores

    def fits(self, model: LanguageModel) -> np.ndarray:
        """Return each word's log-odds against two random baselines, with one row per language.

        The first axis selects the baseline: symbols drawn from the language's unigram frequencies,
        or uniformly from its alphabet. Words in a script that the language does not use score 0. So
        do words directly after a digit, so that an alphanumeric id does not count as many words.
        """
        ngrams = list(self.grams(model.gram_scores.shape[1]))
        # For each length above 1, mark the positions where an n-gram ends.
        end_masks = [
            np.roll(ngram > 0, offset) for offset, ngram in enumerate(ngrams[1:])
        ]
        is_symbol = end_masks[0] | end_masks[1]
        starts = self._runs[self._words]
        native_share = 1 - _FOREIGN_WORD_SHARE
        foreign_share = _FOREIGN_WORD_SHARE
        log_odds = np.zeros((2, len(model.languages), len(self._words)), np.float32)
        for lang_idx, is_candidate in enumerate(
            model.uses_script[:, self.scripts] & ~self._after_digit
        ):
            if not is_candidate.any():
                continue
            counts = [model.gram_counts[lang_idx].take(ngram) for ngram in ngrams]
            prob = (counts[0] + 1) / (model.symbol_totals[lang_idx] + 1)
            baselines = (prob, 1 / model.alphabet_sizes[lang_idx])
            prefix_count = np.roll(counts[0], 1)
            for offset, (count, end_mask) in enumerate(zip(counts[1:], end_masks)):
                context_count = np.roll(prefix_count, offset) * end_mask
                transition_count = np.minimum(np.roll(count, offset), context_count)
                # The square root approximates the total discount: one per distinct next symbol.
                backoff = _BACKOFF_COUNT + np.sqrt(context_count)
                prob = (transition_count + backoff * prob) / (
                    context_count + _BACKOFF_COUNT
                )
                prefix_count = count
            for row, baseline in zip(log_odds[:, lang_idx], baselines):
                log_ratios = np.add.reduceat(
                    np.log(prob / baseline) * is_symbol, starts
                )
                odds = np.exp(np.minimum(log_ratios, 50))
                row[:] = (
                    np.log(
                        (native_share * odds + foreign_share)
                        / (foreign_share * odds + native_share)
                    )
                    * is_candidate
                )
        return log_odds


def _iter_word_blocks(texts: pa.Array, alphabet: _Alphabet) -> Iterator[_Words]:
    """Yield the words of one or more texts in blocks, splitting between words to bound memory."""
    split_texts = arrays.split_into_segments(
        texts, _WORD_SEPARATOR_PATTERN, _SEGMENT_CHARS
    )
    segments = split_texts.flatten()
    text_indices = split_texts.value_parent_indices().to_numpy().astype(np.int32)
    starts = arrays.lengths_to_offsets(pc.utf8_length(segments).to_numpy())
    offsets = starts[:-1] - starts[split_texts.offsets.to_numpy()[text_indices]]
    for block in arrays.blocks(arrays.byte_lengths(segments), _NGRAM_BLOCK_BYTES):
        yield _Words(segments[block], text_indices[block], offsets[block], alphabet)


def _count_features(
    batches: Iterable[pa.RecordBatch], alphabet: _Alphabet, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count the n-gram buckets, symbols and scripts of each language within one partition."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for lang_idx in batch["no"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["no"], lang_idx))
            slots = counts.setdefault(
                lang_idx, np.zeros(2 * buckets + _NUM_SCRIPTS, np.int64)
            )
            ngram_counts, symbol_counts, script_counts = np.split(
                slots, [buckets, 2 * buckets]
            )
            for words in _iter_word_blocks(texts, alphabet):
                np.add.at(script_counts, words.scripts, words.letters.astype(np.int64))
                counts_by_length = [
                    np.bincount(ngram, None, buckets)[1:]
                    for ngram in words.grams(buckets)
                ]
                ngram_counts[1:] += sum(counts_by_length)
                symbol_counts += np.append(len(words.letters), counts_by_length[0])
    for lang_idx, slots in counts.items():
        nonzero = np.flatnonzero(slots)
        yield pa.record_batch(
            {
                "no": np.full(len(nonzero), lang_idx),
                "slot": nonzero,
                "n": slots[nonzero],
            }
        )


def _estimate_model(
    languages: tuple[str, ...], counts: np.ndarray, buckets: int
) -> LanguageModel:
    """Build the model, smoothing towards the cross-language mean so unseen n-grams are neutral."""
    ngram_counts, symbol_counts, script_counts = np.split(
        counts, [buckets, 2 * buckets], axis=1
    )
    freqs = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    mean_freqs = freqs.sum(axis=0) / max(len(languages), 1)
    lift = np.divide(freqs, mean_freqs, out=np.ones_like(freqs), where=mean_freqs > 0)
    # N-grams of different lengths cover the same letters, so average them to avoid overcounting.
    scores = np.log((1 - _SHARED_WEIGHT) * lift + _SHARED_WEIGHT) / _MAX_NGRAM_LENGTH
    uses_script = script_counts > MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    # Discount each count by one (leave-one-out), or gibberish in the training sample would score well.
    discounted_counts = np.maximum(
        np.column_stack((symbol_counts[:, 0], ngram_counts[:, 1:])) - 1, 0
    )
    symbol_totals = symbol_counts.sum(axis=1)
    is_common = symbol_counts > _RARE_LETTER_SHARE * symbol_totals[:, None]
    alphabet_sizes = np.maximum(is_common.sum(axis=1, dtype=np.float32), 1)
    return LanguageModel(
        languages,
        scores.astype(np.float32),
        uses_script,
        discounted_counts,
        symbol_totals,
        alphabet_sizes,
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, alphabet: _Alphabet, penalty: float
) -> pa.Array:
    lang_names = pa.array([*model.languages, UNDETERMINED], pa.string())
    input_texts = texts if model.languages else pa.repeat("", len(texts))
    block_results = (
        (w.scores(model), w.fits(model), w.owners, w.bounds, w.scripts, w.letters)
        for w in _iter_word_blocks(input_texts, alphabet)
    )
    concatenated = (np.concatenate(chunks, -1) for chunks in zip(*block_results))
    scores, word_log_odds, word_text_idx, bounds, scripts, letter_counts = concatenated
    word_counts = np.bincount(word_text_idx, minlength=len(texts))
    path = (
        viterbi_decode(scores, word_counts, penalty)
        if scores.size
        else np.zeros(0, np.int64)
    )

    first_word = np.flatnonzero(
        arrays.run_start_mask(word_text_idx) | arrays.run_start_mask(path)
    )
    last_word = np.append(first_word, len(path))[1:] - 1
    span_text_idx = word_text_idx[first_word]
    span_lang = path[first_word]
    start = bounds[0, first_word].astype(np.int64)
    end = bounds[1, last_word].astype(np.int64)

    letters_by_lang = np.zeros((len(texts), len(lang_names)))
    span_letters = np.add.reduceat(
        letter_counts * model.uses_script[path, scripts], first_word
    )
    np.add.at(letters_by_lang, (span_text_idx, span_lang), span_letters)
    predicted_lang = np.where(
        word_counts > 0, letters_by_lang.argmax(axis=1), len(lang_names) - 1
    )
    letter_share = letters_by_lang.max(axis=1) / np.maximum(
        np.bincount(word_text_idx, letter_counts, len(texts)), 1
    )

    log_likelihoods = np.zeros((len(texts), len(model.languages)))
    is_predicted = span_lang == predicted_lang[span_text_idx]
    np.add.at(
        log_likelihoods,
        span_text_idx[is_predicted],
        np.add.reduceat(scores, first_word, axis=1).T[is_predicted],
    )
    odds = np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True, initial=-np.inf)
    )
    span_log_odds = np.add.reduceat(
        word_log_odds[:, path, np.arange(len(path))], first_word, axis=1
    )
    text_log_odds = np.minimum(
        *(
            np.bincount(span_text_idx[is_predicted], row[is_predicted], len(texts))
            for row in span_log_odds
        )
    )
    known_lang_prob = np.exp(-np.logaddexp(0, -_KNOWN_LOG_ODDS - text_log_odds))
    spans = arrays.make_struct_array(
        start=start, end=end, lang=lang_names.take(span_lang)
    )
    return arrays.make_struct_array(
        lang_pred=lang_names.take(predicted_lang),
        score=letter_share * known_lang_prob / np.maximum(odds.sum(axis=1), 1),
        lang_spans=arrays.group_into_lists(span_text_idx, len(texts), spans),
    )
