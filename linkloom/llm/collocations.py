"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

Each text shard extracts the longest n-gram starting at each word, prefixed with a language symbol,
then sorts the n-grams and builds a count transducer. Every shorter n-gram is a prefix of these, so
its count is the total weight of the paths through its state (Berberich and Bedathur, 2013).

The transducers are range-partitioned by prefix, and a single shuffle merges each range's slices.
Range bounds are sampled and may fall inside any prefix, so a very frequent word or language is
spread over many ranges. The bounds affect only load balancing, never the counts.

Subphrase counts are looked up per range, by composing an acceptor of the requested subphrases with
the transducer of the frequent phrases.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    floor,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    rand,
    regexp_replace,
    row_number,
    sequence,
    struct,
    substring,
    unhex,
    xxhash64,
)

from linkloom.llm import arrays
from linkloom.llm.frames import materialize_and_free_shuffle
from linkloom.llm.transducers import (
    MAX_DEPTH,
    SLICE_COLUMNS,
    SPACE,
    Phrases,
    Transducer,
    encode_symbols,
)
from linkloom.plans.ordering import OrderedRows
from linkloom.plans.sizing import MAX_TASKS

MIN_COUNT = 100
MAX_WORDS = 5
ABSORB_PERCENT = 100
SCORE_SCALE = 1000
UNDETERMINED = "und"

# Phrases never span these characters.
PHRASE_BREAKS = ".,;:!?\n\v\f\r"

RANGE_BYTES = 3 * 1024**2
SHARD_WORDS = 600_000
LOOKUPS_PER_TASK = 200_000

# Cap the range bounds at 64 MB. Larger corpora get larger ranges rather than more of them.
_MAX_RANGES, _BOUND_BYTES = 2**20, 64
_SAMPLES_PER_RANGE = 64
_RANGES_PER_TASK = 4
_SHARD_BYTES = 3 * 1024**2
_UNION_BYTES = 16 * 1024**2
_PROBE_STRIDE = 64
_HEATS = 256

_SEPARATORS = f"{PHRASE_BREAKS}\t".encode()
_FOLDED = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()
_IS_BREAK = bytes(chr(code) in PHRASE_BREAKS for code in range(256))


def find_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    absorb_percent: int = ABSORB_PERCENT,
    text_col: str = "text",
    lang_col: str = "lang",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Find phrases of 2 to ``max_words`` words seen at least ``min_count`` times in a ``lang``.

    Text is tokenized on spaces, tabs and ``PHRASE_BREAKS``, with A-Z lowercased. Overlapping
    occurrences are counted. Each ``phrase`` is returned with its ``count`` and its language's
    ``total_words``. ``score`` is the minimum ``lift`` over all two-way splits, with ties broken by
    the earliest split; ``left_count`` and ``right_count`` are the counts of that split's parts. A
    phrase is dropped if a longer frequent phrase contains it and has at least ``absorb_percent``
    percent of its count.

    Texts are never truncated. Null text is treated as empty and a null language as ``und``. Rows
    are not deduplicated, other columns are ignored, and empty input produces an empty result.
    """
    if min_count < 1 or not 2 <= max_words < MAX_DEPTH:
        raise ValueError(
            f"min_count must be positive, and max_words from 2 to {MAX_DEPTH - 1}"
        )
    lang = coalesce(col(lang_col).cast("string"), lit(UNDETERMINED))
    texts = docs.select(concat(F.hex(lang), lit(" ")), col(text_col).cast("string"))
    texts = texts.toDF("lang", "text").where("text != ''")
    texts = texts.selectExpr(
        "binary(lang) AS lang", "binary(make_valid_utf8(text)) AS text"
    )
    bounds = docs.sparkSession.sparkContext.broadcast(
        _compute_range_bounds(texts, range_bytes)
    )
    frequent = _count_frequent_phrases(texts, bounds, min_count, max_words)
    tokenized = frequent.selectExpr(
        "count", "split(rtrim(string(key)), ' ') AS symbols"
    )
    candidates = tokenized.where("size(symbols) > 2").selectExpr(
        "symbols[0] AS lang", "slice(symbols, 2, size(symbols)) AS words", "count"
    )
    phrases = _drop_subsumed_phrases(candidates, absorb_percent)
    return _min_lift_splits(_with_part_counts(_parts(phrases), frequent, bounds))


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return each language's top ``limit`` rows by score, count and phrase, with 1-based ``rank``.

    A top-k per hash bucket selects candidates, which are then ranked across range partitions, so
    no single task processes a whole language.
    """
    order = [desc("score"), desc("count"), "phrase"]
    window = Window.partitionBy("lang", pmod(xxhash64("phrase"), lit(_HEATS))).orderBy(
        *order
    )
    in_top_k = col("rank") <= limit
    candidates = materialize_and_free_shuffle(
        collocations.withColumn("rank", row_number().over(window)).where(in_top_k)
    ).df
    ranked = (
        OrderedRows.of(candidates, ["lang"], order)
        .sum_before(rank=lit(1).cast("long"))
        .df
    )
    return ranked.withColumn("rank", col("rank") + 1).where(in_top_k)


def lift(count: str, total_words: str, left_count: str, right_count: str) -> Column:
    """Compute observed over expected co-occurrence in thousandths, using exact floor division."""
    observed = f"CAST({count} AS decimal(38)) * {total_words} * {SCORE_SCALE}"
    return expr(f"({observed}) DIV (CAST({left_count} AS decimal(38)) * {right_count})")


def _compute_range_bounds(texts: DataFrame, range_bytes: int) -> np.ndarray:
    """Sample sorted phrase prefixes as range bounds, with about ``range_bytes`` of text each."""
    stride = max(1, range_bytes // _SAMPLES_PER_RANGE)
    sampled_texts = texts.withColumn("first", floor(rand(0) * stride) + 1).where(
        "first <= length(text)"
    )
    excerpt = expr(
        f"make_valid_utf8(string(substring(text, int(at), {2 * _BOUND_BYTES})))"
    )
    words = regexp_replace(
        lower(excerpt), f"[ {re.escape(_SEPARATORS.decode())}]+", " "
    )
    key = concat("lang", regexp_replace(words, "^[^ ]* ", "").cast("binary"))
    positions = sampled_texts.withColumn(
        "at", explode(sequence("first", length("text"), lit(stride)))
    )
    sample = materialize_and_free_shuffle(
        positions.select(substring(key, 1, _BOUND_BYTES).alias("key"))
    )
    bound_stride = max(_SAMPLES_PER_RANGE, math.ceil(sample.rows / _MAX_RANGES))
    bound_keys = sample.df.orderBy("key").where(
        monotonically_increasing_id() % bound_stride == 0
    )
    bounds = np.unique(_truncate_keys(bound_keys.toArrow()["key"]))
    sample.discard()
    return bounds


def _truncate_keys(keys: pa.Array) -> np.ndarray:
    return np.array(keys.to_pylist(), f"S{_BOUND_BYTES}")


def _assign_ranges(keys: pa.Array, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, _truncate_keys(keys), "right").astype(np.int32)


def _count_frequent_phrases(
    texts: DataFrame, bounds: Broadcast, min_count: int, max_words: int
) -> DataFrame:
    """Return ``key`` and ``count`` per frequent phrase. Language-only keys hold word totals."""
    num_ranges = len(bounds.value) + 1
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        max(math.ceil(num_ranges / _RANGES_PER_TASK), min(num_ranges, num_cores)),
        MAX_TASKS,
    )
    build_slices = partial(
        _shard_slices, bounds=bounds, max_words=max_words, shard_words=SHARD_WORDS
    )
    merge_slices = partial(_merge_ranges, min_count=min_count, union_bytes=_UNION_BYTES)
    phrase_counts = (
        texts.mapInArrow(build_slices, f"{SLICE_COLUMNS}, range int")
        .repartitionById(num_tasks, col("range") % num_tasks)
        .sortWithinPartitions("range")
        .mapInArrow(merge_slices, "key binary, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    return materialize_and_free_shuffle(
        phrase_counts.where(col("count") >= min_count)
    ).df


def _shard_slices(
    batches: Iterable[pa.RecordBatch],
    bounds: Broadcast,
    max_words: int,
    shard_words: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in arrays.blocks(arrays.byte_lengths(batch["text"]), _SHARD_BYTES):
            for shard in _longest_ngrams(batch[block], max_words, shard_words):
                ngrams = shard.sorted()
                ranges = _assign_sorted_ranges(ngrams, bounds.value)
                range_starts = np.flatnonzero(arrays.run_start_mask(ranges))
                slices = Transducer.build(ngrams, range_starts).slices(range_starts)
                yield slices.append_column("range", pa.array(ranges[range_starts]))


def _longest_ngrams(
    block: pa.RecordBatch, max_words: int, shard_words: int
) -> Iterator[Phrases]:
    """Yield shards holding the longest n-gram starting at each word, prefixed with its language."""
    # Append the languages to the texts so both are encoded with the same symbol table.
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(block["text"], b"", b"\n")
    )
    raw = data.tobytes()
    normalized = np.frombuffer(raw.translate(_FOLDED), np.uint8)
    in_word = normalized != SPACE
    after_word = np.roll(in_word, 1)
    word_ends = np.flatnonzero(after_word & ~in_word)
    text = np.concatenate(
        (normalized[in_word | after_word], arrays.flatten_bytes(block["lang"])[0])
    )
    symbols, labels = encode_symbols(text)
    languages = np.repeat(
        labels[len(word_ends) :], np.diff(np.searchsorted(word_ends, offsets))
    )
    continuations = np.append(labels[: len(word_ends)], np.zeros(max_words, np.int32))
    breaks = np.flatnonzero(np.frombuffer(raw.translate(_IS_BREAK), bool))
    continuations[np.searchsorted(word_ends, breaks, "right")] = 0
    for start, end in pairwise(
        [*range(0, len(word_ends), shard_words), len(word_ends)]
    ):
        rows = [languages[start:end], labels[start:end]]
        for shift in range(1, max_words):
            rows.append(continuations[start + shift : end + shift] * (rows[-1] > 0))
        yield Phrases(symbols, np.array(rows), np.ones(end - start, np.int64))


def _assign_sorted_ranges(ngrams: Phrases, bounds: np.ndarray) -> np.ndarray:
    """Assign sorted n-grams to ranges, decoding only sparse probes and n-grams near a bound."""
    count = len(ngrams.weights)
    probes = np.append(np.arange(0, count, _PROBE_STRIDE), count - 1)
    probe_ranges = _assign_ranges(ngrams.spelled(probes), bounds)
    ranges = np.repeat(probe_ranges[:-1], _PROBE_STRIDE)[:count]
    near_bound = np.flatnonzero(
        np.repeat(probe_ranges[:-1] != probe_ranges[1:], _PROBE_STRIDE)[:count]
    )
    ranges[near_bound] = _assign_ranges(ngrams.spelled(near_bound), bounds)
    return ranges


def _merge_ranges(
    batches: Iterable[pa.RecordBatch], min_count: int, union_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge each range's slices and yield the counts of its frequent and boundary prefixes.

    Boundary prefixes are always emitted because other ranges may add to their counts.
    """

    def split_by_range() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            ranges = batch["range"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(arrays.run_start_mask(ranges)), len(batch)]
            ):
                yield ranges[start], batch[start:end].drop_columns("range")

    for _, range_batches in groupby(split_by_range(), lambda run: run[0]):
        buffer, max_buffer_bytes = [], union_bytes
        for _, slices in range_batches:
            if sum(part.nbytes for part in buffer) > max_buffer_bytes:
                buffer = [
                    Transducer.union(pa.Table.from_batches(buffer)).slices(
                        np.array([0])
                    )
                ]
                max_buffer_bytes = max(max_buffer_bytes, 2 * buffer[0].nbytes)
            buffer.append(slices)
        merged = Transducer.union(pa.Table.from_batches(buffer))
        counts, on_boundary = merged.prefix_weights()
        states = np.flatnonzero(on_boundary | (counts >= min_count))
        yield _phrases_to_batch(merged.phrases(states, counts[states]))


def _phrases_to_batch(phrases: Phrases) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": phrases.spelled().cast(pa.binary()), "count": phrases.weights}
    )


def _drop_subsumed_phrases(candidates: DataFrame, absorb_percent: int) -> DataFrame:
    """Drop phrases contained in a longer one with at least ``absorb_percent`` of their count.

    Counts never increase as a phrase grows, so only one-word extensions need to be checked.
    """
    subphrases_sql = (
        "array(slice(words, 1, size(words) - 1), slice(words, 2, size(words)))"
    )
    extension_counts = (
        candidates.where("size(words) > 2")
        .selectExpr("lang", f"explode({subphrases_sql}) AS words", "count")
        .groupBy("lang", "words")
        .agg(F.max("count").alias("longer"))
    )
    not_subsumed = expr(
        f"longer IS NULL OR 100BD * longer < {absorb_percent}BD * count"
    )
    return (
        candidates.join(extension_counts, ["lang", "words"], "left")
        .where(not_subsumed)
        .drop("longer")
    )


def _parts(candidates: DataFrame) -> DataFrame:
    """Emit a lookup ``key`` for each ``side`` of each split (``cut``) and the language total."""
    sides_sql = """stack(3, 'left_count', slice(words, 1, cut),
                        'right_count', slice(words, cut + 1, size(words)),
                        'total_words', slice(words, 1, 0)) AS (side, part)"""
    return (
        candidates.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
        .selectExpr(
            "lang", "array_join(words, ' ') AS phrase", "count", "cut", sides_sql
        )
        .withColumn("key", expr("binary(concat_ws(' ', lang, part, ''))"))
        .drop("part")
    )


def _with_part_counts(
    parts: DataFrame, frequent: DataFrame, bounds: Broadcast
) -> DataFrame:
    """Replace each key with its ``part_count``. Hot ranges are salted to mitigate skew."""

    @arrow_udf("int")
    def get_range_ids(keys: pa.Array) -> pa.Array:
        return pa.array(_assign_ranges(keys, bounds.value))

    range_id = get_range_ids.asNondeterministic()("key")
    lookups = materialize_and_free_shuffle(parts.withColumn("range", range_id))
    num_partitions = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lookups_per_salt = min(LOOKUPS_PER_TASK, lookups.rows // num_partitions + 1)

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        num_salts = ceil(F.count("*") / lookups_per_salt).alias("lanes")
        salts_per_range = broadcast(lookups.df.groupBy("range").agg(num_salts))
        return (
            df.join(salts_per_range, "range")
            .withColumn("lane", expr(salt_sql))
            .drop("lanes")
        )

    salted_lookups = add_salt(lookups.df, "pmod(xxhash64(phrase, cut), lanes)")
    replicated_counts = add_salt(
        frequent.withColumn("range", range_id), "explode(sequence(0L, lanes - 1))"
    )
    schema = (
        "lang string, phrase string, count long, cut int, side string, part_count long"
    )
    cogrouped = salted_lookups.groupBy("range", "lane").cogroup(
        replicated_counts.groupBy("range", "lane")
    )
    return cogrouped.applyInArrow(_lookup_part_counts, schema)


def _lookup_part_counts(wanted: pa.Table, known: pa.Table) -> pa.Table:
    lookups = wanted.select(["lang", "phrase", "count", "cut", "side"])
    # A range's counts are replicated to every salt bucket, including those with no lookups.
    if not len(wanted):
        return lookups.append_column("part_count", pa.array([], pa.int64()))
    keys = wanted["key"].unique()
    acceptor = Phrases.parse(keys, np.ones(len(keys), np.int64))
    counts = Phrases.parse(known["key"].combine_chunks(), known["count"].to_numpy())
    matches = _phrases_to_batch(
        Transducer.build(acceptor.sorted()).compose(Transducer.build(counts.sorted()))
    )
    part_counts = matches["count"].take(pc.index_in(wanted["key"], matches["key"]))
    return lookups.append_column("part_count", part_counts)


def _min_lift_splits(part_counts: DataFrame) -> DataFrame:
    sides = ("left_count", "right_count", "total_words")
    pivot_exprs = (
        expr(f"max(if(side = '{side}', part_count, NULL)) AS {side}") for side in sides
    )
    return (
        part_counts.repartition("lang", "phrase")
        .groupBy("lang", "phrase", "count", "cut")
        .agg(*pivot_exprs)
        .withColumn("score", lift("count", "total_words", "left_count", "right_count"))
        .groupBy("lang", "phrase", "count")
        .agg(F.min(struct("score", "cut", *sides)).alias("weakest"))
        .select(
            unhex("lang").cast("string").alias("lang"),
            *("phrase", "count"),
            *(f"weakest.{name}" for name in (*sides, "score")),
        )
    )
