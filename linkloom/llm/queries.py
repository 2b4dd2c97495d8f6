"""Corpus queries that run each operator with its production settings on the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from linkloom.llm import (
    collocations,
    language,
    lines,
    main_text,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    secrets,
    simhash,
)
from linkloom.llm.frames import materialize_and_free_shuffle

FOLDS, HELD_OUT_FOLD = 4, 2
SOURCE_EXPONENT = 0.5
TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_STRIDE, NEIGHBOURS = 20, 20
PHRASES_PER_LANGUAGE = 2_000
PASSAGE_WORDS = 51

QUALITY_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, first FROM split, unnest(range(1, len(words) - 6)) AS starts(first)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[first:first + 7]) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM windows, unnest(range(first, first + 8)) AS places(word) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

COMMON_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT doc_id, position, lines[position] AS line,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM split, unnest(range(1, len(lines) + 1)) AS places(position)
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                       FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""

TOP_PHRASES_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS split(piece)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS (
    SELECT lang, words[first:first + size - 1] AS gram, count(*) AS f
    FROM pieces, range(1, 6) AS sizes(size),
         unnest(range(1, len(words) - size + 2)) AS starts(first)
    GROUP BY ALL HAVING count(*) >= 100
), candidates AS (
    SELECT *, array_to_string(gram, ' ') AS phrase FROM frequent WHERE len(gram) > 1
), cuts AS (
    SELECT *, unnest(range(1, len(gram))) AS k FROM candidates c WHERE NOT EXISTS (
        SELECT 1 FROM candidates longer
        WHERE longer.lang = c.lang AND len(longer.gram) > len(c.gram) AND longer.f >= c.f
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
), scored AS (
    SELECT c.lang, phrase, c.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * c.f * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.gram = c.gram[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.gram = c.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path to ``TOKENIZER_FILE`` under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def build_secret_model(docs: DataFrame) -> secrets.SecretModel:
    """Fit a model on high-confidence secrets in the corpus and examples of published formats."""
    examples = secrets.generate_example_credentials(docs.sparkSession)
    return secrets.fit_secrets(secrets.extract_credentials(docs).union(examples), docs)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` fold."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    docs = read_table(spark, folder, "documents")
    docs = docs.withColumn("held_out", fold.eqNullSafe(HELD_OUT_FOLD))
    labelled = language.identify_languages(
        docs, language.fit_languages(docs.where("NOT held_out"))
    )
    n_spans = size("lang_spans").cast("long").alias("n_spans")
    return labelled.select("doc_id", "held_out", "lang_pred", "score", n_spans)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repeated-passage counts, remaining text and digest of the kept bytes.

    A character split by a removed span appears as U+FFFD in the remaining ``text``.
    ``n_repeated_words`` counts words in repeated ``PASSAGE_WORDS``-word windows of any byte length.
    """

    def total_length_sql(spans_col: str) -> str:
        return f"aggregate({spans_col}, 0L, (sum, span) -> sum + span.end - span.start)"

    docs = read_table(spark, folder, "documents")
    return repeats.remove_repeats(docs, window_words=PASSAGE_WORDS).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        f"{total_length_sql('removed_spans')} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        f"{total_length_sql('repeated_words')} AS n_repeated_words",
        "make_valid_utf8(string(kept_bytes)) AS text",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-document measurements and failure bits needed to evaluate any policy."""
    ledger = quality.build_ledger(read_table(spark, folder, "documents"))
    return ledger.select("doc_id", *quality.MEASUREMENTS, "failure_bits")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main measurements and its base and standard policy results."""
    return quality.apply_policy(
        materialize_and_free_shuffle(quality_ledger(spark, folder)).df
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality.BASE_POLICY.failures() != 0).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def quality_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """For each policy rule, count the documents that fail it and those that fail only that rule."""
    return quality.compute_ablations(
        materialize_and_free_shuffle(quality_ledger(spark, folder)).df
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with a model trained on common layouts and crawled articles."""
    pages = read_table(spark, folder, "pages")
    labelled = main_text.generate_layout_pages(spark).union(
        main_text.self_labelled_pages(pages)
    )
    extracted = main_text.extract_main_text(pages, main_text.fit_extractor(labelled))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(SOURCE_EXPONENT))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    docs = read_table(spark, folder, "documents")
    return secrets.find_secrets(docs, build_secret_model(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.BASE_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secrets.BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    pieces = packing.pack_documents(
        read_table(spark, folder, "documents"), default_tokenizer_path()
    )
    with_checksum = pieces.withColumn("token_ids", crc32("token_ids"))
    return with_checksum.withColumnRenamed("token_ids", "ids_crc32")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find nearest neighbours among all embeddings for each id divisible by ``QUERY_STRIDE``."""
    vectors = read_table(spark, folder, "embeddings")
    query_vectors = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(neighbours.build_index(vectors), query_vectors, NEIGHBOURS)


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-scoring collocations for each language.

    ``a`` is the phrase count and ``n`` the total word count. ``l`` and ``r`` are the counts of the
    left and right parts of the phrase's lowest-scoring split.
    """
    phrases = collocations.find_collocations(read_table(spark, folder, "documents"))
    return collocations.top_collocations(phrases, PHRASES_PER_LANGUAGE).selectExpr(
        *("lang", "rank", "phrase"),
        *(
            "count AS a",
            "left_count AS l",
            "right_count AS r",
            "total_words AS n",
            "score",
        ),
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a digest of the kept text."""
    cleaned = lines.drop_common_lines(read_table(spark, folder, "documents"))
    digest = "sha2(coalesce(text, ''), 256) AS kept_sha256"
    return cleaned.selectExpr("doc_id", "n_lines", "n_dropped", digest)
