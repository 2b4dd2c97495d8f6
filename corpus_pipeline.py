"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the source table directory. Its
result is materialized as Parquet, so losing an executor recomputes at most the current stage.

Every stage processes texts of any length without truncation, and returns empty output for empty
input. All but the last preserve the input columns, including extra columns with arbitrary names.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from linkloom.llm import language, mixing, packing, queries, secrets, simhash
from linkloom.llm.frames import materialize_and_free_shuffle
from linkloom.session import build_session

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.LanguageModel | None = None,
) -> DataFrame:
    """Set ``lang`` to the predicted language and filter out texts in unrecognized languages.

    If no ``model`` is given, one is trained on the labelled documents. If there are none, the stage
    logs a warning and keeps the texts as ``und``. Texts that are null, empty or contain no letters
    are always dropped. Duplicate rows are either all kept or all dropped.
    """
    model = model or language.fit_languages(docs)
    predictions = language.identify_languages(_wrap_input_rows(docs), model)
    if model.languages:
        filtered = predictions.where(col("score") >= MIN_LANGUAGE_SCORE)
    else:
        logging.getLogger(__name__).warning("no document has a language to learn from")
        filtered = predictions.where(col("text").rlike(r"\p{L}"))
    return _restore_input_columns(
        filtered.withColumn("row", col("row").withField("lang", filtered.lang_pred)),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Identical rows are kept at most once, null ids sort last, and texts without words form one group.
    """
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and gets a null ``n_chars``.
    """
    redacted = secrets.redact_secrets(docs, queries.build_secret_model(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones and shuffle. Copies keep the original id.

    Null is treated as a separate source, an empty text counts as one character, and duplicate rows
    are sampled identically.
    """
    weights = mixing.tempered_weights(queries.SOURCE_EXPONENT)
    return _restore_input_columns(
        mixing.mix_sources(_wrap_input_rows(docs), weights), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the segments of the packed sequences.

    A null or empty text yields only the end token. ``ids_crc32`` is a checksum for each segment.
    """
    segments = packing.pack_documents(docs, queries.default_tokenizer_path())
    return segments.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = materialized.df, materialized
    return docs


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting all but ``text`` in ``row`` to avoid name collisions."""
    return docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("row")
    )


def _restore_input_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    return result.select(*(column.alias(name) for name, column in columns.items()))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the padded sequences, as Parquet"
    )
    arguments = parser.parse_args()
    pieces = run(build_session("corpus pipeline"), arguments.tables)
    packing.build_padded_sequences(pieces).write.parquet(arguments.output)
