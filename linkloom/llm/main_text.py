"""Main text extraction from web pages, using a conditional random field over their text blocks."""

from __future__ import annotations

from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    make_valid_utf8,
    xxhash64,
)

from linkloom.functions.hashing import uniform_hash
from linkloom.llm import dom
from linkloom.llm.block_features import (
    NUM_RELATIONS,
    extract_block_features,
    compute_regions,
)
from linkloom.llm.crf import Chains, Crf, fit_crf
from linkloom.llm.frames import map_texts, materialize_and_free_shuffle
from linkloom.llm.layouts import labelled_page

TRAINING_PAGES = 2_000
LAYOUT_PAGES = 1_600
SELF_LABELLED_PAGES = 200

_BLOCK_BYTES = 512 * 1024
_EXAMPLE_SCHEMA = "features array<string>, relations array<long>, labels array<boolean>"


def generate_layout_pages(
    spark: SparkSession, num_pages: int = LAYOUT_PAGES
) -> DataFrame:
    """Generate synthetic pages in common layouts, with ``html`` and main ``text`` columns."""

    @arrow_udf("html string, text string")
    def generate_pages(seeds: pa.Array) -> pa.Array:
        struct_type = pa.struct({"html": pa.string(), "text": pa.string()})
        return pa.array(map(labelled_page, seeds.to_pylist()), struct_type)

    return (
        spark.range(num_pages)
        .select(generate_pages("id").alias("page"))
        .select("page.*")
    )


def self_labelled_pages(
    pages: DataFrame, sample_size: int = SELF_LABELLED_PAGES, html_col: str = "html"
) -> DataFrame:
    """Sample about ``sample_size`` pages; return ``html`` and ``text`` for those with article markup."""
    sample_df = _sample_pages(pages.select(col(html_col).alias("html")), sample_size)
    return sample_df.withColumn(
        "text", map_texts(_extract_marked_texts, "html", "string")
    ).where("text != ''")


def fit_extractor(labelled_df: DataFrame, training_pages: int = TRAINING_PAGES) -> Crf:
    """Fit a CRF on ``html`` and main ``text``, labelling blocks that match a line of text as main.

    Pages are deduplicated and sampled by hash to at most about ``training_pages``. They are parsed
    on the executors, and only their features are collected to the driver. Pages are never
    truncated, and rows with a null are skipped. Empty input gives a model that keeps no blocks.
    """
    snapshot = materialize_and_free_shuffle(labelled_df.select("html", "text").dropna())

    @arrow_udf(_EXAMPLE_SCHEMA)
    def build_examples(sources: pa.Array, texts: pa.Array) -> pa.Array:
        item_types = {
            "features": pa.string(),
            "relations": pa.int64(),
            "labels": pa.bool_(),
        }
        struct_type = pa.struct(
            {name: pa.list_(item_type) for name, item_type in item_types.items()}
        )
        return pa.array(
            map(_build_training_example, sources.to_pylist(), texts.to_pylist()),
            struct_type,
        )

    example_expr = build_examples.asNondeterministic()(
        make_valid_utf8("html"), make_valid_utf8("text")
    )
    examples = (
        _sample_pages(snapshot.df, training_pages)
        .select(xxhash64("html", "text").alias("key"), example_expr.alias("page"))
        .select("key", "page.*")
        .toArrow()
        .sort_by("key")
    )
    snapshot.discard()
    features, relations, labels = (
        column.combine_chunks() for column in examples.columns[1:]
    )
    chains = Chains(
        labels.value_lengths().to_numpy(),
        [
            block_features.split("\n")
            for block_features in features.flatten().to_pylist()
        ],
        relations.flatten().to_numpy(),
    )
    return fit_crf(
        chains, labels.flatten().to_numpy(zero_copy_only=False), NUM_RELATIONS
    )


def extract_main_text(
    pages: DataFrame, model: Crf, html_col: str = "html"
) -> DataFrame:
    """Add each page's main ``text``: the blocks that the model keeps, one per line, in page order.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    ``<br>`` ends a block. Scripts, styles, controls and hidden elements are always excluded. The
    text is empty if the HTML is null or empty, or if no block is kept. Each page is parsed in full
    and independently, however long or malformed, so no rows are added or dropped. If two labellings
    tie, the last block on which they differ is excluded.
    """
    extract_fn = partial(_extract_main_texts, model=model)
    return pages.withColumn(
        "text", map_texts(extract_fn, html_col, "string", _BLOCK_BYTES)
    )


def _sample_pages(pages: DataFrame, sample_size: int) -> DataFrame:
    [(distinct_count,)] = pages.select(count_distinct(xxhash64("html"))).collect()
    return pages.where(
        uniform_hash(sample_size, "html") * distinct_count < sample_size
    ).distinct()


def _build_training_example(
    source: str, text: str
) -> tuple[list[str], list[int], list[bool]]:
    page = dom.parse(source)
    features, relations = extract_block_features(page)
    main_lines = {" ".join(line.split()) for line in text.split("\n")}
    return (
        list(map("\n".join, features)),
        relations,
        [b.text in main_lines for b in page.blocks],
    )


def _extract_marked_texts(sources: pa.Array) -> pa.Array:
    def extract_article_text(page: dom.Page) -> str:
        regions = compute_regions(page)
        text_regions = ((block.text, regions[block.element]) for block in page.blocks)
        return "\n".join(
            text for text, region in text_regions if region.in_article and region.clean
        )

    return pa.array(
        [extract_article_text(dom.parse(source)) for source in sources.to_pylist()],
        pa.string(),
    )


def _extract_main_texts(sources: pa.Array, model: Crf) -> pa.Array:
    block_texts, features, relations = [], [], []
    for page in map(dom.parse, sources.to_pylist()):
        page_features = extract_block_features(page)
        block_texts.append([block.text for block in page.blocks])
        features += page_features[0]
        relations += page_features[1]
    block_counts = np.array([len(blocks) for blocks in block_texts])
    keep_flags = iter(
        model.decode(
            Chains(block_counts, features, np.array(relations, np.intp))
        ).tolist()
    )
    main_texts = [
        "\n".join(compress(blocks, islice(keep_flags, len(blocks))))
        for blocks in block_texts
    ]
    return pa.array(main_texts, pa.string())
