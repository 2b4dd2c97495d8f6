import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from linkloom.functions.hashing import uniform_hash
from linkloom.llm import queries
from linkloom.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_table,
    tempered_weights,
)
from tests.comparing import collect_by_id, rows
from tests.llm.samples import read_table_rows, add_conflicting_columns


def chance(count, mean):
    return math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))


def poisson_inverse_cdf(mean, probability):
    count = 0
    while (probability := probability - chance(count, mean)) >= 0:
        count += 1
    return count


@pytest.fixture
def corpus(spark):
    source_expr = (
        "if(id < 9000, 'web', if(id < 9900, 'books', if(id > 9900, 'unwanted', NULL)))"
    )
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "'same' AS text", f"{source_expr} AS source"
    )


@pytest.mark.parametrize("mean", [0.001, 1, 7.5, 5000])
def test_poisson_table_matches_exact_cdf(mean):
    table = poisson_table(mean)
    exact_cdf = np.cumsum(
        [chance(n, mean) for n in range(table["least"] + len(table["cdf"]))]
    )
    np.testing.assert_allclose(table["cdf"], exact_cdf[table["least"] :], atol=1e-9)
    assert exact_cdf[-1] > 1 - 1e-9


def test_output_matches_target_proportions_and_is_shuffled(corpus, as_if_large):
    weights = fixed_weights({"web": 2, "books": 5, None: 3})
    mixed = mix_sources(corpus, weights, epochs=2).toArrow().to_pydict()
    expected = {"web": 4000, "books": 10_000, None: 6000}
    assert Counter(mixed["source"]) == pytest.approx(expected, rel=0.05)
    assert Counter(mixed["source"][:2000] * 10) == pytest.approx(expected, rel=0.15)
    assert mixed["shuffle_key"] == sorted(mixed["shuffle_key"])
    copy_numbers = sorted(
        n for n, source in zip(mixed["copy_no"], mixed["source"]) if source is None
    )
    assert copy_numbers == list(range(len(copy_numbers)))


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    def sample_doc_ids(docs, seed):
        return (
            mix_sources(docs, tempered_weights(0.5), seed=seed)
            .toArrow()["doc_id"]
            .to_pylist()
        )

    assert (
        sample_doc_ids(corpus, 1)
        == sample_doc_ids(corpus.repartition(3), 1)
        != sample_doc_ids(corpus, 2)
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(docs_of):
    column_names = "source size weight _poisson _copies _run"
    docs = add_conflicting_columns(
        docs_of([(None, None), (1, ""), (2, "a"), (2, "a")]), f"{column_names} copy_no"
    )
    mixed_df = mix_sources(docs, tempered_weights(0), epochs=50)
    copy_counts = collect_by_id(mixed_df.groupBy("doc_id").count())
    assert (
        copy_counts == pytest.approx({None: 50, 1: 50, 2: 100}, rel=0.4)
        and copy_counts[2] % 2 == 0
    )
    assert rows(mixed_df.select(column_names.split()).distinct()) == [("mine",) * 6]


def test_long_text_is_weighted_and_copied_without_truncation(docs_of):
    docs = docs_of(["x" * 999_000, "y" * 1000]).withColumn(
        "source", col("doc_id").cast("string")
    )
    mixed_df = mix_sources(docs, tempered_weights(0), epochs=20)
    actual = collect_by_id(
        mixed_df.select(length("text"), "repetition_rate").distinct()
    )
    assert actual == pytest.approx({1000: 10_000, 999_000: 10_000 / 999})


def test_empty_input_and_empty_or_negative_weights(corpus):
    assert rows(mix_sources(corpus.limit(0), tempered_weights(1))) == []
    assert rows(mix_sources(corpus, fixed_weights({}))) == []
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(corpus, fixed_weights({"web": -1}))


def test_query_matches_brute_force(spark, warehouse):
    docs = read_table_rows(warehouse, "documents")
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(doc["text"])
    chars_per_weight = sum(sizes.values()) / sum(map(math.sqrt, sizes.values()))
    docs_df = queries.read_table(spark, warehouse, "documents")
    uniform_draws = collect_by_id(
        docs_df.select("doc_id", uniform_hash(0, col("doc_id"), col("text")))
    )
    rates = {
        source: chars_per_weight / math.sqrt(size) for source, size in sizes.items()
    }
    expected = [
        (doc["doc_id"], copy_no)
        for doc in docs
        for copy_no in range(
            poisson_inverse_cdf(rates[doc["source"]], uniform_draws[doc["doc_id"]])
        )
    ]
    actual_df = queries.mixed_sources(spark, warehouse).select("doc_id", "copy_no")
    assert rows(actual_df) == sorted(expected)
