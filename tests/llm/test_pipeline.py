import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linkloom.llm import language, queries
from tests.comparing import BROADCAST_ROWS, rows, stored_steps
from tests.llm.samples import generate_gibberish, generate_prose, read_table_rows

COLUMNS = (
    "doc_id",
    "text",
    "lang",
    "source",
    "n_chars",
    "score",
    "secrets",
    "copy_no",
    "row",
)
SCHEMA = pa.schema(
    {
        name: pa.int64() if name in ("doc_id", "n_chars") else pa.string()
        for name in COLUMNS
    }
)


def write_documents(data_dir, input_rows):
    records = [dict(zip(COLUMNS, (*row, None, *["mine"] * 4))) for row in input_rows]
    pq.write_table(
        pa.Table.from_pylist(records, SCHEMA), f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, generate_prose(400, n), "soft", "web") for n in range(60)]
    clean_rows += [
        (60, generate_prose(400, 1, "hard"), "hard", None),
        (61, generate_prose(400, 2, "hard"), None, None),
    ]
    # The password is made up for the test.
    secret_row = (
        62,
        f"{generate_prose(3, 62)} password=correct-horse-9",
        "soft",
        "logs",
    )
    duplicate_rows = [
        clean_rows[0],
        (70, *clean_rows[1][1:]),
        (71, f"{clean_rows[2][1]} lami", "soft", "web"),
    ]
    rows_without_words = [
        (80, None, "soft", "web"),
        (None, "", None, None),
        (82, "1 + 2", "hard", "web"),
    ]
    data_dir = write_documents(
        tmp_path, [*clean_rows, secret_row, *duplicate_rows, *rows_without_words]
    )

    docs = queries.read_table(spark, data_dir, "documents")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        results.append(docs)
    assert all(result_df.columns == list(COLUMNS) for result_df in results[:-1])
    filtered, deduplicated, redacted, mixed = (
        rows(result_df) for result_df in results[:-1]
    )
    assert [row[0] for row in filtered] == [0, *range(63), 70, 71]
    assert [row[0] for row in deduplicated] == list(range(63)) and deduplicated[61][
        2
    ] == "hard"
    redacted_text = f"{generate_prose(3, 62)} password=[SECRET]"
    assert [row[1] for row in redacted] == [
        *(row[1] for row in clean_rows),
        redacted_text,
    ]
    assert redacted[62][4:] == (len(redacted_text), *["mine"] * 4)
    assert set(mixed) < set(redacted) and mixed.count(redacted[62]) > 10

    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    total_tokens = sum(len(tokenizer.encode(row[1]).ids) + 1 for row in mixed)
    for pieces_df in (results[-1], corpus_pipeline.run(spark, data_dir)):
        assert rows(pieces_df.selectExpr("sum(length)")) == [(total_tokens,)]


def test_drops_gibberish_and_unknown_languages_despite_known_script(
    spark, warehouse, tmp_path
):
    known_rows = [
        [doc[name] for name in COLUMNS[:4]]
        for doc in read_table_rows(warehouse, "documents")
    ]
    # The gibberish and the Finnish, Polish and Italian sentences are synthetic test data.
    unknown_samples = [
        (generate_gibberish(50, 1), None),
        (generate_gibberish(50, 2), "en"),
        ("asdf qwer zxcv hjkl " * 10, None),
        (
            "Eilen illalla kävimme ystävien kanssa elokuvissa ja sitten juttelimme pitkään",
            None,
        ),
        (
            "Wczoraj wieczorem poszliśmy z przyjaciółmi do kina, a potem długo rozmawialiśmy",
            None,
        ),
        (
            "Ieri sera siamo andati al cinema con gli amici e poi abbiamo parlato a lungo",
            None,
        ),
    ]
    unknown_rows = [
        (-n, text, lang, "web") for n, (text, lang) in enumerate(unknown_samples, 1)
    ]
    data_dir = write_documents(tmp_path, known_rows + unknown_rows)
    docs = queries.read_table(spark, data_dir, "documents")
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, data_dir)
    assert rows(filtered_df.select("doc_id")) == sorted((row[0],) for row in known_rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_null_empty_duplicate_and_long_texts(
    spark, tmp_path, name, stage
):
    long_text = generate_prose(150_000)
    short_text = generate_prose(200, 1)
    input_rows = [
        (0, None, "soft", "a"),
        (1, "", None, None),
        (2, long_text, "soft", "b"),
    ]
    data_dir = write_documents(tmp_path, input_rows + [(3, short_text, None, "c")] * 2)
    result_df = stage(spark, queries.read_table(spark, data_dir, "documents"), data_dir)
    texts = [None, "", long_text, short_text]
    if name == "packing":
        tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
        token_counts = [len(tokenizer.encode(text or "").ids) + 1 for text in texts]
        actual = rows(result_df.groupBy("doc_id").sum("length"))
        assert actual == list(enumerate([*token_counts[:3], 2 * token_counts[3]]))
        return
    assert result_df.columns == list(COLUMNS)
    actual = rows(result_df.select("doc_id", "text"))
    assert all(text == texts[doc_id] for doc_id, text in actual)
    actual_ids = [doc_id for doc_id, _ in actual]
    if name == "source_mixing":
        assert min(map(actual_ids.count, (0, 1, 3))) > 2
    else:
        expected_ids_by_stage = {"language_id": [2, 3, 3], "simhash_dedup": [0, 2, 3]}
        assert actual_ids == expected_ids_by_stage.get(name, [0, 1, 2, 3, 3])


def test_unlabelled_corpus_is_retained_or_filtered_by_supplied_model(spark, tmp_path):
    input_rows = [
        (0, generate_prose(100), None, "web"),
        (1, generate_gibberish(100), None, "web"),
        (2, "1 + 2", None, "web"),
    ]
    data_dir = write_documents(tmp_path, input_rows)
    docs = queries.read_table(spark, data_dir, "documents")
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, data_dir)
    assert rows(filtered_df.select("doc_id", "lang")) == [(0, "und"), (1, "und")]
    model = language.fit_languages(
        spark.sql("SELECT ? AS text, 'soft' AS lang", [generate_prose(3000, 1)])
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, data_dir, model)
    assert rows(filtered_df.select("doc_id", "lang")) == [(0, "soft")]


def test_empty_input(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_documents(tmp_path, []))) == []


def test_fingerprint_variants_are_not_broadcast(spark, docs_of):
    docs = docs_of([generate_prose(20, seed) for seed in range(50)])
    with stored_steps(spark) as metrics:
        deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert rows(deduplicated_df) == rows(docs)
    assert max(metrics[BROADCAST_ROWS], default=0) <= 50
