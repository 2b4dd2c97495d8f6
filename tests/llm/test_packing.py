import json
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkloom.llm import queries
from linkloom.llm.packing import (
    difference,
    bin_pack,
    pack_documents,
    build_padded_sequences,
)
from linkloom.llm.tokens import TextEncoder
from tests.comparing import collect_by_id, rows
from tests.llm.samples import generate_prose, read_table_rows, add_conflicting_columns


@pytest.fixture(scope="module")
def tokens_of():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def validate_and_get_lengths(pieces, key_field, offset_field):
    """Return each document or sequence length, asserting its pieces have no gaps or overlaps."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_field]):
        assert (
            piece[offset_field] == end_offsets[piece[key_field]] and piece["length"] > 0
        )
        end_offsets[piece[key_field]] += piece["length"]
    return end_offsets


def reference_karmarkar_karp(sizes, num_bins):
    partials = [[size] + [0] * (num_bins - 1) for size in sizes]
    while len(partials) > 1:
        partials.sort(key=lambda loads: max(loads) - min(loads))
        first, second = sorted(partials.pop()), sorted(partials.pop(), reverse=True)
        partials.append([a + b for a, b in zip(first, second)])
    return sorted(load for load in partials[0] if load)


@pytest.mark.parametrize("windows", [1, 2, 3, 7, 50])
def test_differencing_matches_reference_karmarkar_karp(windows):
    sizes = random.Random(windows).sample(range(1, 10**9), 40)
    partition = difference(sizes, windows)
    assert sorted(load for load, _ in partition) == reference_karmarkar_karp(
        sizes, windows
    )
    assert all(load == sum(sizes[item] for item in items) for load, items in partition)


def test_bin_pack_adds_bins_until_all_items_fit():
    assert bin_pack([6, 6, 6], 10) == [[0], [1], [2]]
    assert bin_pack([6, 4, 7, 3], 10) == [[0, 1], [2, 3]]
    assert bin_pack([], 10) == []


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rng = random.Random(0)
    parts = [*"a É9٣'\n\t\xa0 \x1c😀語-\0", "'s", "'LL", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=n % 30)) for n in range(1000)]
    texts += ["x" * 50_000, "", f"a{' ' * 50_000}b", "\xa0 " * 600_000]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    actual = TextEncoder(path).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@pytest.mark.parametrize(
    "added",
    [{}, {"lstrip": True}, {"rstrip": True}, {"single_word": True}, {"content": "a9"}],
)
def test_text_segmentation_preserves_token_ids(monkeypatch, tmp_path, added):
    monkeypatch.setattr("linkloom.llm.tokens._SEGMENT_CHARS", 1)
    tokenizer_config = json.loads(Path(queries.default_tokenizer_path()).read_bytes())
    rng = random.Random(1)
    tokenizer_config["added_tokens"][0].update(added)
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(tokenizer_config))
    parts = [*"aaÉ99٣,,'\n\t\xa0\x85 \x1c語-", "'s", "'ll", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = TextEncoder(str(path)).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_edge_case_documents_round_trip_through_padded_sequences(docs_of, tokens_of):
    texts = [(0, None), (1, ""), (None, "no id"), (2, generate_prose(150_000))]
    texts += [(n, generate_prose(n, n)) for n in range(3, 60)]
    docs = add_conflicting_columns(docs_of(texts), "id start offset")
    pieces_df = pack_documents(
        docs, queries.default_tokenizer_path(), 100, 30, tokens_per_group=500
    )
    pieces = pieces_df.toArrow().to_pylist()
    sequences = collect_by_id(build_padded_sequences(pieces_df, 100, pad_all=True))
    restored = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        sequence, _ = sequences[piece["sequence_id"]]
        restored[piece["doc_id"]] += sequence[4 * piece["offset"] :][
            : 4 * piece["length"]
        ]
    assert restored == {doc_id: as_bytes(tokens_of(text)) for doc_id, text in texts}
    assert {len(ids) for ids, _ in sequences.values()} == {400}


@pytest.mark.parametrize(
    ("words", "size"), [(0, 1), (3, 4), (4, 1024), (511, 512), (1023, 1024)]
)
def test_power_of_two_length_is_not_padded(docs_of, tokens_of, words, size):
    pieces_df = pack_documents(
        docs_of([" a" * words]), queries.default_tokenizer_path()
    )
    expected = as_bytes(tokens_of(" a" * words)).ljust(4 * size, b"\0")
    assert rows(build_padded_sequences(pieces_df).select("token_ids")) == [(expected,)]


def test_packing_preserves_duplicate_rows(docs_of):
    pieces_df = pack_documents(
        docs_of([(1, "a b"), (1, "a b")]), queries.default_tokenizer_path()
    )
    assert rows(pieces_df.select("doc_id", "start", "length")) == [(1, 0, 3), (1, 0, 3)]


def test_sequence_ids_stay_unique_when_one_task_packs_several_partitions(spark):
    docs = spark.range(0, 3, 1, 3).selectExpr("id AS doc_id", "'a b' AS text")
    pieces_df = pack_documents(docs, queries.default_tokenizer_path()).coalesce(1)
    assert len(set(rows(pieces_df.select("sequence_id")))) == 3


def test_empty_input(docs_of):
    assert rows(pack_documents(docs_of([]), queries.default_tokenizer_path())) == []


def test_query_packs_every_token_once_with_little_padding(spark, warehouse, tokens_of):
    tokens = {
        doc["doc_id"]: tokens_of(doc["text"])
        for doc in read_table_rows(warehouse, "documents")
    }
    pieces = queries.packed_pieces(spark, warehouse).toArrow().to_pylist()
    assert validate_and_get_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in tokens.items()
    }
    for piece in pieces:
        ids = tokens[piece["doc_id"]]
        checksum = zlib.crc32(as_bytes(ids[piece["start"] :][: piece["length"]]))
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (checksum, len(ids))
    sequence_lengths = list(
        validate_and_get_lengths(pieces, "sequence_id", "offset").values()
    )
    assert max(sequence_lengths) <= 1024 and np.mean(sequence_lengths) > 0.985 * 1024
