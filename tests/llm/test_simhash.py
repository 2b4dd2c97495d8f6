import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from linkloom.llm import queries, simhash
from linkloom.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from linkloom.plans.rows import create_small_df
from tests.comparing import BROADCAST_ROWS, collect_by_id, rows, stored_steps
from tests.llm.samples import generate_prose, read_table_rows, add_conflicting_columns


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(("limit", "cell_size"), [(3, 256), (3, 6), (1, 2), (5, 30)])
def test_spanning_edges_match_brute_force_components(spark, limit, cell_size):
    rng, fingerprints = random.Random(limit), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]:
        variable_bits = rng.sample(range(64), rng.choice([9, 20, 64]))
        for _ in range(40):
            flip_mask = sum(
                1 << bit for bit in rng.sample(variable_bits, rng.randint(1, limit + 2))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = create_small_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = reference_connected_components(
        fingerprints, rows(find_spanning_edges(fingerprints_df, limit, cell_size))
    )
    assert actual == reference_connected_components(
        fingerprints, find_near_duplicate_pairs({fp: fp for fp in fingerprints}, limit)
    )


def test_dense_cluster_yields_about_one_edge_per_fingerprint(spark):
    bits = random.Random(0).sample(range(63), 18)
    fingerprints = [
        sum(1 << bit for bit in set_bits)
        for n in range(5)
        for set_bits in combinations(bits, n)
    ]
    edges = rows(
        find_spanning_edges(
            create_small_df(spark, zip(fingerprints), "fingerprint long")
        )
    )
    assert len(edges) < 1.1 * len(fingerprints)
    assert set(
        reference_connected_components(
            fingerprints, [(b, a) for a, b in edges]
        ).values()
    ) == {0}


def test_shared_segment_value_does_not_cause_partition_skew(spark, as_if_large):
    same_low_bits_df = spark.range(1000).selectExpr(
        "shiftleft(xxhash64(id), 32) AS fingerprint"
    )
    entries = same_low_bits_df.selectExpr(
        "0L AS cell", "fingerprint", "fingerprint AS rest"
    )
    members = simhash._split_cells(entries, 64, 2)
    partition_sizes = Counter(rows(members.selectExpr("spark_partition_id()")))
    assert partition_sizes.total() == 1000 and max(partition_sizes.values()) < 100


def test_forest_merge_preserves_connectivity_beyond_size_limit(monkeypatch):
    monkeypatch.setattr(simhash, "_FOREST_LINKS", 10)
    rng = random.Random(0)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    forests = (pa.record_batch({"src": [a] * 3, "dst": [b] * 3}) for a, b in edges)
    merged_edges = [
        tuple(edge.values())
        for batch in simhash._merged(forests)
        for edge in batch.to_pylist()
    ]
    assert reference_connected_components(
        range(200), merged_edges
    ) == reference_connected_components(range(200), edges)


def test_handles_edge_case_texts_and_ids(docs_of):
    long_text = generate_prose(70_000)
    texts = [(5, None), (3, " \t\n"), (7, "One\x0bTWO"), (8, "one two"), (8, "one two")]
    texts += [
        (None, "one two"),
        (9, "É\xa0x"),
        (10, "é\xa0x"),
        (11, long_text),
        (12, f"{long_text} more"),
    ]
    actual = rows(
        near_duplicate_groups(
            add_conflicting_columns(docs_of(texts), "id key fingerprint")
        )
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    assert [(doc_id, value % 2**64) for doc_id, value, _ in actual] == [
        (doc_id, fingerprints[doc_id])
        for doc_id in (None, 3, 5, 7, 8, 8, 9, 10, 11, 12)
    ]
    assert [row[2] for row in actual] == [7, 3, 3, 7, 7, 7, 9, 10, 11, 11]


def test_deduplication_keeps_one_row_per_group(docs_of, as_if_large):
    a, b, c = (generate_prose(900, seed) for seed in range(3))
    texts = [(4, a), (2, f"{a} end"), (None, a), (6, b), (6, b), (None, c)]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(docs_of(texts), "repeated key")
    )
    assert rows(deduplicated_df) == [(*texts[n], "mine", "mine") for n in (5, 1, 3)]


def test_empty_input(docs_of):
    assert (
        rows(near_duplicate_groups(docs_of([])))
        == rows(drop_near_duplicates(docs_of([])))
        == []
    )


def test_query_matches_brute_force(spark, warehouse):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_table_rows(warehouse, "documents")
    }
    groups = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = {
        doc_id: (f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert collect_by_id(queries.near_duplicates(spark, warehouse)) == expected


def test_grouping_does_not_broadcast_all_fingerprints(spark, docs_of):
    long_text = generate_prose(70_000)
    texts = [
        long_text,
        f"{long_text} more",
        *(generate_prose(20, seed) for seed in range(1, 49)),
    ]
    with stored_steps(spark) as step_metrics:
        groups = near_duplicate_groups(docs_of(texts))
    assert [row[2] for row in rows(groups)] == [0, 0, *range(2, 50)]
    assert max(step_metrics[BROADCAST_ROWS], default=0) < 10
