import hashlib
import random
from itertools import groupby

from pyspark.sql.functions import col, isnull

from linkloom.llm import id_ranks, manifest
from linkloom.llm.__main__ import main
from linkloom.llm.manifest import Manifest, build_manifest, compute_root_from_proof
from linkloom.plans.rows import create_small_df
from tests.comparing import collect_by_id, get_physical_plan, rows
from tests.llm.samples import generate_prose, read_table_rows, add_conflicting_columns
from tests.samples import LARGEST_ID, SMALLEST_ID

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in doc))


def build_merkle_tree(nodes):
    """Return the root of a ternary Merkle tree over ``nodes`` and each node's inclusion proof."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % 3
            siblings = nodes[start:pos], nodes[pos + 1 : start + 3]
            proof.append(dict(zip(("left", "right"), map("".join, siblings))))
        nodes = [digest(*nodes[start : start + 3]) for start in range(0, len(nodes), 3)]
        positions = [pos // 3 for pos in positions]
    return nodes[0], proofs


def brute_force_manifest(docs):
    """Map each (source, position) to its document ID, leaf hash, subroot, root and proof."""
    sorted_docs = sorted(
        docs, key=lambda d: [(v is not None, v) for v in (d[1], d[0], hash_leaf(d))]
    )
    source_groups = [
        list(group) for _, group in groupby(sorted_docs, lambda doc: doc[1])
    ]
    trees = [
        build_merkle_tree([hash_leaf(doc) for doc in group]) for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    return {
        (doc[1], position): (
            doc[0],
            hash_leaf(doc),
            subroot,
            root,
            proof + subroot_proof,
        )
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for position, (doc, proof) in enumerate(zip(group, proofs))
    }


def assert_matches_brute_force(spark, docs):
    result = build_manifest(
        add_conflicting_columns(
            create_small_df(spark, docs, SCHEMA), "id group leaf size"
        )
    )
    actual = [tuple(row.values()) for row in result.proofs().toArrow().to_pylist()]
    assert len(actual) == len(docs)
    assert {row[1:3]: (row[0], *row[3:]) for row in actual} == brute_force_manifest(
        docs
    )
    return result


def make_document(doc_id, source="web", text="words"):
    return doc_id, source, "en", None if text is None else len(text), text


def test_ranks_dense_sparse_and_extreme_ids_without_global_sort(spark):
    rng = random.Random(0)
    ids = {
        "dense": range(-70, 200),
        "sparse": [
            SMALLEST_ID,
            LARGEST_ID,
            *(rng.getrandbits(n) + 2**n for n in range(62)),
        ],
    }
    records = [(group, value) for group, values in ids.items() for value in values]
    rng.shuffle(records)
    unordered_df = create_small_df(spark, records, "group string, id long")
    ranked_df = id_ranks.with_positions(unordered_df, SMALLEST_ID, LARGEST_ID)
    assert "rangepartitioning" not in get_physical_plan(ranked_df)
    assert rows(ranked_df) == [
        (group, value, position, len(values))
        for group, values in ids.items()
        for position, value in enumerate(sorted(values))
    ]


def test_multi_tier_manifest_handles_varied_source_sizes(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(manifest, "TILE_LEVELS", 2)
    sizes = {None: 1, "": 2, "B": 3, "a": 4, "é": 9, "\uffff": 10, "😀": 27, "w": 28}
    sizes |= {"x": 81, "y": 82, "z": 1}
    ids = iter(random.Random(0).sample(range(-300, 3000), sum(sizes.values())))
    assert_matches_brute_force(
        spark,
        [make_document(next(ids), s) for s, size in sizes.items() for _ in range(size)],
    )


def test_single_document_root_equals_leaf_hash(spark):
    assert assert_matches_brute_force(spark, [make_document(5)]).root == hash_leaf(
        make_document(5)
    )


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    docs = [
        make_document(1, text=text)
        for text in (None, "", "-", "é", generate_prose(200_000))
    ]
    docs += [
        *[make_document(2)] * 30,
        make_document(3),
        make_document(700),
        make_document(None),
        make_document(None),
    ]
    assert_matches_brute_force(spark, [*docs, (None,) * 5])


def test_audit_of_stored_manifest_detects_all_changes(spark, tmp_path):
    docs = [
        *(make_document(n, f"s{n % 2}") for n in range(6)),
        make_document(5, text="twin"),
        make_document(None),
    ]
    build_manifest(create_small_df(spark, docs, SCHEMA)).write(f"{tmp_path}/manifest")
    stored_manifest = Manifest.read(spark, f"{tmp_path}/manifest")
    changes = [
        make_document(1, "s1", "other words"),
        make_document(2, "moved"),
        make_document(9),
    ]
    updated_df = create_small_df(spark, [*changes, *docs[3:], docs[3]], SCHEMA)

    audit_df = stored_manifest.audit(updated_df)
    assert rows(audit_df.select("doc_id", "verified", isnull("folded_root"))) == [
        (None, True, False),
        (0, False, True),
        *[(n, False, False) for n in (1, 2)],
        *[(n, True, False) for n in (3, 4, 5, 5)],
    ]
    assert collect_by_id(stored_manifest.differences(updated_df)) == {
        0: "removed",
        1: "changed",
        2: "changed",
        9: "added",
    }
    roots_df = (
        stored_manifest.proofs()
        .select(compute_root_from_proof(col("leaf"), col("proof")))
        .distinct()
    )
    assert rows(roots_df) == [(stored_manifest.root,)]


def test_cli_prints_root_and_reports_no_differences_for_unchanged_table(
    spark, warehouse, tmp_path, capsys
):
    main(["build-manifest", warehouse, f"{tmp_path}/manifest"])
    docs = [
        [doc[field] for field in manifest.FIELDS]
        for doc in read_table_rows(warehouse, "documents")
    ]
    assert {capsys.readouterr().out.strip()} == {
        root for *_, root, _ in brute_force_manifest(docs).values()
    }
    main(
        ["audit", warehouse, f"{tmp_path}/audit", "--manifest", f"{tmp_path}/manifest"]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/audit")) == []


def test_empty_input(spark):
    empty_df = create_small_df(spark, [], SCHEMA)
    result = build_manifest(empty_df)
    assert result.root is None and rows(result.audit(empty_df)) == []
