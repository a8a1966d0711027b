"""Tests that the manifest matches an in-memory reference Merkle tree. All documents are synthetic."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
import pytest

from tests.comparison import assert_rows, rows_of
from tests.llm.samples import make_edge_case_documents, table
from trackterm.llm import queries
from trackterm.llm.manifest import FIELDS, Manifest, compute_leaf_hashes, hash_children


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes: list[str]) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and an inclusion proof for each node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = [nodes[start : start + 3] for start in range(0, len(nodes), 3)]
    root, parent_proofs = reference_merkle_tree(
        [sha256_hex(*group) for group in sibling_groups]
    )
    steps = [
        [
            {"slot": slot, "siblings": group[:slot] + group[slot + 1 :]}
            for slot in range(len(group))
        ]
        for group in sibling_groups
    ]
    return root, [
        [step, *proof]
        for group_steps, proof in zip(steps, parent_proofs)
        for step in group_steps
    ]


def reference_manifest(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            plain_leaf(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, source_rows)))
        for source_rows in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in trees])
    return [
        (*row[:2], plain_leaf(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def reference_root_from_proof(node: str, proof: list[dict]) -> str:
    for step in proof:
        node = sha256_hex(
            *step["siblings"][: step["slot"]], node, *step["siblings"][step["slot"] :]
        )
    return node


def make_corpus_df(spark, rows):
    return table(
        spark,
        rows,
        **dict(
            zip(FIELDS, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()])
        ),
    )


def test_resumed_hash_state_matches_full_digest_and_is_reusable():
    children = [sha256_hex(letter) for letter in "abc"]
    parent, slots = hash_children([child.encode() for child in children])
    for index, slot in enumerate(slots):
        assert slot.fold(b"0" * 64).decode() == sha256_hex(
            *children[:index], "0" * 64, *children[index + 1 :]
        )
        assert slot.fold(children[index].encode()) == parent


@pytest.mark.parametrize("tile_levels", [1, 2, 7])
def test_manifest_matches_reference_across_tree_shapes_and_edge_cases(
    spark, without_broadcasts, tile_levels
):
    # The last two names sort differently by UTF-8 bytes and by UTF-16 code units.
    sizes = {
        None: 2,
        "": 1,
        "B": 3,
        "a": 4,
        "b": 9,
        "c": 10,
        "d": 27,
        "hot": 82,
        "😀": 28,
        "ｚ": 1,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 211 - 50, source, "en" if n % 3 else None, n, f"text {n}")
        for n, source in enumerate(sources)
    ]
    rows += [
        (doc_id, "odd", "", None, text)
        for doc_id, text in [*make_edge_case_documents(), (4, "another text"), (7, "-")]
    ]
    manifest = Manifest(compute_leaf_hashes(make_corpus_df(spark, rows)), tile_levels)
    expected = reference_manifest(rows)
    assert_rows(manifest.proofs(), expected)
    assert_rows(manifest.subroots, {(row[1], row[3]) for row in expected})
    assert manifest.root == expected[0][4]


def test_source_rows_are_numbered_consecutively_across_partitions(spark):
    rows = [
        (n * 7 % 1000, "hot" if n % 10 else f"rare {n % 30}", None, None, None)
        for n in range(1000)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert (
            Manifest(compute_leaf_hashes(make_corpus_df(spark, rows)), 4).root
            == reference_manifest(rows)[0][4]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_stored_manifest_detects_changed_missing_and_added_documents(spark, tmp_path):
    rows = [(n, f"source {n % 4}", "en", 4, f"text {n}") for n in range(40)]
    rows += [
        (9, "source 1", "en", 4, "the id of another"),
        (None, None, None, None, None),
    ]
    Manifest(compute_leaf_hashes(make_corpus_df(spark, rows))).proofs().write.parquet(
        f"{tmp_path}/manifest"
    )
    changed = {
        1: (1, "source 1", "en", 4, "text 1 "),
        2: (2, "source 3", "en", 4, "text 2"),
    }
    modified_docs = make_corpus_df(
        spark, [*changed.values(), *rows[3:], rows[5], (99, "new", "en", 0, "")]
    )

    expected = [(99, None, None, None, None, None, None, False)]
    for doc_id, *entry, root, proof in reference_manifest(rows):
        recomputed_root = (
            reference_root_from_proof(plain_leaf(changed[doc_id]), proof)
            if doc_id in changed
            else None if doc_id == 0 else root
        )
        expected.append(
            (doc_id, *entry, root, proof, recomputed_root, doc_id not in (0, 1, 2))
        )
    assert_rows(
        Manifest(spark.read.parquet(f"{tmp_path}/manifest"), 2).verify(
            compute_leaf_hashes(modified_docs)
        ),
        expected,
    )


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    row = (1, None, None, None, "é")
    leaf = plain_leaf(row)
    docs = make_corpus_df(spark, [row])
    assert rows_of(queries.verify_copy(docs, docs)) == [
        (1, sha256_hex("1:1---2:é"), leaf, leaf, sha256_hex(), leaf, True)
    ]
    empty_leaves = compute_leaf_hashes(make_corpus_df(spark, []))
    manifest = Manifest(empty_leaves)
    assert manifest.root is None and rows_of(manifest.verify(empty_leaves)) == []


def test_manifest_query_matches_reference(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    rows = rows_of(queries.documents(spark, sf_dir).select(*FIELDS))
    assert_rows(queries.document_manifest(spark, sf_dir), reference_manifest(rows))
