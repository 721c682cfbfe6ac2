"""Test the Merkle manifest against an in-memory reference tree. All documents are synthetic."""

import hashlib
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, normalize_rows
from txguard.llm.merkle import (
    LEAF_COLUMNS,
    MerkleManifest,
    compute_root_from_proof,
    leaf_digest,
    sibling_digests,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
CONFLICTING_COLUMNS = (
    "tree digest copy row position count top proof leaf root home a.b".split()
)
# Sizes near power-of-two subtree boundaries, with one skewed group that holds most rows.
GROUP_SIZES = {
    None: 5,
    "": 1,
    "-": 2,
    "Z": 3,
    "a": 4,
    "en": 131,
    "é": 8,
    "￿": 9,
    "😀": 17,
}
GROUPED_ROWS = [
    (1000 - 7 * n - group_index, "web", lang, n, f"text {n}")
    for group_index, (lang, size) in enumerate(GROUP_SIZES.items())
    for n in range(size)
]


def table(spark, rows):
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    return spark.createDataFrame(rows, SCHEMA).withColumns(extra_columns)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_reference_tree(nodes):
    """Return the root hash and each leaf's path as (sibling group, index in group) per level."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for path, position in zip(paths, positions):
            path.append((sibling_groups[position // 2], position % 2))
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // 2 for position in positions
        ]
    return nodes[0], paths


def compute_reference_proofs(rows):
    """Return a (row, subroot, root, proof path) tuple for each row."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        groups[row[2] is not None, (row[2] or "").encode()].append(row)
    sorted_groups = [groups[key] for key in sorted(groups)]
    subtrees = [
        build_reference_tree(list(map(leaf_of, group))) for group in sorted_groups
    ]
    root, subroot_paths = build_reference_tree([subroot for subroot, _ in subtrees])
    return [
        (row, subroot, root, path + subroot_path)
        for group, (subroot, paths), subroot_path in zip(
            sorted_groups, subtrees, subroot_paths
        )
        for row, path in zip(group, paths)
    ]


def get_sibling_hashes(path):
    return [siblings[1 - position] for siblings, position in path if len(siblings) == 2]


def assert_proofs_match(proofs_df, expected):
    actual_df = proofs_df.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sibling_digests(),
        compute_root_from_proof("leaf"),
    )
    assert normalize_rows(actual_df.collect()) == normalize_rows(
        (row[0], leaf_of(row), subroot, root, get_sibling_hashes(path), root)
        for row, subroot, root, path in expected
    )


@pytest.mark.parametrize("stride", [2, 3, 8])
def test_proofs_match_reference_tree_for_any_stride(spark, folder, stride):
    MerkleManifest.build(table(spark, GROUPED_ROWS), folder, stride=stride)
    assert_proofs_match(
        MerkleManifest(spark, folder).proofs(), compute_reference_proofs(GROUPED_ROWS)
    )
    stored_levels = {path.name for path in Path(folder, "groups").iterdir()}
    assert stored_levels == {f"level-{level}" for level in range(0, 8 + stride, stride)}


@pytest.mark.parametrize(
    "rows",
    [
        [
            (doc_id, None, "en", text and len(text) or None, text)
            for doc_id, text in EDGE_CASE_ROWS
        ],
        [(1, "web", "en", 1, "a")] * 300 + [(None,) * 5] * 2,
        [(1, "web", None, 5, "alone")],
    ],
    ids=["awkward", "copies", "lone"],
)
def test_handles_nulls_ties_duplicates_and_single_row(spark, folder, rows):
    manifest = MerkleManifest.build(table(spark, rows), folder)
    assert_proofs_match(manifest.proofs(), compute_reference_proofs(rows))


def test_proves_selected_rows_and_detects_tampering(spark, folder):
    docs = table(spark, GROUPED_ROWS)
    manifest = MerkleManifest.build(docs, f"{folder}/original", "lang", stride=4)
    requested_ids_df = spark.createDataFrame(
        [(1000,), (995,), (995,), (85,), (-1,)], "doc_id long"
    )
    proofs_df = manifest.proofs(requested_ids_df)
    expected_langs = {1000: None, 995: "en", 85: "en"}
    assert_proofs_match(
        proofs_df,
        [
            proof
            for proof in compute_reference_proofs(GROUPED_ROWS)
            if proof[0][0] in expected_langs
        ],
    )
    assert dict(proofs_df.select("doc_id", "lang").collect()) == expected_langs

    tampered_df = docs.withColumn("text", F.expr("if(doc_id = 85, text || ' ', text)"))
    claimed_leaves_df = tampered_df.select(
        "doc_id", leaf_digest(*LEAF_COLUMNS).alias("claimed")
    )
    joined_df = claimed_leaves_df.join(proofs_df, "doc_id")
    verification_results = joined_df.select(
        "doc_id", compute_root_from_proof("claimed") == manifest.root
    ).collect()
    assert dict(verification_results) == {1000: True, 995: True, 85: False}
    tampered_manifest = MerkleManifest.build(tampered_df, f"{folder}/changed")
    changed_subroots_df = tampered_manifest.subroots().subtract(manifest.subroots())
    assert [row.group for row in changed_subroots_df.collect()] == ["en"]


def test_empty_table_has_no_root_and_incomplete_manifest_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        MerkleManifest(spark, folder).proofs()
    manifest = MerkleManifest.build(table(spark, []), folder)
    assert manifest.root is None and manifest.proofs().collect() == []
