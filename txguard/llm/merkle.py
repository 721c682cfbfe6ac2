"""Merkle manifest with one root hash for the dataset and a short inclusion proof for each row.

Digests are lowercase hexadecimal SHA-256, and a parent is the hash of its children's concatenated
hex digests. The rows of each group, such as a language, form a binary tree ordered by ``doc_id``.
Nodes are paired level by level until one remains, and an unpaired last node is hashed alone. The
group roots (*subroots*) are the leaves of a top-level tree (the *crown*), which is built the same
way and yields the dataset root.

Only every ``stride``-th level is stored. Between two stored levels are aligned subtrees with at
most ``2**stride`` base nodes. A task rebuilds a subtree from its stored base level, emits the
sibling digests needed for proofs, and discards it. This distributes a group of any size across
all tasks and keeps storage above the leaf level negligible.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.llm.corpus import long_array_literal
from txguard.operators.skew import skew_safe_join
from txguard.sources import files
from txguard.sources.scratch import materialize, temporary_tables

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
LEVEL_STRIDE = 8

# A proof step holds the sibling digest in the field for the sibling's side. Both fields are empty
# for an unpaired node.
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_GROUPS, _CROWN = "groups", "crown"
# The low bits of monotonically_increasing_id() hold the row number within a partition.
_ROW_BITS = 33


def leaf_digest(*columns: Column | str) -> Column:
    """Hash the columns, encoding each as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    texts = [
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in columns
    ]
    length_prefixed = (
        F.concat(F.octet_length(text), F.lit(":"), text) for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Compute the root from a leaf and proof. It matches the manifest only if both are intact."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def sibling_digests(proof: Column | str = "proof") -> Column:
    """Return the sibling digests in a proof, ordered from leaf to root."""
    digests = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return F.array_remove(digests, "")


@dataclass(frozen=True)
class MerkleManifest:
    """Merkle tree levels stored in ``folder``, committed once ``manifest.json`` is written."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        *passthrough_cols: Column | str,
        columns: Sequence[str] = LEAF_COLUMNS,
        group: str = "lang",
        stride: int = LEVEL_STRIDE,
    ) -> "MerkleManifest":
        """Build a manifest over ``columns`` in a new ``folder``, without shuffling document text.

        ``passthrough_cols`` are stored with the leaves, and all other columns are ignored. Null
        ids and the null group sort first, and groups are ordered bytewise. Rows with the same id
        are ordered by leaf digest, and each duplicate row gets its own leaf. Null and empty texts
        hash differently. An empty table has no root. Digests do not depend on ``stride``.
        """
        if stride < 1:
            raise ValueError("stride must be at least 1")
        manifest = cls(docs.sparkSession, folder)
        leaves_df = docs.select(
            F.col(group).cast("string").alias("tree"),
            "doc_id",
            leaf_digest(*columns).alias("digest"),
            F.monotonically_increasing_id().alias("copy"),
            F.struct("doc_id", *passthrough_cols).alias("row"),
        )
        with temporary_tables(docs.sparkSession):
            ordered_df = _assign_node_positions(
                materialize(leaves_df, "leaves"), ["doc_id", "digest", "copy"]
            )
            subroots_df, group_levels = manifest._grow(_GROUPS, ordered_df, stride)
            crown_leaves_df = subroots_df.select(
                F.lit("").alias("tree"), "digest", F.col("tree").alias("row")
            )
            root_df, crown_levels = manifest._grow(
                _CROWN, _assign_node_positions(crown_leaves_df, ["row"]), stride
            )
        (root,) = root_df.agg(F.first("digest")).first()
        metadata = {
            "root": root,
            "stride": stride,
            _GROUPS: group_levels,
            _CROWN: crown_levels,
        }
        files.write_text(
            docs.sparkSession, f"{folder}/manifest.json", json.dumps(metadata)
        )
        return manifest

    @property
    def root(self) -> str | None:
        return self._note["root"]

    def subroots(self) -> DataFrame:
        """Return each ``group`` and its ``subroot``. Equal subroots imply equal rows."""
        return self._level(_CROWN, 0).selectExpr("row AS `group`", "digest AS subroot")

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return an inclusion proof for each row.

        Columns: ``doc_id``, the passthrough columns, ``leaf``, ``subroot``, ``root`` and ``proof``.
        If ``doc_ids`` is given, only those rows are returned, and only the leaf-level subtrees that
        contain them are rebuilt. Proofs are assembled top-down, so each subtree is cogrouped with
        a single parent row and the finished proofs are never shuffled.
        """
        root = F.lit(self.root).cast("string")
        root_df = self._level(_CROWN, self._note[_CROWN][-1])
        crown_proofs_df = self._descend(
            _CROWN, root_df.withColumn("proof", F.array().cast(_PROOF_SCHEMA))
        )
        subroots_df = crown_proofs_df.withColumns(
            {"tree": F.col("row"), "position": F.lit(0).cast("long")}
        )
        proofs_df = self._descend(_GROUPS, subroots_df, doc_ids).select(
            "row.*",
            F.col("digest").alias("leaf"),
            F.col("top").alias("subroot"),
            root.alias("root"),
            "proof",
        )
        return (
            proofs_df
            if doc_ids is None
            else proofs_df.join(doc_ids, "doc_id", "left_semi")
        )

    @cached_property
    def _note(self) -> dict:
        text = files.read_text(self.spark, f"{self.folder}/manifest.json")
        if not text:
            raise FileNotFoundError(f"{self.folder} holds no finished manifest")
        return json.loads(text)

    def _level(self, forest: str, level: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{forest}/level-{level}")

    def _grow(
        self, forest: str, leaves_df: DataFrame, stride: int
    ) -> tuple[DataFrame, list[int]]:
        """Write levels up to each tree's root, and return the roots and stored level numbers."""
        leaves_df.write.parquet(f"{self.folder}/{forest}/level-0")
        nodes_df = self._level(forest, 0).select("tree", "position", "digest")
        (max_position,) = nodes_df.agg(F.max("position")).first()
        levels = list(range(0, (max_position or 1).bit_length() + stride, stride))

        def compute_subtree_root(
            key: tuple[pa.Scalar, ...], foot: pa.Table
        ) -> pa.Table:
            (digest,) = _rebuild_subtree_levels(foot.sort_by("position"), stride)[-1]
            return pa.table(
                {"tree": [key[0]], "position": [key[1]], "digest": [digest]}
            )

        for level in levels[1:]:
            roots_df = nodes_df.groupBy("tree", _subtree_id(stride)).applyInArrow(
                compute_subtree_root, nodes_df.schema
            )
            roots_df.write.parquet(f"{self.folder}/{forest}/level-{level}")
            nodes_df = self._level(forest, level)
        return nodes_df, levels

    def _descend(
        self, forest: str, roots_df: DataFrame, doc_ids: DataFrame | None = None
    ) -> DataFrame:
        """Extend each root's ``proof`` down to its leaves, with the root's digest in ``top``."""
        stride = self._note["stride"]
        proofs_df = roots_df.withColumn("top", F.col("digest"))
        for level in reversed(self._note[forest][:-1]):
            nodes_df = self._level(forest, level)
            if level == 0 and doc_ids is not None:
                nodes_df = _find_subtrees_for_docs(nodes_df, doc_ids, stride)
            parents_df = proofs_df.select("tree", "position", "top", "proof")
            schema = nodes_df.unionByName(parents_df, allowMissingColumns=True).schema
            subtrees = nodes_df.groupBy("tree", _subtree_id(stride))
            cogrouped = subtrees.cogroup(parents_df.groupBy("tree", "position"))
            proofs_df = cogrouped.applyInArrow(
                partial(_build_subtree_proofs, stride=stride), schema
            )
        return proofs_df


def _assign_node_positions(nodes_df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Assign each node a zero-based ``position`` within its tree.

    The position is the node's rank in a global sort minus its tree's minimum rank. Only
    per-partition row counts are collected to the driver.
    """
    ordered_df = nodes_df.orderBy("tree", *sort_cols).withColumn(
        "at", F.monotonically_increasing_id()
    )
    ordered_df = materialize(ordered_df, "ordered-nodes")
    partition_id = F.shiftright("at", _ROW_BITS)
    counts = dict(ordered_df.groupBy(partition_id).count().collect())
    partition_sizes = (counts.get(i, 0) for i in range(max(counts, default=0)))
    rank = long_array_literal(list(accumulate(partition_sizes, initial=0)))[
        partition_id
    ] + F.col("at") % (1 << _ROW_BITS)
    # Wrap the join key in a struct to make the join null-safe.
    ranked_df = ordered_df.withColumns({"key": F.struct("tree"), "rank": rank})
    min_ranks_df = materialize(
        ranked_df.groupBy("key").agg(F.min("rank").alias("first")), "first-ranks"
    )
    position = (F.col("rank") - F.col("first")).alias("position")
    return skew_safe_join(ranked_df, min_ranks_df, ["key"], ["at"]).select(
        "tree", position, "digest", "row"
    )


def _subtree_id(stride: int) -> Column:
    return F.shiftright("position", stride).alias("subtree")


def _find_subtrees_for_docs(
    leaves_df: DataFrame, doc_ids: DataFrame, stride: int
) -> DataFrame:
    keyed_df = leaves_df.withColumn("home", F.struct("tree", _subtree_id(stride)))
    requested_df = keyed_df.select("home", "row.doc_id").join(
        doc_ids, "doc_id", "left_semi"
    )
    return keyed_df.join(
        requested_df.select("home").distinct(), "home", "left_semi"
    ).drop("home")


def _rebuild_subtree_levels(foot: pa.Table, stride: int) -> list[list[str]]:
    """Rebuild an aligned subtree's levels from its sorted base nodes (``foot``) up to its root.

    A tree's first subtree is complete as soon as it is reduced to one node. Later subtrees have
    neighbors at every level, so their single remaining node is rehashed up to the next stored level.
    """
    levels = [foot["digest"].to_pylist()]
    is_first = foot["position"][0].as_py() == 0
    while len(levels) <= stride and not (is_first and len(levels[-1]) == 1):
        pairs = ("".join(levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2))
        levels.append([hashlib.sha256(pair.encode()).hexdigest() for pair in pairs])
    return levels


def _build_subtree_proofs(foot: pa.Table, above: pa.Table, stride: int) -> pa.Table:
    """Build a proof for each of a subtree's base nodes (``foot``).

    Each proof is the steps within the subtree followed by the subtree root's proof from ``above``.
    """
    foot, parent_steps = foot.sort_by("position"), above["proof"][0].values
    levels = _rebuild_subtree_levels(foot, stride)[:-1] if len(foot) else []
    local_steps, step_indices = [], []
    for height, nodes in enumerate(levels):
        step_indices.append(len(local_steps) + (np.arange(len(foot)) >> height))
        padded = [*nodes, ""]
        local_steps += [
            (padded[i - 1], "") if i % 2 else ("", padded[i + 1])
            for i in range(len(nodes))
        ]
    step_indices += [
        np.full(len(foot), len(local_steps) + i) for i in range(len(parent_steps))
    ]
    steps = pa.concat_arrays([pa.array(local_steps, parent_steps.type), parent_steps])
    offsets = np.arange(len(foot) + 1) * len(step_indices)
    proofs = pa.ListArray.from_arrays(
        offsets, steps.take(np.array(step_indices, np.int64).T.ravel())
    )
    root_digests = pa.repeat(above["top"][0], len(foot))
    return foot.append_column("top", root_digests).append_column("proof", proofs)
