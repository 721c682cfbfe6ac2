"""Exact and near-duplicate detection using Order MinHash candidates and banded alignment.

1. Identical texts are deduplicated into a single node.
2. Nodes that share a band key form a candidate list. Oversized buckets, caused by very common
   passages or large duplicate clusters, are not truncated. Their nodes are regrouped by the
   prefix filter, which has no false negatives.
3. Each list's members are aligned against a single pivot, so a cluster of near-duplicates costs
   about one alignment per text.
4. For a member that does not match its pivot, a bitmap filter selects candidates among the
   pivot's other members. It is aligned against one candidate first, and then against all those
   that are still in a different component.
5. Duplicate classes are the connected components of the verified edges.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txguard.llm import arrays
from txguard.llm.bitmap_filter import build_parity_bitmaps, find_candidate_pairs
from txguard.llm.corpus import make_text_udf, whole_text
from txguard.llm.order_minhash import OrderMinHash
from txguard.llm.prefix_filter import build_prefix_index
from txguard.operators.components import connected_components
from txguard.session import get_parallelism
from txguard.sources.scratch import materialize, temporary_tables

CROWDED_BUCKET = 48


class _MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged by applying the same function again."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str


def find_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    crowded: int = CROWDED_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the class's smallest id) and ``class_size`` for every row.

    Null, empty and blank texts are duplicates of each other. Repeated rows count as duplicates,
    and rows with the same id but different texts are classified separately. ``class_id`` is null
    if all ids in the class are null. Buckets with more than ``crowded`` distinct texts use the
    prefix filter.
    """
    return _assign_duplicate_classes(docs, method, crowded).select(
        "doc_id", F.col("kept.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    crowded: int = CROWDED_BUCKET,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each class, preserving all columns."""
    canonical_df = _assign_duplicate_classes(docs, method, crowded).filter(
        F.col("row_key") == F.col("kept.row_key")
    )
    keyed_df = docs.select(F.struct("*").alias("row"), _row_key().alias("row_key"))
    dedup_window = Window.partitionBy("row_key").orderBy(F.xxhash64("row"))
    return (
        keyed_df.join(canonical_df.select("row_key"), "row_key", "left_semi")
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter(F.col("repeat") == 1)
        .select("row.*")
    )


def _text_digest() -> Column:
    return F.unhex(F.md5(whole_text()))


def _row_key() -> Column:
    """Build a key from the text digest and id, which spreads identical texts across partitions."""
    return F.concat(
        _text_digest(),
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"),
    )


def _assign_duplicate_classes(
    docs: DataFrame, method: OrderMinHash, crowded: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``class_size`` and canonical row (``kept``)."""
    sketch = make_text_udf("n long, keys array<long>", lambda: method.sketch)(
        "text"
    ).alias("sketch")
    with temporary_tables(docs.sparkSession):
        sketches_df = docs.select("doc_id", _row_key().alias("row_key"), sketch)
        sketches_df = materialize(sketches_df, "sketches").withColumn(
            "digest", F.substring("row_key", 1, 16)
        )
        nodes_df = _deduplicate_texts(sketches_df)
        buckets_df = _find_candidate_buckets(nodes_df, crowded)
        shingles_df = _compute_shingles(docs, nodes_df, buckets_df, method)
        lists_df = buckets_df.filter("NOT is_crowded").selectExpr(
            "list", "node", "n", "n AS reach"
        )
        oversized_df = shingles_df.filter("is_crowded")
        if not oversized_df.isEmpty():
            lists_df = materialize(
                lists_df.union(build_prefix_index(oversized_df, method.threshold)),
                "lists",
            )
        components_df = _find_match_components(
            lists_df, shingles_df.drop("is_crowded"), method
        )

        clustered_df = nodes_df.join(components_df, "node", "left").select(
            "digest",
            "node",
            "first",
            "copies",
            F.coalesce("component", "node").alias("component"),
        )
        aggregates = {
            "kept": _MergeableAggregate(F.min, "first"),
            "class_size": _MergeableAggregate(F.sum, "copies"),
        }
        classified_df = sketches_df.join(
            _with_salted_aggregates(clustered_df, "component", aggregates), "digest"
        )
        return materialize(
            classified_df.select("doc_id", "row_key", *aggregates), "classes", keep=True
        )


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct text, with its ``first`` row and row count (``copies``)."""
    first_row = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key"))
    nodes_df = rows.groupBy("digest").agg(
        first_row.alias("first"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    return materialize(
        nodes_df.withColumn("node", F.monotonically_increasing_id()), "texts"
    )


def _find_candidate_buckets(nodes_df: DataFrame, crowded: int) -> DataFrame:
    """Return ``list``, ``node``, ``n`` and ``is_crowded`` for band keys with multiple nodes."""
    keyed_df = nodes_df.select(
        "node", "sketch.n", F.explode("sketch.keys").alias("list")
    )
    counted_df = _with_salted_aggregates(
        keyed_df, "list", {"members": _MergeableAggregate(F.sum, F.lit(1))}
    )
    buckets_df = counted_df.filter(F.col("members") > 1).withColumn(
        "is_crowded", F.col("members") > crowded
    )
    return materialize(buckets_df.drop("members"), "buckets")


def _with_salted_aggregates(
    rows: DataFrame, key: str, totals: dict[str, _MergeableAggregate]
) -> DataFrame:
    """Add per-``key`` aggregates to each row, salting the aggregation and join to avoid skew."""
    salted_df = rows.withColumn(
        "salt", F.pmod(F.hash("node"), F.lit(get_parallelism(rows.sparkSession)))
    )
    partial_df = salted_df.groupBy(key, "salt").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in totals.items())
    )
    key_window = Window.partitionBy(key)
    merged_df = partial_df.withColumns(
        {name: spec.aggregate(name).over(key_window) for name, spec in totals.items()}
    )
    return salted_df.join(merged_df, [key, "salt"]).drop("salt")


def _compute_shingles(
    docs: DataFrame, nodes_df: DataFrame, members: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Compute ``shingles`` for each ``node`` in ``members``, packed as binary 32-bit hashes."""

    def pack_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = method.shingles(texts)
        return arrays.array_from_bytes(
            hashes.astype("<u4").view(np.uint8), 4 * offsets, pa.binary()
        )

    candidates_df = members.groupBy("node").agg(F.max("is_crowded").alias("is_crowded"))
    candidate_keys_df = nodes_df.join(candidates_df, "node").select(
        "first.row_key", "node", "is_crowded"
    )
    texts_df = docs.select(_row_key().alias("row_key"), "text").join(
        candidate_keys_df, "row_key"
    )
    shingles = make_text_udf("binary", lambda: pack_shingles)("text").alias("shingles")
    shingles_df = texts_df.dropDuplicates(["row_key"]).select(
        "node", "is_crowded", shingles
    )
    return materialize(shingles_df, "shingles")


def _find_match_components(
    lists_df: DataFrame, shingles: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return each linked ``node`` and its ``component``, connecting all matches within a list."""
    pivot_pairs_df = _pair_with_pivots(lists_df, method)
    edges_df = _verify(pivot_pairs_df, shingles, method)
    unresolved_df = _find_unresolved_groups(
        pivot_pairs_df, edges_df, build_parity_bitmaps(shingles, method)
    )
    singletons_df = unresolved_df.withColumn("component", F.col("node"))
    first_pass_edges_df = _verify(
        find_candidate_pairs(singletons_df, method, first_only=True), shingles, method
    )
    components_df = connected_components(edges_df.union(first_pass_edges_df))

    labeled_df = unresolved_df.join(components_df, "node", "left")
    labeled_df = labeled_df.withColumn("component", F.coalesce("component", "node"))
    cross_edges_df = _verify(
        find_candidate_pairs(labeled_df, method, first_only=False), shingles, method
    )
    return (
        components_df
        if cross_edges_df.isEmpty()
        else connected_components(components_df.union(cross_edges_df))
    )


def _pair_with_pivots(lists_df: DataFrame, method: OrderMinHash) -> DataFrame:
    """Pair each ``node`` with the pivot (``other``) of each of its candidate lists."""
    # The member with the highest reach / n has the fewest rare shingles, so it is the most central.
    reach_ratio = (F.col("reach") / F.col("n")).alias("share")
    centrality = F.struct(reach_ratio, F.xxhash64("node").alias("tie"), "node")
    aggregates = {
        "pivot": _MergeableAggregate(F.max, centrality),
        "shortest": _MergeableAggregate(F.min, "n"),
    }
    min_overlap = F.floor(method.overlap_share() * (F.col("n") + F.col("shortest")))
    pairs_df = (
        _with_salted_aggregates(lists_df, "list", aggregates)
        .filter(
            (F.col("reach") >= min_overlap) & (F.col("node") != F.col("pivot.node"))
        )
        .select("node", F.col("pivot.node").alias("other"))
    )
    return materialize(pairs_df.distinct(), "candidates")


def _find_unresolved_groups(
    members: DataFrame, edges_df: DataFrame, bitmaps_df: DataFrame
) -> DataFrame:
    """Assign members to a ``group`` by pivot and bitmap width, and return the unresolved groups.

    A group is unresolved if it has multiple members and at least one did not match the pivot.
    """
    matched_df = edges_df.withColumn("matched", F.lit(True))
    grouped_df = (
        members.join(matched_df, ["node", "other"], "left")
        .join(bitmaps_df, "node")
        .withColumn("group", F.concat_ws("/", "other", F.length("bitmap")))
        .select("group", "node", "n", "bitmap", F.isnull("matched").alias("is_stray"))
    )
    aggregates = {
        "strays": _MergeableAggregate(F.sum, F.col("is_stray").cast("long")),
        "mates": _MergeableAggregate(F.sum, F.lit(1)),
    }
    counted_df = _with_salted_aggregates(
        materialize(grouped_df, "bitmaps"), "group", aggregates
    )
    return materialize(counted_df.filter("strays > 0 AND mates > 1"), "contested")


def _verify(pairs: DataFrame, shingles: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the distinct (``node``, ``other``) pairs whose similarity meets the threshold."""

    def unpack_shingles(column: pa.Array) -> Iterator[np.ndarray]:
        data, offsets = arrays.get_utf8_bytes(column)
        return (
            data[start:stop].view("<u4") for start, stop in pairwise(offsets.tolist())
        )

    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = unpack_shingles(batch["shingles"])
            right = unpack_shingles(batch["theirs"])
            match_mask = pa.array(map(method.is_match, left, right), pa.bool_())
            yield batch.select(["node", "other"]).filter(match_mask)

    distinct_df = pairs.select("node", "other").distinct()
    joined_df = distinct_df.join(shingles, "node").join(
        shingles.toDF("other", "theirs"), "other"
    )
    return materialize(
        joined_df.mapInArrow(filter_matches, "node long, other long"), "links"
    )
