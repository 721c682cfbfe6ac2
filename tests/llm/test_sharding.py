from collections import defaultdict
from itertools import accumulate

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_documents_df,
    enumerate_texts,
    generate_text,
)
from txguard.llm.sharding import assign_shards, write_shards


def get_bytes_per_shard(rows) -> dict[int, int]:
    """Return the total bytes per shard, asserting that its slots are contiguous from 0."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_splits_hot_key_and_colocates_small_groups(spark):
    texts = [generate_text(seed, 5 + seed % 40) for seed in range(1500)] * 2 + [
        generate_text(1, 30)
    ] * 1500
    sharded_df = assign_shards(
        create_documents_df(spark, enumerate_texts(texts)), 7, "text"
    )
    rows = sharded_df.collect()
    sizes = get_bytes_per_shard(rows)
    assert sorted(sizes) == list(range(7))
    assert max(sizes.values()) <= 1.02 * sum(sizes.values()) / 7
    assert {row.text for row in rows if row.doc_id >= 3000} == {generate_text(1, 30)}
    assert len({(row.text, row.shard) for row in rows if row.doc_id < 3000}) == 1500
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_shards_are_ordered_by_key_regardless_of_partitioning(spark):
    docs = create_documents_df(
        spark, [(number**3, generate_text(number, 10)) for number in range(-300, 300)]
    )
    rows = assign_shards(docs, 5, key=F.col("doc_id")).orderBy("doc_id").collect()
    assignments = [(row.shard, row.slot) for row in rows]
    assert assignments == sorted(assignments) and len(get_bytes_per_shard(rows)) == 5
    coalesced_result = assign_shards(docs.coalesce(1), 5, key=F.col("doc_id"))
    assert coalesced_result.orderBy("doc_id").collect() == rows


def test_writes_edge_case_rows_exactly_once(spark, folder):
    write_shards(create_documents_df(spark, EDGE_CASE_ROWS), f"{folder}/shards", 3)
    rows = spark.read.parquet(f"{folder}/shards").collect()
    get_bytes_per_shard(rows)
    expected = (
        (i, len((text or "").encode()) + 16, text) for i, text in EDGE_CASE_ROWS
    )
    assert normalize_rows(row[:3] for row in rows) == normalize_rows(expected)


def test_assigns_shard_by_byte_midpoint_despite_column_name_conflicts(spark):
    rows = enumerate_texts([generate_text(seed, seed % 30) for seed in range(400)])
    sizes = [len(text.encode()) + 16 for _, text in rows]
    shard_ids = [
        int((end - size / 2) * (6 / sum(sizes)))
        for end, size in zip(accumulate(sizes), sizes)
    ]
    expected = [
        (n, sizes[n], "extra", shard, shard_ids[:n].count(shard))
        for n, shard in enumerate(shard_ids)
    ]
    passthrough_columns = "shard", "size", "row", "slot"
    sharded_df = assign_shards(
        create_documents_df(spark, rows), 6, *passthrough_columns, key=F.col("doc_id")
    )
    assert normalize_rows(sharded_df.collect()) == normalize_rows(expected)


def test_empty_table(spark):
    assert assign_shards(create_documents_df(spark, []), 40).collect() == []
