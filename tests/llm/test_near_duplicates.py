import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_documents_df,
    edited,
    enumerate_texts,
    generate_text,
)
from txguard.llm import bitmap_filter, near_duplicates
from txguard.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from txguard.llm.order_minhash import OrderMinHash, banded_lcs_length


def reference_lcs_length(left, right) -> int:
    """Compute the LCS length from the full dynamic programming table, one row at a time."""
    right, row = np.asarray(right), np.zeros(len(right) + 1, int)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row[-1]


def cluster_by_brute_force(texts: list[str]) -> list[int]:
    words = [[word.lower().strip(".") for word in text.split()] for text in texts]
    shingles = [
        [hash(tuple(w[i : i + 5])) for i in range(max(len(w) - 4, 1))] for w in words
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        if labels[i] != labels[j] and len(set(left) & set(right)) > len(set(left)) / 2:
            lcs_length = reference_lcs_length(left, right)
            if 5 * lcs_length >= 4 * (len(left) + len(right) - lcs_length):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(1, 900), st.sampled_from([2, 30, 1000]))
def test_banded_lcs_matches_full_alignment(seed, length, alphabet_size):
    rng = np.random.default_rng(seed)
    left = rng.integers(alphabet_size, size=length)
    edit_size = rng.integers(length // 4 + 1)
    delete_start = rng.integers(length)
    right = np.concatenate(
        [
            rng.integers(alphabet_size, size=edit_size + 1),
            left[:delete_start],
            left[delete_start + edit_size // 2 :],
        ]
    )
    lcs_length = reference_lcs_length(left, right)
    assert (
        banded_lcs_length(left, right, 2000)
        == lcs_length
        >= banded_lcs_length(left, right, 9)
    )
    expected = 5 * lcs_length >= 4 * (len(left) + len(right) - lcs_length)
    assert (
        OrderMinHash().is_match(left, right)
        == OrderMinHash().is_match(right, left)
        == expected
    )


def test_sketches_are_order_sensitive():
    words = generate_text(1, 400).split()
    blocks = [" ".join(words[i : i + 50]) for i in range(0, 400, 50)]
    texts = [
        " ".join(blocks),
        edited(" ".join(blocks), 7, 0),
        " ".join(reversed(blocks)),
    ]
    sketches = OrderMinHash(bands=64).sketch(pa.array(texts)).to_pylist()
    original_keys, edited_keys, reordered_keys = (
        set(sketch["keys"]) for sketch in sketches
    )
    assert (
        len(original_keys & edited_keys) > 20
        and len(original_keys & reordered_keys) < 5
    )


@pytest.mark.parametrize("crowded", [3, 1000])
def test_clusters_match_brute_force(spark, crowded):
    rng = random.Random(4)
    base_text = generate_text(0, 150)
    shared_prefix = generate_text(1, 120)
    texts = [edited(base_text, rng.randint(0, 6), seed) for seed in range(50)]
    texts += [
        f"{shared_prefix} {generate_text(seed, rng.randint(8, 40))}"
        for seed in range(100, 140)
    ]
    texts += [generate_text(seed) for seed in range(200, 220)] + [
        generate_text(300)
    ] * 30
    for step in range(12):
        texts.append(edited(texts[-1], 2, 500 + step))
    actual = find_near_duplicates(
        create_documents_df(spark, enumerate_texts(texts)), crowded=crowded
    ).collect()
    labels = cluster_by_brute_force(texts)
    assert sorted(map(tuple, actual)) == [
        (i, label, labels.count(label)) for i, label in enumerate(labels)
    ]


def test_bitmap_filter_has_no_false_negatives_across_tiles_and_widths(
    spark, monkeypatch
):
    monkeypatch.setattr(bitmap_filter, "TILE_ROWS", 7)
    rng = random.Random(5)
    words = generate_text(0, 145).split()
    # The bitmap width increases above 128 shingles.
    prefixes = [" ".join(words[: rng.randint(120, 145)]) for _ in range(90)]
    texts = [edited(text, 2 + seed % 2, seed) for seed, text in enumerate(prefixes)]
    actual_df = find_near_duplicates(
        create_documents_df(spark, enumerate_texts(texts)), crowded=3
    ).sort("doc_id")
    labels = cluster_by_brute_force(texts)
    assert [row.class_id for row in actual_df.collect()] == labels and 10 < len(
        set(labels)
    ) < 85


def test_documents_just_below_similarity_threshold_need_few_alignments(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    texts = [edited(generate_text(0, 300), 5, seed) for seed in range(600)]
    assert find_near_duplicates(
        create_documents_df(spark, enumerate_texts(texts))
    ).count() == len(texts)
    assert sum(pair_counts) < 20 * len(texts)


def test_handles_edge_case_rows(spark):
    docs = create_documents_df(
        spark,
        EDGE_CASE_ROWS + [(10, edited(generate_text(8, 60_000), 300, 1)), (11, "ONE!")],
    )
    expected = [
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
        (None, 1, 4),
        (4, 4, 2),
        (11, 4, 2),
        (5, 5, 3),
    ]
    expected += [
        (5, 5, 3),
        (6, 5, 3),
        (5, 5, 1),
        (None, None, 1),
        (-7, -7, 1),
        (8, 8, 2),
        (10, 8, 2),
        (9, 9, 1),
    ]
    assert normalize_rows(find_near_duplicates(docs).collect()) == normalize_rows(
        expected
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert normalize_rows(deduplicated_df.select("doc_id").collect()) == normalize_rows(
        (i,) for i in (1, 4, 5, 5, None, -7, 8, 9)
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
