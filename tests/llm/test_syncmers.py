import base64
from functools import reduce

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    enumerate_texts,
    generate_text,
)
from txguard.llm.syncmers import ANCHOR_DTYPE, Syncmers, fingerprint_documents

SYNCMERS = Syncmers()


def decode_anchors(fingerprint: str) -> list[tuple[int, int]]:
    anchors = np.frombuffer(base64.b64decode(fingerprint), ANCHOR_DTYPE)
    return list(zip(anchors["gap"].cumsum().tolist(), anchors["hash"].tolist()))


def reference_hash(symbols: list[int]) -> int:
    def mix_bits(value: int) -> int:
        value = (value ^ value >> 15) * 0x9E3779B1 % 2**32
        return value ^ value >> 13

    return mix_bits(
        reduce(lambda acc, x: (acc * 0x9E3779B1 + x) % 2**32, map(mix_bits, symbols))
    )


def plain_anchors(text: str) -> list[tuple[int, int]]:
    """Compute reference anchors by testing each k-mer against the closed syncmer definition."""
    k, s = SYNCMERS.k, SYNCMERS.s
    padded = [0] * (k - 1) + [ord(char) + 1 for char in text] + [0] * (k - 1)
    anchors = []
    for start in range(len(padded) - k + 1):
        kmer = padded[start : start + k]
        smer_hashes = [reference_hash(kmer[i : i + s]) for i in range(k - s + 1)]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append((start, reference_hash(kmer)))
    return anchors


def test_anchors_match_per_kmer_reference_across_text_lengths(spark):
    text = "é🙂\0 " + generate_text(1, 300)
    texts = [text[:length] for length in range(100)] + [text, "a" * 60, "\0" * 30]
    result = fingerprint_documents(
        create_documents_df(spark, enumerate_texts(texts))
    ).orderBy("doc_id")
    assert [decode_anchors(row.fingerprint) for row in result.collect()] == list(
        map(plain_anchors, texts)
    )


def test_anchors_have_expected_density_and_bounded_gaps(spark):
    text = "é🙂 " + generate_text(1, 300)
    k = SYNCMERS.k
    s = SYNCMERS.s
    row = fingerprint_documents(
        create_documents_df(spark, enumerate_texts([text]))
    ).first()
    positions = [position for position, _ in decode_anchors(row.fingerprint)]
    interior_positions = [
        position for position in positions if k - 1 <= position < len(text)
    ]
    assert np.diff(positions).max() <= k - s
    assert abs(len(interior_positions) / (len(text) - k + 1) - 2 / (k - s + 1)) < 0.02


def test_passages_stay_within_text_bounds(spark):
    texts = ["", "a", "a short one", generate_text(1)]
    fingerprint = SYNCMERS.fingerprint("text")
    comparison_df = create_documents_df(spark, enumerate_texts(texts)).select(
        "text", SYNCMERS.compare(fingerprint, fingerprint)
    )
    assert all(
        result.passages == [(0, 0, len(text))]
        for text, result in comparison_df.collect()
    )


def test_locates_shared_passages(spark):
    passage = generate_text(1, 80)
    prefix = generate_text(2, 30)
    pair_df = spark.createDataFrame(
        [(f"{prefix}|{passage}", f"{passage} {generate_text(3, 60)}")],
        "a string, b string",
    )
    fingerprints_df = pair_df.select(
        SYNCMERS.fingerprint("a").alias("a"), SYNCMERS.fingerprint("b").alias("b")
    )
    result, null_result = fingerprints_df.select(
        SYNCMERS.compare("a", "b"), SYNCMERS.compare("a", F.lit(None))
    ).first()
    (shared,) = result.passages
    assert shared.start - shared.other_start == len(prefix) + 1
    assert len(passage) - 2 * SYNCMERS.k < shared.length <= len(passage)
    assert 0.5 < result.likeness < 0.75 and null_result is None


def test_edited_short_text_is_more_similar_than_unrelated_text(spark):
    rows = []
    for length in range(4, 100):
        text = generate_text(length)[:length]
        unrelated_text = generate_text(1000 + length)[:length]
        prefix_length = length - length // 4
        rows.append(
            (
                text,
                text[:prefix_length] + "#" * (length - prefix_length),
                unrelated_text,
            )
        )
    texts_df = spark.createDataFrame(rows, "text string, edited string, other string")
    similarity_df = texts_df.select(
        SYNCMERS.compare_texts("text", "edited", "other")["likeness"]
    )
    assert all(
        1 > edited > unrelated for ((edited, unrelated),) in similarity_df.collect()
    )


def test_edge_case_texts_match_themselves_but_not_other_texts(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    comparison = SYNCMERS.compare_texts("text", "text", F.lit(generate_text(99)))
    rows = docs.select("text", SYNCMERS.fingerprint("text"), comparison).collect()
    assert all(
        result.likeness == [1, 0] and result.fingerprints[0] == fingerprint
        for _, fingerprint, result in rows
    )
    assert len({fingerprint for _, fingerprint, _ in rows}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []
