import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_documents_df,
    enumerate_texts,
    generate_text,
)
from txguard.llm import quality
from txguard.llm.corpus import read_documents

ZERO_WEIGHTS = np.zeros(1 << quality.BUCKET_BITS, np.float32)


def compute_reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference(spark):
    ngram = "a b c d e f g h"
    texts = [
        "x " * 8,
        "x " * 9,
        f"{ngram} {generate_text(1, 38)} {ngram}",
        f"{ngram} {generate_text(1, 37)} {ngram}",
    ]
    rows = EDGE_CASE_ROWS + enumerate_texts(
        [*texts, ngram, ngram, "#*$%&|<> l\r\nl\nl\r\n"]
    )
    result = quality.assess_quality(
        create_documents_df(spark, rows), ZERO_WEIGHTS
    ).drop("log_ratio", "kept")
    assert normalize_rows(result.collect()) == normalize_rows(
        (i, *compute_reference_metrics(text)) for i, text in rows
    )


def test_filter_drops_low_quality_and_preserves_unlabeled_clean_rows_and_columns(spark):
    clean_texts = [generate_text(seed) for seed in range(60)]
    low_quality_texts = [
        " | ".join(generate_text(seed).split()) for seed in range(60, 65)
    ]
    low_quality_texts += [
        "!! ".join(generate_text(seed).upper().split()) for seed in range(65, 70)
    ]
    docs = create_documents_df(
        spark,
        enumerate_texts(clean_texts + low_quality_texts)
        + [(98, None), (None, generate_text(99))],
    )
    trusted_df = create_documents_df(
        spark, [(i, "") for i in [*range(30), 0, None, 1000]]
    )
    filtered_df = quality.filter_by_quality(
        docs, quality.fit_log_ratios(docs, trusted_df, max_trusted=25)
    )
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} == {*range(60), None}


def test_accuracy_on_held_out_labels(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    log_ratios = quality.fit_log_ratios(
        docs, labels.filter("quality = 1 AND doc_id % 2 = 0")
    )
    scored_df = quality.assess_quality(docs, log_ratios).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    is_correct = (F.col("kept") == (F.col("quality") == 1)).cast("int")
    assert (
        scored_df.filter(~F.col("base_failed")).agg(F.avg(is_correct)).first()[0] > 0.98
    )


def test_handles_empty_trusted_set_and_empty_table(spark):
    empty_df = create_documents_df(spark, [])
    assert not quality.fit_log_ratios(
        create_documents_df(spark, enumerate_texts([generate_text(1)])), empty_df
    ).any()
    assert (
        quality.assess_quality(
            empty_df, quality.fit_log_ratios(empty_df, empty_df)
        ).collect()
        == []
    )
