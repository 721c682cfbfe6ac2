"""Filter documents by count-based heuristics and a likelihood ratio against trusted documents.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023), with a fixed threshold in place of resampling. Features are byte trigrams, words and word
bigrams, hashed into a fixed number of buckets. Texts are scanned twice and never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.llm import arrays
from txguard.llm.corpus import make_text_udf, whole_text, expand_struct

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
REPEAT_WINDOW = 8
BUCKET_BITS = 16
# Added to a bucket's observed and expected trusted counts, so rare features score near zero.
SMOOTHING = 5.0

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


@dataclass(frozen=True)
class QualityRules:
    """Inclusive thresholds, all three of which a document must meet to be kept.

    The default ``min_log_ratio`` keeps a language whose share of the trusted set is one third
    lower than its share of the corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.45


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, max_trusted: int = 250_000
) -> np.ndarray:
    """Return each bucket's log probability ratio of trusted documents to all ``docs``.

    Raw counts cover every document. Target counts cover those whose ``doc_id`` is in
    ``trusted_ids``, sampled by hash to at most ``max_trusted`` IDs to bound the broadcast size.
    Null and duplicate trusted IDs are ignored. If there is no trusted text, every log ratio is 0.
    """
    distinct_ids = trusted_ids.select("doc_id").dropna().distinct()
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(trusted_ids.count(), 1)))
    sampled_ids = (
        distinct_ids.filter(sample_key < 2 * max_trusted)
        .orderBy(sample_key, "doc_id")
        .limit(max_trusted)
    )
    bucket_counts = (
        docs.select("doc_id", whole_text().alias("text"))
        .join(
            F.broadcast(sampled_ids.withColumn("trusted", F.lit(True))),
            "doc_id",
            "left",
        )
        .select("text", F.col("trusted").isNotNull().alias("trusted"))
        .mapInArrow(_count_buckets, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    buckets, raw_counts, target_counts = (
        column.to_numpy() for column in bucket_counts.columns
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(1 << BUCKET_BITS, np.float32)
    log_ratios[buckets] = np.log(
        (target_counts + SMOOTHING) / (expected_counts + SMOOTHING)
    )
    return log_ratios


def assess_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's count metrics, mean ``log_ratio`` per feature and pass/fail flags.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated 8-gram. ``base_failed`` is true if the count-based rules
    alone reject the document. A null or empty text has zero counts and is not ``kept``.
    """
    metrics_df = expand_struct(docs, _compute_metrics(log_ratios))
    base_failed, is_kept = _evaluate_rules(F.struct("*"), rules)
    return metrics_df.select(
        "*", base_failed.alias("base_failed"), is_kept.alias("kept")
    )


def filter_by_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that ``assess_quality`` marks as ``kept``, with all columns."""
    _, is_kept = _evaluate_rules(_compute_metrics(log_ratios), rules)
    return docs.filter(is_kept)


def _evaluate_rules(metrics: Column, rules: QualityRules) -> tuple[Column, Column]:
    num_words = metrics["n_words"]
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * num_words
    )
    base_failed = (num_words < rules.min_words) | is_repetitive
    return base_failed, ~base_failed & (metrics["log_ratio"] >= rules.min_log_ratio)


def _compute_metrics(log_ratios: np.ndarray) -> Column:
    def compute_block_metrics(texts: pa.Array) -> pa.Array:
        data, offsets = arrays.get_utf8_bytes(texts)
        words = arrays.split_words(texts)
        features = _extract_features(texts, words)
        log_ratio_sum = sum(
            arrays.segment_sum(log_ratios[buckets], feature_offsets, np.float64)
            for buckets, feature_offsets in features
        )
        num_features = sum(np.diff(feature_offsets) for _, feature_offsets in features)
        num_whitespace = arrays.segment_sum(_is_in(data, WHITE_SPACE), offsets)
        return arrays.make_struct_array(
            n_words=np.diff(words.offsets),
            word_chars=pc.utf8_length(texts).to_numpy() - num_whitespace,
            n_symbols=arrays.segment_sum(_is_in(data, SYMBOLS), offsets),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=_count_repeated_words(words),
            log_ratio=log_ratio_sum / np.maximum(num_features, 1),
        )

    return make_text_udf(_METRICS_SCHEMA, lambda: compute_block_metrics)("text")


def _extract_features(
    texts: pa.Array, words: arrays.EncodedWords
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return hash buckets and per-text offsets for byte trigrams, words and word bigrams."""
    data, offsets = arrays.get_utf8_bytes(texts)
    trigrams = data.astype(np.uint64)
    for shift in (1, 2):
        trigrams <<= np.uint64(8)
        trigrams |= arrays.shift_within_segments(data, offsets, shift)
    trigrams *= arrays.HASH_MULTIPLIER
    unigrams = words.hashes()
    bigrams = arrays.hash_windows(unigrams, words.offsets, 2)
    hashed_features = [
        (trigrams, offsets),
        (unigrams, words.offsets),
        (bigrams, words.offsets),
    ]
    return [
        ((h >> np.uint64(64 - BUCKET_BITS)).view(np.int64), feature_offsets)
        for h, feature_offsets in hashed_features
    ]


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    other_counts, target_counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for counts, mask in (
            (target_counts, batch["trusted"]),
            (other_counts, pc.invert(batch["trusted"])),
        ):
            for texts in arrays.blocks(batch["text"].filter(mask)):
                for buckets, _ in _extract_features(texts, arrays.split_words(texts)):
                    counts += np.bincount(buckets, minlength=len(counts))
    used_buckets = np.flatnonzero(other_counts + target_counts)
    yield pa.record_batch(
        {
            "bucket": used_buckets,
            "raw": (other_counts + target_counts)[used_buckets],
            "target": target_counts[used_buckets],
        }
    )


def _is_in(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == value for value in byte_values])


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    text_ids = arrays.offsets_to_segment_ids(
        arrays.lengths_to_offsets(pc.list_value_length(lines_per_text).to_numpy())
    )
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = np.sort(
        (text_ids << 32 | lines.dictionary_encode().indices.to_numpy())[has_word]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: arrays.EncodedWords) -> np.ndarray:
    text_word_hashes = arrays.mix64(
        arrays.offsets_to_segment_ids(words.offsets) << 32 | words.codes
    )
    window_hashes = arrays.hash_windows(text_word_hashes, words.offsets, REPEAT_WINDOW)
    # Windows that overrun the end of a text each have a different padding length, so none repeats.
    order = np.argsort(window_hashes)
    is_duplicate = window_hashes[order[1:]] == window_hashes[order[:-1]]
    is_repeat_start = np.zeros(len(window_hashes), bool)
    is_repeat_start[order[1:][is_duplicate]] = is_repeat_start[
        order[:-1][is_duplicate]
    ] = True
    coverage_masks = [
        arrays.shift_within_segments(is_repeat_start, words.offsets, -lag)
        for lag in range(REPEAT_WINDOW)
    ]
    return arrays.segment_sum(np.logical_or.reduce(coverage_masks), words.offsets)
