"""Detect and redact personally identifiable information (PII) using weak supervision.

High-recall patterns generate candidate spans, which regex, gazetteer and context labelers vote on.
Vote patterns are counted across the corpus, and expectation-maximisation estimates each labeler's
reliability from those counts. The resulting soft labels train a logistic span classifier that also
uses the span's tokens and their context. A name identified in one part of the corpus can therefore
be detected elsewhere, even where every labeler abstains. Document text is never shuffled.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.llm import arrays
from txguard.llm.corpus import make_text_udf, whole_text
from txguard.llm.learning import fit_label_model, fit_sparse_logistic, sigmoid
from txguard.llm.pii_labelers import CONTEXT_CHARS, KINDS, LABELERS, PiiKind
from txguard.llm.spans import ARROW_SPANS_TYPE, SPANS_SCHEMA, Span, redact
from txguard.sources.scratch import materialize, temporary_tables

_ANY_HINT_PATTERN = "|".join(kind.hint for kind in KINDS)
_KIND_INDEX = {kind.name: index for index, kind in enumerate(KINDS)}
_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]")
_CANDIDATES_SCHEMA = "kind string, votes array<long>, words array<long>"
_SOFT_LABELS_SCHEMA = "kind string, votes array<long>, truth double, rate double"

# Feature layout: index 0 for abstentions, two features per kind and vote, then hashed word features.
_NUM_VOTES = len(LABELERS) + 1
_NUM_VOTE_FEATURES = 1 + 2 * _NUM_VOTES * len(KINDS)
_NUM_WORD_FEATURES = 1 << 20
# Number of leading word features that describe the span itself; the rest describe its context.
_NUM_SPAN_FEATURES = 4
_VOTE_PENALTY, _WORD_PENALTY = 0.001, 0.5
# Log-odds of a span with no supporting evidence.
_BIAS = -3.0
_PRIOR_VOTES = 20


@dataclass(frozen=True)
class PiiModel:
    """Fitted PII model holding per-kind labeler reliabilities and classifier feature weights.

    A kind with no candidates in the training corpus adds no spans unless its threshold is 0.
    """

    reliabilities: dict[str, dict[str, float]]
    weights: np.ndarray
    thresholds: dict[str, float]

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row_index, text, kind, span in _find_candidates(texts):
            if (
                span.base
                or self.probability(text, kind, span) >= self.thresholds[kind.name]
            ):
                spans_by_row[row_index].append(span)
        return spans_by_row

    def probability(self, text: str, kind: PiiKind, span: Span) -> float:
        features = _vote_features(kind.name, kind.votes(text, span)) + _word_features(
            text, span
        )
        return sigmoid(_BIAS + self.weights[features].sum())


def fit_pii_model(
    docs_df: DataFrame,
    thresholds: dict[str, float] | None = None,
    max_examples: int = 100_000,
) -> PiiModel:
    """Estimate labeler reliabilities from all candidates in ``docs_df`` and train the classifier.

    The classifier is trained on up to roughly ``max_examples`` distinct candidates, sampled by
    hash with an equal quota per vote pattern. ``thresholds`` overrides, per kind, the minimum
    probability for adding a span. If there are no candidates, the model detects only base spans
    and credentials.
    """
    spark = docs_df.sparkSession
    thresholds = {kind.name: kind.threshold for kind in KINDS} | (thresholds or {})
    candidates_df = docs_df.select(whole_text().alias("text")).mapInArrow(
        _featurize_candidates, _CANDIDATES_SCHEMA
    )
    with temporary_tables(spark):
        distinct_df = materialize(
            candidates_df.groupBy("kind", "votes", "words").count(), "pii-candidates"
        )
        pattern_counts_df = distinct_df.groupBy("kind", "votes").agg(
            F.sum("count"), F.count("*")
        )
        vote_patterns = sorted(pattern_counts_df.collect())
        if not vote_patterns:
            return PiiModel(
                {},
                np.zeros(_NUM_VOTE_FEATURES + _NUM_WORD_FEATURES, np.float32),
                thresholds,
            )
        reliabilities, label_rows, quota = {}, [], max_examples / len(vote_patterns)
        for kind in {row.kind for row in vote_patterns}:
            kinds, votes, total_counts, distinct_counts = zip(
                *(row for row in vote_patterns if row.kind == kind)
            )
            reliability, soft_labels = _fit_label_model(
                np.array(votes, float), np.array(total_counts, float)
            )
            reliabilities[kind] = dict(zip(LABELERS, reliability.tolist()))
            label_rows += zip(
                kinds,
                votes,
                soft_labels.tolist(),
                (quota / count for count in distinct_counts),
            )
        # Safe to broadcast: six labelers with three possible votes each bound the pattern count.
        soft_labels_df = spark.createDataFrame(label_rows, _SOFT_LABELS_SCHEMA)
        uniform_hash = F.pmod(F.xxhash64("words"), F.lit(1 << 52)) / (1 << 52)
        sampled_df = distinct_df.join(
            F.broadcast(soft_labels_df), ["kind", "votes"]
        ).filter(uniform_hash < F.col("rate"))
        examples = (
            sampled_df.select("kind", "votes", "words", "truth").toArrow().to_pydict()
        )
    return PiiModel(
        reliabilities, _fit_classifier(sorted(zip(*examples.values()))), thresholds
    )


def find_pii(docs_df: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and ``spans``, ordered by kind then start. Null or empty text has no spans."""
    spans_udf = make_text_udf(
        SPANS_SCHEMA,
        lambda: lambda texts: pa.array(model.spans(texts), ARROW_SPANS_TYPE),
    )
    return docs_df.select("doc_id", spans_udf("text").alias("spans"))


def redact_pii(docs_df: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span with ``[KIND]``, keeping all rows and columns. Null text stays null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, model.spans(texts))
        return pa.array(
            [
                redact(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ],
            "str",
        )

    return docs_df.withColumn(
        "text",
        F.coalesce(make_text_udf("string", lambda: redact_batch)("text"), "text"),
    )


def _find_candidates(texts: pa.Array) -> Iterator[tuple[int, str, PiiKind, Span]]:
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, _ANY_HINT_PATTERN))
    prefiltered_texts = texts.take(row_indices)
    strings = prefiltered_texts.to_pylist()
    for kind in KINDS:
        for index in np.flatnonzero(
            pc.match_substring_regex(prefiltered_texts, kind.hint)
        ):
            for span in kind.candidates(strings[index]):
                yield row_indices[index], strings[index], kind, span


def _featurize_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in arrays.blocks(batch["text"])):
        rows = [
            (kind.name, kind.votes(text, span), _word_features(text, span))
            for _, text, kind, span in _find_candidates(block)
        ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), ["kind", "votes", "words"])


def _fit_label_model(
    votes: np.ndarray, pattern_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the label model, adding each labeler's non-overlapping votes to its prior strength.

    Most votes overlap with no other vote and so carry no evidence about reliability. Without this
    adjustment, a few conflicts in a large corpus would drive a labeler's reliability down to chance.
    """
    has_vote = votes != 0
    non_overlap_counts = (pattern_counts * (has_vote.sum(axis=1) == 1)) @ has_vote
    return fit_label_model(
        votes, pattern_counts, strength=_PRIOR_VOTES + non_overlap_counts
    )


def _vote_features(kind: str, votes: Sequence[int]) -> list[int]:
    """Return one feature index per labeler vote, plus one for whether any vote is positive."""
    kind_offset = 1 + 2 * _NUM_VOTES * _KIND_INDEX[kind]
    indexed_votes = enumerate([*votes, 1 in votes])
    return [
        kind_offset + 2 * labeler + (vote > 0) if vote else 0
        for labeler, vote in indexed_votes
    ]


def _word_features(text: str, span: Span) -> list[int]:
    """Return hashed features for the span's full value (always first), its edges and its context."""
    value = text[span.start : span.end]
    tokens = _TOKEN_PATTERN.findall(value)
    left_tokens = _TOKEN_PATTERN.findall(
        text[max(span.start - CONTEXT_CHARS, 0) : span.start].lower()
    )
    right_tokens = _TOKEN_PATTERN.findall(
        text[span.end : span.end + CONTEXT_CHARS].lower()
    )
    parts = (
        [value],
        tokens[:1],
        tokens[-1:],
        [value[-3:]],
        left_tokens[-1:],
        left_tokens[-2:],
        right_tokens[:1],
    )
    feature_names = (
        f"{span.kind} {index} {' '.join(part)}" for index, part in enumerate(parts)
    )
    return [
        _NUM_VOTE_FEATURES + zlib.crc32(name.encode()) % _NUM_WORD_FEATURES
        for name in feature_names
    ]


def _fit_classifier(examples: list[tuple]) -> np.ndarray:
    """Fit classifier weights from ``(kind, votes, word features, soft label)`` examples.

    A candidate with no votes gets the mean soft label of voted candidates with the same value, or
    0 if there are none. A candidate with a positive vote is split into two examples, one with its
    vote and context features and one with its span features, so that the span features become
    predictive without the votes.
    """
    kinds, votes, word_features, soft_labels = zip(*examples)
    vote_features = np.array(list(map(_vote_features, kinds, votes)))
    votes = np.array(votes)
    word_features = np.array(word_features)
    soft_labels = np.array(soft_labels)
    has_vote = votes.any(axis=1)
    has_positive = (votes > 0).any(axis=1)
    _, value_ids = np.unique(word_features[:, 0], return_inverse=True)
    mean_by_value = np.bincount(value_ids, soft_labels * has_vote) / np.maximum(
        np.bincount(value_ids, has_vote), 1
    )
    soft_labels = np.where(has_vote, soft_labels, mean_by_value[value_ids])
    combined = np.hstack([word_features, vote_features])
    span_mask = np.arange(combined.shape[1]) < _NUM_SPAN_FEATURES
    features = np.vstack(
        [
            combined[~has_positive],
            combined[has_positive] * ~span_mask,
            combined[has_positive] * span_mask,
        ]
    )
    targets = np.concatenate(
        [
            soft_labels[~has_positive],
            soft_labels[has_positive],
            soft_labels[has_positive],
        ]
    )
    penalties = np.repeat(
        [_VOTE_PENALTY, _WORD_PENALTY], [_NUM_VOTE_FEATURES, _NUM_WORD_FEATURES]
    )
    return fit_sparse_logistic(features, targets, penalties, _BIAS)
