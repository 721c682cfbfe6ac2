import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_documents_df,
    enumerate_texts,
    generate_text,
)
from txguard.llm.pseudo_likelihood import (
    ModelSettings,
    WindowNetwork,
    score_documents,
    train_masked_model,
)

SMALL_MODEL_SETTINGS = ModelSettings(
    hidden=16, frequent_words=20, phases=2, learning_rate=0.03
)


def generate_word_pair_texts(seed: int) -> list[str]:
    """Generate a word sequence in which each ``a<n>`` is followed by the matching ``b<n>``."""
    rng = random.Random(seed)
    return [f"{letter}{n}" for n in rng.choices(range(8), k=150) for letter in "ab"]


def test_gradient_matches_finite_differences():
    network = WindowNetwork.untrained(
        SMALL_MODEL_SETTINGS, np.ones(SMALL_MODEL_SETTINGS.classes)
    )
    targets = np.random.default_rng(0).integers(SMALL_MODEL_SETTINGS.classes, size=40)
    contexts = network.contexts(targets, np.array([0, 25, 40]))
    gradient = network.gradient(contexts, targets)

    def compute_loss(step: float) -> float:
        perturbed = WindowNetwork(
            SMALL_MODEL_SETTINGS, network.parameters + step * gradient
        )
        return -perturbed.log_probabilities(contexts, targets).astype(float).mean()

    assert (compute_loss(0.01) - compute_loss(-0.01)) / 0.02 == pytest.approx(
        gradient @ gradient, rel=0.02
    )


@pytest.mark.parametrize("hidden", [15, 16])
def test_gradient_of_hashed_embeddings_matches_finite_differences(hidden):
    settings = ModelSettings(hidden=hidden, word_buckets=7)
    rng = np.random.default_rng(0)
    network = WindowNetwork.untrained(settings, np.ones(settings.classes))
    targets = rng.integers(settings.classes, size=40)
    hashes = rng.integers(-9, 9, 40)
    contexts = network.contexts(targets, np.array([0, 25, 40]), hashes)
    gradient = network.gradient(contexts, targets)
    gradient[network.hashed.size :] = 0

    def compute_loss(step: float) -> float:
        perturbed = WindowNetwork(settings, network.parameters + step * gradient)
        return -perturbed.log_probabilities(contexts, targets).astype(float).mean()

    assert (compute_loss(0.05) - compute_loss(-0.05)) / 0.1 == pytest.approx(
        gradient @ gradient, rel=0.02
    )
    assert gradient.any()


def test_predicts_held_out_words_from_bidirectional_context(spark):
    model = train_masked_model(
        create_documents_df(
            spark,
            enumerate_texts(
                [" ".join(generate_word_pair_texts(s)) for s in range(1200)]
            ),
        ),
        SMALL_MODEL_SETTINGS,
    )
    shuffled_words = random.Random(0).sample(generate_word_pair_texts(5000), 300)
    held_out_df = create_documents_df(
        spark,
        enumerate_texts(
            [" ".join(generate_word_pair_texts(5000)), " ".join(shuffled_words)]
        ),
    )
    original, shuffled = score_documents(held_out_df, model).orderBy("doc_id").collect()
    # With left context only, every other word has eight equally likely values, so the best
    # possible perplexity would be 2.8.
    assert original.pseudo_perplexity < 1.3 and shuffled.pseudo_perplexity > 16


def test_context_predicts_words_without_dedicated_class(spark):
    """All words have the same word shape; the first words of the pairs differ only by stem."""
    word_pairs = [
        (f"{stem}ing", f"{prefix}{suffix}")
        for stem, suffix in zip(
            ("walk", "read", "cook", "sing"), ("ab", "cd", "ef", "gh")
        )
        for prefix in "xy"
    ]
    rng = random.Random(0)
    texts = [
        " ".join(map(" ".join, rng.choices(word_pairs, k=150))) for _ in range(1201)
    ]
    model = train_masked_model(
        create_documents_df(spark, enumerate_texts(texts[1:])),
        ModelSettings(frequent_words=0),
    )
    shuffled_words = texts[0].split()
    shuffled_words[::2] = rng.sample(shuffled_words[::2], 150)
    held_out_df = create_documents_df(
        spark, enumerate_texts([texts[0], " ".join(shuffled_words)])
    )
    original, shuffled = score_documents(held_out_df, model).orderBy("doc_id").collect()
    assert shuffled.pseudo_perplexity > 1.5 * original.pseudo_perplexity


def test_word_probabilities_sum_to_at_most_one(spark):
    words = [f"w{n}" for n in range(60)]
    corpus = create_documents_df(
        spark, enumerate_texts([" ".join(words[:n]) for n in range(61)])
    )
    model = train_masked_model(
        corpus, ModelSettings(frequent_words=5, lexicon_words=30, phases=1)
    )
    scores = score_documents(
        create_documents_df(spark, enumerate_texts([*words, "unseen9"])), model
    ).collect()
    assert 0.97 < sum(math.exp(row.log_likelihood) for row in scores) <= 1


def test_out_of_lexicon_words_retain_their_counts(spark):
    counts = {f"w{n}ed": n for n in range(1, 41)}
    corpus = create_documents_df(
        spark, enumerate_texts([" ".join([word] * n) for word, n in counts.items()])
    )
    mixed_text = "w1ed w2ed w2ed w9ed w40ed w0ed"
    eval_df = create_documents_df(
        spark,
        [
            *enumerate_texts(list(counts)),
            (None, mixed_text),
            (None, mixed_text),
            (0, "w3ed"),
        ],
    )
    scores = {}
    for lexicon_size in (12, 100):
        settings = ModelSettings(frequent_words=2, lexicon_words=lexicon_size, phases=0)
        model = train_masked_model(corpus, settings)
        assert len(model.lexicon.hashes) == min(lexicon_size, len(counts))
        rows = (
            score_documents(eval_df, model)
            .orderBy("doc_id", "log_likelihood")
            .collect()
        )
        scores[lexicon_size] = [row.log_likelihood for row in rows]
    assert scores[12] == pytest.approx(scores[100], abs=1e-5) and len(scores[12]) == 43
    _, _, w1_score, w3_score, w2_score, *_ = scores[12]
    assert [
        math.exp(w2_score - w1_score),
        math.exp(w3_score - w1_score),
    ] == pytest.approx([2, 3], rel=1e-4)


def test_model_is_independent_of_partitioning(spark):
    docs = create_documents_df(
        spark,
        enumerate_texts([generate_text(seed) for seed in range(600)])
        + EDGE_CASE_ROWS[:-2],
    )
    settings = replace(SMALL_MODEL_SETTINGS, shard_words=2000)
    eval_df = docs.filter("doc_id < 50")
    repartitioned_dfs = (
        docs.repartition(1),
        docs.repartition(8),
        docs.repartitionByRange(32, "text"),
    )
    baseline, *other_models = (
        train_masked_model(df, settings) for df in repartitioned_dfs
    )
    assert all(
        np.array_equal(baseline.parameters, model.parameters) for model in other_models
    )
    single_partition_scores, multi_partition_scores = (
        sorted(
            row.log_likelihood
            for row in score_documents(eval_df.repartition(n), baseline).collect()
        )
        for n in (1, 8)
    )
    assert single_partition_scores == pytest.approx(multi_partition_scores, rel=1e-6)


def test_scores_match_per_word_reference(spark):
    texts = [generate_text(seed, 1 + seed % 40) for seed in range(200)]
    docs = create_documents_df(spark, enumerate_texts(texts))
    model = train_masked_model(docs, replace(SMALL_MODEL_SETTINGS, lexicon_words=100))
    network = WindowNetwork(SMALL_MODEL_SETTINGS, model.parameters)
    word_counts = Counter(" ".join(texts).split())
    bucket_embeddings = network.hashed.reshape(
        4, SMALL_MODEL_SETTINGS.word_buckets + 1, -1
    )
    class_embeddings = network.embeddings[len(network.hashed) :].reshape(
        4, SMALL_MODEL_SETTINGS.classes + 1, -1
    )

    def compute_reference_score(words: list[str]) -> float:
        hashes, classes, _ = model.lexicon.look_up(pa.array(words))
        total = 0.0
        for i, word in enumerate(words):
            hidden = np.zeros(SMALL_MODEL_SETTINGS.hidden)
            for slot, neighbor in enumerate((i - 2, i - 1, i + 1, i + 2)):
                in_bounds = 0 <= neighbor < len(words)
                hidden += bucket_embeddings[
                    slot,
                    (
                        hashes[neighbor] % SMALL_MODEL_SETTINGS.word_buckets
                        if in_bounds
                        else -1
                    ),
                ]
                hidden += class_embeddings[slot, classes[neighbor] if in_bounds else -1]
            exp_logits = np.exp(network.readout @ np.maximum(hidden, 0) + network.bias)
            within_class_prob = (
                word_counts[word] / model.lexicon.class_counts[classes[i]]
            )
            total += math.log(
                exp_logits[classes[i]] / exp_logits.sum() * within_class_prob
            )
        return total

    scores = [
        row.log_likelihood
        for row in score_documents(docs, model).sort("doc_id").collect()
    ]
    assert scores == pytest.approx(
        [compute_reference_score(text.split()) for text in texts], rel=1e-5
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    empty_df = create_documents_df(spark, [])
    for model in (
        train_masked_model(docs, SMALL_MODEL_SETTINGS),
        train_masked_model(empty_df, SMALL_MODEL_SETTINGS),
    ):
        rows = score_documents(docs, model).collect()
        assert normalize_rows(row[:2] for row in rows) == normalize_rows(
            (i, len((t or "").encode().split())) for i, t in EDGE_CASE_ROWS
        )
        for row in rows:
            assert (
                -math.inf < row.log_likelihood < 0
                if row.n_tokens
                else row[2:] == (0, None)
            )
    assert score_documents(empty_df, model).collect() == []
