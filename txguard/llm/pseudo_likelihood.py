"""Score documents by masked pseudo-likelihood using a small network trained on the corpus.

The network predicts each word from a context window on both sides. Its output is factored as in
class-based language models (Brown et al., 1992): the network predicts the word's class, and corpus
counts give the word's probability within that class. Each frequent word has its own class; other
words are grouped by shape and suffix frequency. The input combines a hashed word embedding with a
class embedding, so the network can distinguish words in the same class.

Counting, training and scoring each process every word of every document. Training uses local SGD
with model averaging. A row's hash determines its phase, its shard and its order within the shard.
In each phase, all shards start from the same parameters and their deltas are summed as fixed-point
integers. The model is therefore independent of partitioning, row order and cluster size.

Word counts are exact. Counts for the most frequent words are shipped to every task; the rest stay
in a table that is joined to each document's remaining words. Training shuffles four bytes per word.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.llm import arrays
from txguard.llm.corpus import make_text_udf, whole_text
from txguard.llm.learning import Adam
from txguard.session import get_parallelism
from txguard.sources.scratch import materialize, temporary_tables

# A word shape combines the first character type (3), last character type (4) and an ASCII flag (2).
NUM_WORD_SHAPES = 24
# A suffix bucket combines the word shape with a hash of the last two characters.
_NUM_SUFFIX_BUCKETS = NUM_WORD_SHAPES * 4096

_BATCH_WORDS = 1024
_CHUNK_PARAMETERS = 1024
_SHARDS_PER_TASK = 32
_DELTA_SCALE = 2.0**-16
_DELTAS_SCHEMA = "first long, chunk binary"
_REMEMBERED_VISITS = 100
_COUNT_BLOCK_BYTES = 4 << 20
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, partial double, unlisted array<struct<word long, times long>>"
)


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    ``lexicon_words`` limits the number of word counts shipped to tasks and does not affect scores.
    ``shard_words`` is the approximate maximum number of words per shard. Larger shards learn more
    but reduce parallelism.
    """

    window: int = 2
    hidden: int = 24
    frequent_words: int = 104
    ending_classes: int = 48
    word_buckets: int = 8192
    lexicon_words: int = 500_000
    phases: int = 4
    shard_words: int = 1_000_000
    learning_rate: float = 0.01
    seed: int = 0

    @property
    def classes(self) -> int:
        return NUM_WORD_SHAPES + self.frequent_words + self.ending_classes


@dataclass(frozen=True)
class Lexicon:
    """Classes and log counts of the most frequent words, indexed by their sorted ``hashes``.

    Words outside the lexicon fall back to the class of their suffix bucket.
    """

    hashes: np.ndarray
    classes: np.ndarray
    log_counts: np.ndarray
    class_by_ending: np.ndarray
    class_counts: np.ndarray

    def look_up(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's hash, class and log count (NaN if the word is not in the lexicon)."""
        hashes = arrays.hash_strings(vocabulary).view(np.int64)
        classes = self.class_by_ending[_suffix_buckets(vocabulary)]
        log_counts = np.full(len(hashes), np.nan)
        if len(self.hashes):
            order = np.argsort(hashes)
            lexicon_index = np.searchsorted(self.hashes[:-1], hashes[order])
            found = self.hashes[lexicon_index] == hashes[order]
            vocab_index = order[found]
            lexicon_index = lexicon_index[found]
            classes[vocab_index], log_counts[vocab_index] = (
                self.classes[lexicon_index],
                self.log_counts[lexicon_index],
            )
        return hashes, classes, log_counts


class WindowNetwork:
    """A network that sums two embeddings per context position, then applies ReLU and a softmax layer.

    One embedding is for the word's class and the other for its hash bucket. All ``parameters`` are
    stored in a flat vector, ``hashed`` embeddings first, so they can be averaged in one operation.
    """

    def __init__(self, settings: ModelSettings, parameters: np.ndarray) -> None:
        self.settings = settings
        self.parameters = parameters.astype(np.float32)
        self.embeddings, self.readout, self.bias = self._views(self.parameters)
        self.hashed = self.embeddings[
            : 2 * settings.window * (settings.word_buckets + 1)
        ]

    @classmethod
    def untrained(
        cls, settings: ModelSettings, class_counts: np.ndarray
    ) -> "WindowNetwork":
        hashed_embeddings = np.zeros(
            2 * settings.window * (settings.word_buckets + 1) * settings.hidden
        )
        num_rows = 2 * settings.window * (settings.classes + 1) + settings.classes
        weights = np.random.default_rng(settings.seed).normal(
            0, 0.1, num_rows * settings.hidden
        )
        # No word maps to an empty class, so give it a near-zero prior.
        priors = np.maximum(class_counts, 1e-6)
        return cls(
            settings,
            np.concatenate([hashed_embeddings, weights, np.log(priors / priors.sum())]),
        )

    def _views(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        num_classes = self.settings.classes
        matrix = vector[:-num_classes].reshape(-1, self.settings.hidden)
        return matrix[:-num_classes], matrix[-num_classes:], vector[-num_classes:]

    def contexts(
        self, classes: np.ndarray, offsets: np.ndarray, hashes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return embedding row indices for each context position and word.

        Indices for ``hashes``, if given, come before those for ``classes``. Positions outside the
        text map to dedicated padding rows.
        """
        window = self.settings.window
        num_buckets = self.settings.word_buckets
        shifts = [shift for shift in range(-window, window + 1) if shift]

        def get_embedding_indices(
            ids: np.ndarray, pad_id: int, base_row: int
        ) -> list[np.ndarray]:
            ids = ids.astype(np.int32)
            return [
                arrays.shift_within_segments(ids, offsets, shift, pad_id)
                + base_row
                + position * (pad_id + 1)
                for position, shift in enumerate(shifts)
            ]

        word_indices = (
            []
            if hashes is None
            else get_embedding_indices(hashes % num_buckets, num_buckets, 0)
        )
        return np.stack(
            word_indices
            + get_embedding_indices(classes, self.settings.classes, len(self.hashed))
        )

    def _forward(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and unnormalized probabilities (one column per word)."""
        hidden = np.maximum(self.embeddings.take(contexts, axis=0).sum(axis=0), 0)
        logits = self.readout @ hidden.T
        logits += self.bias[:, None]
        logits -= logits.max(axis=0)
        return hidden, np.exp(logits, out=logits)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        probs = np.empty(len(targets), np.float32)
        for start in range(0, len(targets), _BATCH_WORDS):
            batch = slice(start, start + _BATCH_WORDS)
            _, exp_logits = self._forward(contexts[:, batch])
            probs[batch] = exp_logits[
                targets[batch], np.arange(exp_logits.shape[1])
            ] / exp_logits.sum(axis=0)
        return np.log(np.maximum(probs, np.finfo(np.float32).tiny))

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of ``targets``."""
        hidden, errors = self._forward(contexts)
        normalizers = errors.sum(axis=0)
        errors[targets, np.arange(len(targets))] -= normalizers
        # The errors are still unnormalized; it is cheaper to scale the smaller matrices instead.
        scale = (1 / (normalizers * len(targets)))[:, None]
        gradient = np.zeros_like(self.parameters)
        embedding_grad, readout_grad, bias_grad = self._views(gradient)
        readout_grad[:], bias_grad[:] = (
            errors @ (hidden * scale),
            errors @ scale.ravel(),
        )
        hidden_grad = (errors.T @ self.readout) * (scale * (hidden > 0))
        # Viewing floats as complex numbers accumulates two adjacent units per operation.
        view_dtype = np.float32 if self.settings.hidden % 2 else np.complex64
        flat_grad = embedding_grad.view(view_dtype).ravel()
        hidden_grad = hidden_grad.astype(np.float32).view(view_dtype)
        width = hidden_grad.shape[1]
        columns = np.tile(np.arange(width), len(targets))
        for rows in contexts:
            np.add.at(
                flat_grad, np.repeat(rows * width, width) + columns, hidden_grad.ravel()
            )
        return gradient


class _Optimizer:
    """Adam for dense parameters and row-wise RMSProp for the sparsely updated hashed embeddings."""

    def __init__(self, network: WindowNetwork, rate: float) -> None:
        self._network, self._rate = network, rate
        self._adam = Adam(network.parameters[network.hashed.size :], rate)
        self._squares, self._visits = np.zeros((2, len(network.hashed)), np.float32)

    def step(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        hashed_embeddings = self._network.hashed
        gradient = self._network.gradient(contexts, targets)
        self._adam.step(gradient[hashed_embeddings.size :])
        is_active = np.zeros(len(self._network.embeddings), bool)
        is_active[contexts] = True
        rows = np.flatnonzero(is_active[: len(hashed_embeddings)])
        row_grads = (
            gradient[: hashed_embeddings.size]
            .reshape(hashed_embeddings.shape)
            .take(rows, axis=0)
        )
        self._visits[rows] = update_counts = np.minimum(
            self._visits[rows] + 1, _REMEMBERED_VISITS
        )
        mean_squares = (
            np.einsum("ij,ij->i", row_grads, row_grads) / hashed_embeddings.shape[1]
            + 1e-16
        )
        self._squares[rows] += (mean_squares - self._squares[rows]) / update_counts
        row_grads *= (self._rate / np.sqrt(self._squares[rows]))[:, None]
        hashed_embeddings[rows] = hashed_embeddings.take(rows, axis=0) - row_grads


@dataclass(frozen=True)
class MaskedModel:
    """A trained model. ``word_counts`` maps each ``word`` hash to its corpus frequency, ``seen``."""

    lexicon: Lexicon
    word_counts: DataFrame
    settings: ModelSettings
    parameters: np.ndarray


def train_masked_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> MaskedModel:
    """Train for one epoch over ``docs``. The network stays untrained if there are no words.

    Word counts are materialized in the cluster's shared directory. Duplicate texts are distributed
    across shards unless they also have the same ``doc_id``.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    word_counts = _build_word_counts(texts.select("text"))
    lexicon = _build_lexicon(word_counts, settings)
    network = WindowNetwork.untrained(settings, lexicon.class_counts)
    words_per_phase = lexicon.class_counts.sum() / max(settings.phases, 1)
    num_shards = math.ceil(words_per_phase / settings.shard_words)
    with temporary_tables(docs.sparkSession):
        encoded_df = _encode(texts, lexicon, settings)
        for phase in range(settings.phases):
            phase_df = encoded_df.filter(F.col("phase") == phase)
            network = WindowNetwork(
                settings, _train_phase(phase_df, num_shards, network, phase)
            )
    return MaskedModel(lexicon, word_counts, settings, network.parameters)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, total ``log_likelihood`` and ``pseudo_perplexity`` per row.

    Text is tokenized on ASCII whitespace, and out-of-vocabulary tokens get a count of one.
    A null, empty or blank text has no tokens, a log-likelihood of 0 and a null perplexity.
    """
    text_hash = F.xxhash64(whole_text()).alias("text_hash")
    partial_scores = docs.select(
        "doc_id", text_hash, _partial_score(model).alias("score")
    )
    is_first = F.coalesce("place", F.lit(0)) == 0
    score_terms = (
        partial_scores.select("doc_id", "text_hash", "score.*")
        .select("*", F.posexplode_outer("unlisted").alias("place", "entry"))
        .select(
            "doc_id",
            "text_hash",
            F.when(is_first, F.col("n_tokens")).alias("n_tokens"),
            F.when(is_first, F.col("partial")).alias("partial"),
            # Salt null join keys to avoid skew from texts whose words are all in the lexicon.
            F.coalesce("entry.word", F.xxhash64("doc_id", "text_hash")).alias("word"),
            "entry.times",
        )
    )
    # Skip counts of one, as log(1) = 0. Rounding to float makes sums exact and order-independent.
    log_count = F.log("seen").cast("float").cast("double").alias("log_count")
    repeated_words = model.word_counts.filter(F.col("seen") > 1).select(
        "word", log_count
    )
    # Rows with the same ID and text are aggregated together, then exploded back into duplicates.
    num_copies = F.count("partial")
    log_count_sum = F.coalesce(
        F.sum(F.col("times") * F.col("log_count")) / num_copies, F.lit(0.0)
    )
    mean_log_likelihood = F.try_divide("log_likelihood", "n_tokens")
    return (
        score_terms.join(repeated_words, "word", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            (F.max("partial") + log_count_sum).alias("log_likelihood"),
            num_copies.alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "n_tokens", "log_likelihood")
        .withColumn("pseudo_perplexity", F.exp(-mean_log_likelihood))
    )


def _partial_score(model: MaskedModel) -> Column:
    """Compute each text's log-likelihood, excluding the log counts of words outside the lexicon.

    Those words are returned in ``unlisted`` so that their counts can be joined in later.
    """
    lexicon = model.lexicon
    settings = model.settings
    parameters = model.parameters

    def make_scorer():
        network = WindowNetwork(settings, parameters)

        def score(texts: pa.Array) -> pa.Array:
            words = arrays.split_words(texts)
            hashes, classes, log_counts = lexicon.look_up(words.vocabulary)
            within_class_log_probs = np.nan_to_num(log_counts) - np.log(
                lexicon.class_counts[classes]
            )
            targets = classes[words.codes]
            contexts = network.contexts(targets, words.offsets, hashes[words.codes])
            class_log_probs = network.log_probabilities(contexts, targets)
            return arrays.make_struct_array(
                n_tokens=np.diff(words.offsets),
                partial=arrays.segment_sum(
                    class_log_probs + within_class_log_probs[words.codes],
                    words.offsets,
                    np.float64,
                ),
                unlisted=_count_words_per_text(words, hashes, np.isnan(log_counts)),
            )

        return score

    return make_text_udf(_PARTIAL_SCORE_SCHEMA, make_scorer)("text")


def _count_words_per_text(
    words: arrays.EncodedWords, hashes: np.ndarray, vocab_mask: np.ndarray
) -> pa.Array:
    """Return each text's ``word`` hashes and counts (``times``) for the words in ``vocab_mask``."""
    positions = np.flatnonzero(vocab_mask[words.codes])
    text_ids = np.searchsorted(words.offsets, positions, "right") - 1
    packed_keys, counts = np.unique(
        text_ids << 32 | words.codes[positions], return_counts=True
    )
    list_offsets = np.searchsorted(packed_keys >> 32, np.arange(len(words.offsets)))
    entries = arrays.make_struct_array(
        word=hashes[packed_keys & 0xFFFFFFFF], times=counts
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), entries)


def _word_shapes(words: pa.Array) -> np.ndarray:
    first_char = pc.utf8_slice_codeunits(words, 0, 1)
    last_char = pc.utf8_slice_codeunits(words, -1)
    first_masks = [pc.utf8_is_lower(first_char), pc.utf8_is_upper(first_char)]
    first_type = np.select([np.array(mask) for mask in first_masks], [0, 1], 2)
    last_masks = [
        pc.utf8_is_lower(last_char),
        pc.equal(last_char, "."),
        pc.equal(last_char, ","),
    ]
    last_type = np.select([np.array(mask) for mask in last_masks], [0, 1, 2], 3)
    return (
        (first_type * 4 + last_type) * 2 + np.array(pc.string_is_ascii(words))
    ).astype(np.int16)


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    suffix_hashes = arrays.hash_strings(pc.utf8_slice_codeunits(words, -2)).view(
        np.int64
    )
    return (
        suffix_hashes % (_NUM_SUFFIX_BUCKETS // NUM_WORD_SHAPES) * NUM_WORD_SHAPES
        + _word_shapes(words)
    ).astype(np.int32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in arrays.blocks(batch["text"], _COUNT_BLOCK_BYTES):
            words = arrays.split_words(texts)
            yield pa.record_batch(
                {
                    "word": arrays.hash_strings(words.vocabulary).view(np.int64),
                    "ending": _suffix_buckets(words.vocabulary),
                    "seen": np.bincount(words.codes, minlength=len(words.vocabulary)),
                }
            )


def _build_word_counts(texts: DataFrame) -> DataFrame:
    partial_counts = texts.mapInArrow(_count_words, "word long, ending int, seen long")
    word_counts = partial_counts.groupBy("word", "ending").agg(
        F.sum("seen").alias("seen")
    )
    return materialize(word_counts, "word-counts")


def _build_lexicon(word_counts: DataFrame, settings: ModelSettings) -> Lexicon:
    top_words = _top_words(
        word_counts, max(settings.lexicon_words, settings.frequent_words)
    ).toArrow()
    hashes, suffixes, counts = (column.to_numpy() for column in top_words.columns)
    rank = np.arange(len(hashes))
    is_frequent = rank < settings.frequent_words

    suffix_totals = (
        word_counts.groupBy("ending").agg(F.sum("seen"), F.count("*")).toArrow()
    )
    suffix_ids, token_counts, type_counts = (
        column.to_numpy() for column in suffix_totals.columns
    )
    frequent_suffixes = suffixes[is_frequent]
    token_counts = np.bincount(
        suffix_ids, token_counts, _NUM_SUFFIX_BUCKETS
    ) - np.bincount(frequent_suffixes, counts[is_frequent], _NUM_SUFFIX_BUCKETS)
    type_counts = np.bincount(
        suffix_ids, type_counts, _NUM_SUFFIX_BUCKETS
    ) - np.bincount(frequent_suffixes, minlength=_NUM_SUFFIX_BUCKETS)
    class_by_suffix = _group_suffixes(
        np.where(type_counts > 1, token_counts, 0), settings
    )
    classes = np.where(
        is_frequent, NUM_WORD_SHAPES + rank, class_by_suffix[suffixes]
    ).astype(np.int16)

    class_counts = np.bincount(class_by_suffix, token_counts, settings.classes)
    # Reserve one count in each multi-word class for an unseen word.
    class_counts[np.unique(class_by_suffix)] += 1
    class_counts[classes[is_frequent]] = counts[is_frequent]
    order = np.argsort(hashes)
    log_counts = np.log(counts).astype(np.float32)
    return Lexicon(
        hashes[order], classes[order], log_counts[order], class_by_suffix, class_counts
    )


def _group_suffixes(token_counts: np.ndarray, settings: ModelSettings) -> np.ndarray:
    """Bin each shape's suffixes by ascending frequency into classes of similar total token count.

    The rarest suffixes, and those with no tokens, are assigned to the shape's base class.
    """
    counts_by_shape = token_counts.astype(np.int64).reshape(-1, NUM_WORD_SHAPES)
    order = np.argsort(counts_by_shape, axis=0, kind="stable")
    sorted_counts = np.take_along_axis(counts_by_shape, order, axis=0)
    exclusive_cumsum = np.empty_like(counts_by_shape)
    np.put_along_axis(
        exclusive_cumsum, order, sorted_counts.cumsum(axis=0) - sorted_counts, axis=0
    )
    bins = (
        exclusive_cumsum * settings.ending_classes // max(counts_by_shape.sum(), 1)
    ).ravel()
    classes = np.arange(_NUM_SUFFIX_BUCKETS) % NUM_WORD_SHAPES
    in_upper_bin = bins > 0
    _, suffix_class_ids = np.unique(
        (bins * NUM_WORD_SHAPES + classes)[in_upper_bin], return_inverse=True
    )
    classes[in_upper_bin] = NUM_WORD_SHAPES + settings.frequent_words + suffix_class_ids
    return classes.astype(np.int16)


def _top_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` words by descending count, prefiltering to keep the sort small."""
    histogram = (
        word_counts.groupBy(F.floor(F.log2("seen")).alias("bits")).count().collect()
    )
    num_candidates, min_count = 0, 1
    for exponent, num_words in sorted(histogram, reverse=True):
        num_candidates = num_candidates + num_words
        min_count = 1 << exponent
        if num_candidates >= limit:
            break
    return (
        word_counts.filter(F.col("seen") >= min_count)
        .orderBy(F.desc("seen"), "word")
        .limit(limit)
    )


def _encode(texts: DataFrame, lexicon: Lexicon, settings: ModelSettings) -> DataFrame:
    """Encode each row as ``key``, ``phase`` and ``symbols`` (packed word classes and hash buckets)."""
    num_buckets = settings.word_buckets

    def encode_block(block: pa.Array) -> pa.Array:
        words = arrays.split_words(block)
        hashes, classes, _ = lexicon.look_up(words.vocabulary)
        symbols = (
            classes.astype(np.int64) * num_buckets + hashes % num_buckets
        ).astype("<u4")
        return arrays.array_from_bytes(
            symbols[words.codes].view(np.uint8), 4 * words.offsets, pa.binary()
        )

    key = F.xxhash64("doc_id", "text").alias("key")
    encoded_df = texts.select(
        key, make_text_udf("binary", lambda: encode_block)("text").alias("symbols")
    )
    with_phase_df = encoded_df.withColumn(
        "phase", F.pmod("key", F.lit(max(settings.phases, 1)))
    )
    # Sort by phase so that filtering on one phase skips the Parquet pages of the others.
    return materialize(with_phase_df.sortWithinPartitions("phase"), "symbols")


def _train_phase(
    phase_df: DataFrame, num_shards: int, initial_network: WindowNetwork, phase: int
) -> np.ndarray:
    """Train each shard and return the average parameters, weighted by mini-batch count."""
    settings = initial_network.settings
    parameters = initial_network.parameters
    # The delta vector has one extra entry that holds the total weight.
    vector_size = len(parameters) + 1

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        deltas = np.zeros(vector_size, np.int64)
        for _, shard_rows in groupby(rows, itemgetter(0)):
            network = WindowNetwork(settings, parameters)
            num_words = _train_shard(network, map(itemgetter(1), shard_rows), phase)
            weight = math.ceil(num_words / _BATCH_WORDS)
            shard_delta = np.rint(
                (network.parameters - parameters) / _DELTA_SCALE
            ).astype(np.int64)
            deltas += weight * np.append(shard_delta, 1)
        return _to_sparse_chunks(deltas)

    def merge_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_sparse_chunks(_sum_chunks(batches, vector_size))

    num_partitions = max(
        min(num_shards, get_parallelism(phase_df.sparkSession)),
        math.ceil(num_shards / _SHARDS_PER_TASK),
    )
    deltas_df = (
        phase_df.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(num_shards)))
        .repartitionById(num_partitions, (F.col("shard") % num_partitions).cast("int"))
        .sortWithinPartitions("shard", "key")
        .select("shard", "symbols")
        .mapInArrow(train_partition, _DELTAS_SCHEMA)
        .repartition("first")
        .mapInArrow(merge_deltas, _DELTAS_SCHEMA)
    )
    deltas = _sum_chunks(deltas_df.toArrow().to_batches(), vector_size)
    return parameters + deltas[:-1] * (_DELTA_SCALE / max(deltas[-1], 1))


def _train_shard(network: WindowNetwork, texts: Iterable[bytes], phase: int) -> int:
    """Train ``network`` in place on every word of the encoded ``texts`` and return the word count."""
    settings = network.settings
    optimizer = _Optimizer(network, settings.learning_rate / (1 + phase))
    rng = np.random.default_rng([settings.seed, phase])
    num_words = 0
    for block in _iter_deterministic_blocks(texts):
        symbols = np.frombuffer(b"".join(block), "<u4").astype(np.int64)
        classes, buckets = np.divmod(symbols, settings.word_buckets)
        offsets = arrays.lengths_to_offsets([len(text) // 4 for text in block])
        contexts = network.contexts(classes, offsets, buckets)
        order = rng.permutation(len(classes))
        for start in range(0, len(order), _BATCH_WORDS):
            batch_indices = order[start : start + _BATCH_WORDS]
            optimizer.step(contexts.take(batch_indices, axis=1), classes[batch_indices])
        num_words += len(classes)
    return num_words


def _iter_deterministic_blocks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Yield blocks whose boundaries depend only on the texts, not on Arrow batch boundaries."""
    block, num_bytes = [], 0
    for text in filter(None, texts):
        block.append(text)
        num_bytes += len(text)
        if num_bytes >= arrays.BLOCK_BYTES:
            yield block
            block, num_bytes = [], 0
    if block:
        yield block


def _to_sparse_chunks(deltas: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero chunks of a vector, each with its start index in ``first``."""
    starts = np.arange(0, len(deltas), _CHUNK_PARAMETERS)
    nonzero_starts = starts[np.logical_or.reduceat(deltas, starts)]
    if len(nonzero_starts):
        chunks = [
            deltas[start : start + _CHUNK_PARAMETERS].tobytes()
            for start in nonzero_starts
        ]
        yield pa.record_batch({"first": nonzero_starts, "chunk": chunks})


def _sum_chunks(batches: Iterable[pa.RecordBatch], size: int) -> np.ndarray:
    """Sum a stream of sparse chunks, holding only one dense vector in memory."""
    deltas = np.zeros(size, np.int64)
    for batch in batches:
        for start, chunk in zip(*batch.to_pydict().values()):
            deltas[start : start + _CHUNK_PARAMETERS] += np.frombuffer(chunk, np.int64)
    return deltas
