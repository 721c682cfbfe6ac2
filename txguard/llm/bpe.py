"""Byte-level BPE encoding and decoding as DuckDB queries inside each Spark task.

A word starts as one row per byte. A recursive query joins those rows to the merge table and
merges each word's leftmost lowest-ranked pair until none is left. No shuffle is needed.
The rank file is read on the driver and serialised to the executors with the tasks.
"""

import base64
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txguard.llm import arrays
from txguard.llm.corpus import make_text_udf, expand_struct
from txguard.llm.token_words import ENCODER_BLOCK_BYTES, TextEncoder

LONG_WORD_BYTES = 64
# Approximate input rows per query, to bound a task's memory usage.
_MERGE_BLOCK_BYTES = 400_000
_DECODE_BLOCK_TOKENS = 200_000

# Each row holds a token spanning the bytes from pos to stop, along with the next token.
# The right half of the selected pair becomes the merged token and the left half is dropped.
MERGE_WORDS_SQL = """
WITH RECURSIVE parts(word, pos, stop, token, following, done) AS (
    SELECT word, pos, pos + 1, token, following, false FROM word_bytes
    UNION ALL (
        WITH open AS (SELECT * FROM parts WHERE NOT done),
        best AS (
            SELECT word, min((rank::BIGINT << 32) + (pos << 16) + stop) AS choice
            FROM open JOIN merges USING (token, following)
            GROUP BY word
        ),
        chosen AS (
            SELECT word, (choice >> 32)::INT AS rank,
                   ((choice >> 16) & 65535)::INT AS first, (choice & 65535)::INT AS second
            FROM best
        )
        SELECT word,
               CASE WHEN pos = second THEN first ELSE pos END,
               stop,
               CASE WHEN pos = second THEN rank ELSE token END,
               CASE WHEN stop = first THEN rank ELSE following END,
               rank IS NULL
        FROM open LEFT JOIN chosen USING (word)
        WHERE pos IS DISTINCT FROM first
    )
)
SELECT word, token FROM parts WHERE done ORDER BY word, pos
"""

# A long run such as "=====" would need one iteration per byte. Instead, each iteration merges all
# occurrences of the lowest rank, up to the first whose merged token could form a lower-ranked pair.
# Sequential merging would pick the same pairs next, so the result is identical for any rank file.
MERGE_LONG_WORDS_SQL = """
WITH RECURSIVE parts(word, pos, token, done) AS (
    SELECT word, pos, token, false FROM word_bytes
    UNION ALL (
        WITH pairs AS (
            SELECT word, pos, token, lead(token) OVER ordered AS following,
                   lag(token) OVER ordered AS before, lead(token, 2) OVER ordered AS beyond,
                   row_number() OVER ordered AS place
            FROM parts WHERE NOT done
            WINDOW ordered AS (PARTITION BY word ORDER BY pos)
        ),
        ranked AS (
            SELECT *, min(rank) OVER (PARTITION BY word) AS best
            FROM pairs LEFT JOIN merges USING (token, following)
        ),
        stops AS (
            SELECT word, min(place) AS last_place
            FROM (
                SELECT word, place, best, unnest([before, best, best]) AS token,
                       unnest([best, best, beyond]) AS following
                FROM ranked WHERE rank = best
            ) JOIN merges USING (token, following)
            WHERE rank < best
            GROUP BY word
        ),
        chosen AS (
            SELECT *, coalesce(rank = best AND place <= coalesce(last_place, place), false) AS joins
            FROM ranked LEFT JOIN stops USING (word)
        ),
        runs AS (
            SELECT *, place - coalesce(max(place) FILTER (NOT joins) OVER (
                PARTITION BY word ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ), 0) AS place_in_run
            FROM chosen
        )
        SELECT word, pos, CASE WHEN joins THEN rank ELSE token END, best IS NULL
        FROM runs WHERE place_in_run % 2 = 1
    )
)
SELECT word, token FROM parts WHERE done ORDER BY word, pos
"""

DECODE_TOKENS_SQL = """
SELECT doc, unhex(array_to_string(list(hex ORDER BY pos), '')) AS decoded
FROM doc_tokens JOIN vocabulary USING (token)
GROUP BY doc
"""


class Vocabulary:
    """Tokens from a ``.tiktoken`` rank file and the merge table derived from them."""

    def __init__(self, path: str) -> None:
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        merge_rules = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        columns = np.array(merge_rules, np.int32).reshape(-1, 3).T
        self.merges = pa.table(dict(zip(("token", "following", "rank"), columns)))
        self.tokens = pa.array(ranks, pa.binary())
        self.ranks = np.fromiter(ranks.values(), np.int32)
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._is_pair = np.zeros(1 << 16, bool)
        self._is_pair[[int.from_bytes(token) for token in ranks if len(token) == 2]] = (
            True
        )
        trigrams = (token[i : i + 3] for token in ranks for i in range(len(token) - 2))
        self._inner_triples = np.unique(
            np.fromiter(map(int.from_bytes, trigrams), np.int32)
        )

    def seams(self, data: np.ndarray) -> np.ndarray:
        """Return byte positions no token can span, so each side can be merged independently."""
        padded = np.pad(data.astype(np.int32), 1)
        bigrams = padded[:-1] << 8 | padded[1:]
        candidates = np.flatnonzero(~self._is_pair[bigrams[1:-1]]) + 1
        trigrams = (
            np.stack([bigrams[candidates - 1], bigrams[candidates]]) << 8
            | padded[[candidates + 1, candidates + 2]]
        )
        return candidates[~np.isin(trigrams, self._inner_triples).any(axis=0)]


class _Codec:
    """Per-task BPE encoder and decoder backed by an in-process DuckDB database."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.register("joins", vocabulary.merges)
        self._db.register(
            "ranks", pa.table({"token": vocabulary.ranks, "raw": vocabulary.tokens})
        )
        self._db.execute("CREATE TABLE merges AS FROM joins")
        self._db.execute(
            "CREATE TABLE vocabulary AS SELECT token, hex(raw) AS hex FROM ranks"
        )
        self.encode = TextEncoder(self._encode_words)

    def _query(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._db.register(name, table)
        return pa.table(self._db.sql(sql))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode in-vocabulary words by direct lookup and all other words by BPE merging."""
        vocab_idx = pc.index_in(
            words.cast(pa.binary()), self._vocabulary.tokens
        ).fill_null(-1)
        vocab_idx = vocab_idx.to_numpy()
        in_vocab = np.flatnonzero(vocab_idx >= 0)
        out_of_vocab = np.flatnonzero(vocab_idx < 0)
        results = [
            (
                in_vocab,
                np.zeros_like(in_vocab),
                self._vocabulary.ranks[vocab_idx[in_vocab]],
            )
        ]

        data, offsets = arrays.get_utf8_bytes(words.take(out_of_vocab))
        span_offsets = np.union1d(offsets, self._vocabulary.seams(data))
        spans = arrays.array_from_bytes(data, span_offsets, pa.binary())
        sizes = np.diff(span_offsets)
        span_to_word = out_of_vocab[
            np.searchsorted(offsets, span_offsets[:-1], "right") - 1
        ]
        is_long = sizes > LONG_WORD_BYTES
        for sql, mask in ((MERGE_WORDS_SQL, ~is_long), (MERGE_LONG_WORDS_SQL, is_long)):
            indices = np.flatnonzero(mask)
            for start, stop in arrays.iter_block_bounds(
                sizes[indices], _MERGE_BLOCK_BYTES
            ):
                row_idx, tokens = self._contract(sql, spans.take(indices[start:stop]))
                results.append(
                    (
                        span_to_word[indices[start + row_idx]],
                        indices[start + row_idx],
                        tokens,
                    )
                )
        word_idx, span_idx, tokens = map(np.concatenate, zip(*results))
        offsets = arrays.lengths_to_offsets(np.bincount(word_idx, minlength=len(words)))
        return pa.ListArray.from_arrays(
            offsets, tokens[np.lexsort((span_idx, word_idx))]
        )

    def _contract(self, sql: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.get_utf8_bytes(words)
        tokens = self._vocabulary.byte_ranks[data]
        columns = {
            "word": arrays.offsets_to_segment_ids(offsets).astype(np.int32),
            "pos": arrays.places(offsets).astype(np.int32),
            "token": tokens,
            "following": arrays.shift_within_segments(tokens, offsets, 1, fill=-1),
        }
        result = self._query(sql, word_bytes=pa.table(columns))
        return result["word"].to_numpy(), result["token"].to_numpy()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        decoded = []
        for start, stop in arrays.iter_block_bounds(lengths + 1, _DECODE_BLOCK_TOKENS):
            offsets = arrays.lengths_to_offsets(lengths[start:stop])
            columns = {
                "doc": arrays.offsets_to_segment_ids(offsets).astype(np.int32),
                "pos": np.arange(offsets[-1], dtype=np.int32),
                "token": ids.slice(start, stop - start).flatten(),
            }
            result = self._query(DECODE_TOKENS_SQL, doc_tokens=pa.table(columns))
            row_idx = pc.index_in(
                np.arange(stop - start, dtype=np.int32), result["doc"]
            )
            decoded += (
                result["decoded"].cast(pa.binary()).take(row_idx).fill_null(b"").chunks
            )
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents, returning ``doc_id`` and ``ids``.

    Special tokens are treated as ordinary text. A null or empty text produces no ids.
    """
    encode_udf = make_text_udf(
        "array<int>", lambda: _Codec(vocabulary).encode, ENCODER_BLOCK_BYTES
    )
    return docs.select("doc_id", encode_udf("text").alias("ids"))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    Null lists and unknown ids produce no bytes.
    """

    def decode_batches(batches):
        codec = _Codec(vocabulary)
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "decoded", codec.decode(batch["ids"])
            )

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        decode_batches, f"doc_id {id_type}, decoded binary"
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded`` bytes in one pass, for round-trip validation."""

    def make_block_fn():
        codec = _Codec(vocabulary)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            return arrays.make_struct_array(ids=ids, decoded=codec.decode(ids))

        return round_trip

    round_trip_udf = make_text_udf(
        "ids array<int>, decoded binary", make_block_fn, ENCODER_BLOCK_BYTES
    )
    return expand_struct(docs, round_trip_udf("text"))
