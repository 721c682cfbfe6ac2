"""Single-pass harmonic bin packing (Lee and Lee, 1985) of documents into training sequences.

A piece is in size class ``k`` if it is longer than ``1 / (k + 1)`` of a sequence and at most
``1 / k``. Any ``k`` pieces of that class fit together, so a task closes a sequence whenever it has
``k`` of them. This needs no global plan or coordination between tasks, and those token ids are not
shuffled. Only the pieces of incomplete sequences (at most one sequence per class) are shuffled.

A piece far below its class's size limit would waste space. Such a document is split at the limit
of the next class, leaving a much shorter remainder, as in a greedy Egyptian fraction expansion.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.llm import arrays
from txguard.llm.corpus import make_text_udf
from txguard.llm.spaced_words import SpacedWordEncoder
from txguard.sources.scratch import materialize

CAPACITY = 2048
MAX_PADDING = 0.03
# Number of tasks whose incomplete sequences are combined into one task at the next level.
FAN_IN = 64

_PIECES = "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
_BLOCK_BYTES = 3 << 20
# A sequence id bit-packs the level, the partition id and a per-task counter.
_LEVEL_SHIFT, _TASK_SHIFT = 58, 32


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = 1,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (32-bit little-endian).

    ``tokenizer_path`` is a ``tokenizers`` library file whose tokenizer drops whitespace.
    ``end_id`` is appended to every document, so a null or empty text yields one piece of length 1.
    Special tokens are treated as ordinary text, and duplicate rows produce duplicate pieces.

    Full-length pieces are emitted first, and ``split_remainder`` splits the remaining tokens.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # Fail fast on an unsupported tokenizer, before any task starts.
    SpacedWordEncoder(tokenizer_json)

    def make_block_fn():
        encode = SpacedWordEncoder(tokenizer_json)
        remainder_splits = [
            split_remainder(length, capacity, max_padding) for length in range(capacity)
        ]
        return lambda texts: _split_token_ids(*encode(texts), remainder_splits, end_id)

    pieces = make_text_udf(_PIECES, make_block_fn, _BLOCK_BYTES)("text")
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline_outer("pieces")
    )


def split_remainder(length: int, capacity: int, max_padding: float) -> list[int]:
    """Split ``length`` into piece lengths within ``max_padding * length`` of their class limits.

    With a ``max_padding`` of 1, a length that fits in one sequence is never split.
    """
    allowed_padding = max_padding * length
    piece_lengths = []
    while length:
        size_class = capacity // length
        within_tolerance = capacity // size_class - length <= allowed_padding
        piece_lengths.append(
            length if within_tolerance else capacity // (size_class + 1)
        )
        length -= piece_lengths[-1]
    return piece_lengths


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, fan_in: int = FAN_IN
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to rows that have a ``length``.

    Incomplete sequences are repacked by the same rule in a tree reduction. The final task is left
    with less than one sequence per class and packs those pieces by first-fit decreasing. The
    partitioning therefore determines which pieces share a sequence, but barely affects the number
    of sequences.

    Other columns are passed through; existing ``sequence_id`` and ``offset`` columns are replaced.
    Duplicate rows are packed separately. A length that is null or outside 1 to ``capacity`` fails
    the job.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), F.col("length").cast("long")
    )
    null_long = F.lit(None).cast("long")
    schema = rows.withColumns({"sequence_id": null_long, "offset": null_long}).schema
    level_dfs, num_tasks = [], None
    while num_tasks != 0:
        pack_partition = partial(
            _fill_sequences,
            capacity=capacity,
            level=len(level_dfs),
            is_last=num_tasks == 1,
        )
        packed_df = materialize(rows.mapInArrow(pack_partition, schema), "sequences")
        level_dfs.append(packed_df.filter(F.isnotnull("offset")))
        pending_df = packed_df.filter(F.isnull("offset"))
        num_pending_tasks = (
            0 if num_tasks == 1 else pending_df.select("sequence_id").distinct().count()
        )
        num_tasks = -(-num_pending_tasks // fan_in)
        rows = pending_df.repartition(max(num_tasks, 1), "sequence_id").select(
            "row", "length"
        )
    return reduce(DataFrame.union, level_dfs).select("row.*", "sequence_id", "offset")


def _fill_sequences(
    batches: Iterator[pa.RecordBatch], capacity: int, level: int, is_last: bool
) -> Iterator[pa.RecordBatch]:
    """Pack one partition. Unpacked pieces get a null offset and share one unused id per task."""
    next_id = level << _LEVEL_SHIFT | TaskContext.get().partitionId() << _TASK_SHIFT
    pending = []
    for batch in batches:
        rows = pa.concat_tables([*pending, pa.Table.from_batches([batch])])
        lengths = rows["length"].fill_null(0).to_numpy()
        if ((lengths < 1) | (lengths > capacity)).any():
            raise ValueError(f"a piece has no length between 1 and {capacity}")
        packed_idx, local_ids, pending_idx = _close_full_sequences(capacity // lengths)
        yield from _assign_offsets(rows.take(packed_idx), next_id + local_ids)
        next_id += int(local_ids.max(initial=-1)) + 1
        pending = [rows.take(pending_idx)]
    for rows in pending:
        if is_last:
            local_ids = _first_fit_decreasing(rows["length"].to_numpy(), capacity)
            order = np.argsort(local_ids, kind="stable")
            yield from _assign_offsets(rows.take(order), next_id + local_ids[order])
        else:
            rows_with_id = rows.append_column(
                "sequence_id", pa.array(np.full(len(rows), next_id))
            )
            yield from rows_with_id.append_column(
                "offset", pa.nulls(len(rows), pa.int64())
            ).to_batches()


def _close_full_sequences(
    size_classes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the packed piece indices, their ascending sequence ids, and the unpacked indices."""
    order = np.argsort(size_classes, kind="stable")
    per_sequence = size_classes[order]
    counts = np.unique(size_classes, return_counts=True)[1]
    positions = arrays.places(arrays.lengths_to_offsets(counts))
    class_counts = np.repeat(counts, counts)
    is_packed = positions < class_counts - class_counts % per_sequence
    local_ids = np.cumsum((positions % per_sequence == 0)[is_packed]) - 1
    return order[is_packed], local_ids, order[~is_packed]


def _first_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    free_space = np.full(len(lengths), capacity)
    local_ids = np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable"):
        local_ids[piece] = np.argmax(free_space >= lengths[piece])
        free_space[local_ids[piece]] -= lengths[piece]
    return local_ids


def _assign_offsets(rows: pa.Table, sequence_ids: np.ndarray) -> list[pa.RecordBatch]:
    """Append each row's sequence id and contiguous offset. ``sequence_ids`` must be ascending."""
    global_offsets = arrays.lengths_to_offsets(rows["length"].to_numpy())[:-1]
    offsets = (
        global_offsets - global_offsets[np.searchsorted(sequence_ids, sequence_ids)]
    )
    rows = rows.append_column("sequence_id", pa.array(sequence_ids))
    return rows.append_column("offset", pa.array(offsets)).to_batches()


def _split_token_ids(
    ids: np.ndarray, offsets: np.ndarray, remainder_splits: list[list[int]], end_id: int
) -> pa.ListArray:
    """Append ``end_id`` to each document and split its token ids into pieces.

    ``remainder_splits`` holds the piece lengths for every length below the capacity.
    """
    capacity = len(remainder_splits)
    doc_lengths = np.diff(offsets) + 1
    tokens = np.insert(ids, offsets[1:], end_id)
    doc_splits = [
        [capacity] * (n // capacity) + remainder_splits[n % capacity]
        for n in doc_lengths.tolist()
    ]
    lengths = np.fromiter(chain.from_iterable(doc_splits), np.int64)
    piece_offsets = arrays.lengths_to_offsets(
        np.array([len(split) for split in doc_splits])
    )
    doc_idx = arrays.offsets_to_segment_ids(piece_offsets)
    token_offsets = arrays.lengths_to_offsets(lengths)
    pieces = arrays.make_struct_array(
        start=token_offsets[:-1] - arrays.lengths_to_offsets(doc_lengths)[doc_idx],
        length=lengths,
        doc_tokens=doc_lengths[doc_idx],
        ids=arrays.array_from_bytes(
            tokens.view(np.uint8), 4 * token_offsets, pa.binary()
        ),
    )
    return pa.ListArray.from_arrays(piece_offsets, pieces)
