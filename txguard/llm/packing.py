"""Split documents into pieces and pack them into fixed-capacity training sequences.

Only the histogram of piece lengths is collected to the driver. The plan built from it assigns a
position to the k-th piece of each length, so packing is solved globally rather than per partition.
Pieces that fill a whole sequence bypass the plan and are never shuffled.
"""

import json
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from txguard.llm import arrays
from txguard.llm.corpus import make_text_udf
from txguard.llm.packing_plan import Slot, plan_runs, runs_to_slots
from txguard.llm.token_words import ENCODER_BLOCK_BYTES, TextEncoder
from txguard.session import get_parallelism
from txguard.sources.scratch import materialize

_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def tokenize_and_split(
    docs_df: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_token_id: int = 2
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).

    ``tokenizer_path`` is a byte-level BPE file from the tokenizers library. ``eos_token_id`` is
    appended to every document, so null or empty text yields one piece of length 1. Special tokens
    in the input are encoded as ordinary text. When a document is split, only its first piece may
    be shorter than ``capacity``. Duplicate rows produce duplicate pieces.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level(json.loads(tokenizer_json))

    def make_splitter():
        encode = TextEncoder(
            partial(_encode_words, Tokenizer.from_str(tokenizer_json).model)
        )
        return lambda texts: _split_token_ids(encode(texts), capacity, eos_token_id)

    pieces_col = make_text_udf(_PIECES_SCHEMA, make_splitter, ENCODER_BLOCK_BYTES)(
        "text"
    )
    return docs_df.select("doc_id", pieces_col.alias("pieces")).select(
        "doc_id", F.inline_outer("pieces")
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 1024, groups: int = 256
) -> DataFrame:
    """Pack pieces by ``length``, adding ``sequence_id`` and ``offset`` (contiguous from 0).

    Sequences of partial pieces are numbered from 0; sequences of full-length pieces follow, with
    gaps in their IDs. Existing ``sequence_id`` and ``offset`` columns are replaced and all other
    columns are preserved. Ties are broken by row hash, and duplicate rows get distinct positions.
    Raises ``ValueError`` if any length is null or outside the range 1 to ``capacity``.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    rows_df = input_df.select(
        F.struct("*").alias("row"), "length", F.xxhash64("*").alias("tie")
    )
    rows_df = materialize(
        rows_df.withColumn("serial", F.monotonically_increasing_id()), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    histogram.pop(capacity, None)
    runs = plan_runs(histogram, capacity, groups)
    full_sequence_id = F.col("serial") + sum(run.count for run in runs)
    full_pieces_df = rows_df.filter(F.col("length") == capacity).select(
        "row.*",
        full_sequence_id.alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return _assign_to_slots(
        rows_df.filter(F.col("length") < capacity), runs_to_slots(runs)
    ).union(full_pieces_df)


def _assign_to_slots(rows_df: DataFrame, slots: list[Slot]) -> DataFrame:
    """Assign each row a sequence and offset by joining to the plan on length and rank range."""
    slots_table = pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(Slot._fields)).T), Slot._fields
    )
    # Safe to broadcast: the slot count is bounded by capacity and groups, regardless of piece count.
    plan_df = F.broadcast(rows_df.sparkSession.createDataFrame(slots_table))
    return (
        _rank_within_length(rows_df)
        .join(plan_df, "length")
        .filter(
            (F.col("rank") >= F.col("first_rank"))
            & (F.col("rank") < F.col("stop_rank"))
        )
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def _rank_within_length(rows_df: DataFrame) -> DataFrame:
    """Rank rows from 0 within each length, salting the key to avoid skew on common lengths."""
    salted_df = rows_df.withColumn(
        "salt", F.pmod("tie", F.lit(get_parallelism(rows_df.sparkSession)))
    )
    length_window = Window.partitionBy("length").orderBy("salt")
    bucket_offset = F.sum("count").over(length_window) - F.col("count")
    buckets_df = (
        salted_df.groupBy("length", "salt").count().withColumn("before", bucket_offset)
    )
    bucket_window = Window.partitionBy("length", "salt").orderBy("tie")
    ranked_df = salted_df.withColumn("within", F.row_number().over(bucket_window) - 1)
    return ranked_df.join(buckets_df, ["length", "salt"]).select(
        "row", "length", (F.col("before") + F.col("within")).alias("rank")
    )


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_supported_options = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    has_added_words = any(
        not token["special"] for token in config.get("added_tokens", ())
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
        or has_added_words
        or config["normalizer"]
    ):
        raise ValueError(
            "need a byte-level tokenizer without a normaliser, added space or words"
        )


def _encode_words(model: Model, words: pa.Array) -> pa.ListArray:
    """Map pre-tokenized words to the byte-level alphabet and encode them directly with the model."""
    utf8_bytes, offsets = arrays.get_utf8_bytes(words)
    byte_level_text = _build_byte_alphabet()[utf8_bytes].tobytes().decode("utf-16-le")
    token_ids, token_offsets = [], [0]
    for start, stop in pairwise(offsets.tolist()):
        token_ids += [token.id for token in model.tokenize(byte_level_text[start:stop])]
        token_offsets.append(len(token_ids))
    return pa.ListArray.from_arrays(token_offsets, np.array(token_ids, np.int32))


def _build_byte_alphabet() -> np.ndarray:
    """Map printable non-space bytes to themselves and all others to code points from 256 up."""
    is_remapped = np.array(
        [not chr(byte).isprintable() or byte == ord(" ") for byte in range(256)]
    )
    return np.where(is_remapped, 255 + np.cumsum(is_remapped), np.arange(256)).astype(
        "<u2"
    )


def _split_token_ids(
    token_ids: pa.ListArray, capacity: int, eos_token_id: int
) -> pa.ListArray:
    offsets = token_ids.offsets.to_numpy()
    tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], eos_token_id).astype(
        "<u4"
    )
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_offsets = arrays.lengths_to_offsets(-(-doc_lengths // capacity))
    piece_index = arrays.places(piece_offsets)
    stop = ((doc_lengths - 1) % capacity + 1)[
        arrays.offsets_to_segment_ids(piece_offsets)
    ] + piece_index * capacity
    length = np.minimum(stop, capacity)
    buffers = arrays.array_from_bytes(
        tokens.view(np.uint8), 4 * arrays.lengths_to_offsets(length), pa.binary()
    )
    pieces = arrays.make_struct_array(
        piece=piece_index.astype(np.int32),
        start=stop - length,
        length=length,
        ids=buffers,
    )
    return pa.ListArray.from_arrays(piece_offsets, pieces)
