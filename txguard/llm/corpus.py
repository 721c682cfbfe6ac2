"""Spark-side helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.llm.arrays import BLOCK_BYTES, blocks

BlockFunction = Callable[[pa.Array], pa.Array]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def whole_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def make_text_udf(
    return_type: str,
    make_block_fn: Callable[[], BlockFunction],
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that processes a text column in blocks.

    ``make_block_fn`` is called once per task and returns the function applied to each block.
    """

    @F.arrow_udf(return_type)
    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = make_block_fn()
        for batch in batches:
            yield from map(block_fn, blocks(batch, block_bytes))

    return lambda text: map_blocks(whole_text(text))


def expand_struct(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Select ``doc_id`` and the fields of ``struct_col`` as top-level columns."""
    return docs.select("doc_id", struct_col.alias("result")).select(
        "doc_id", "result.*"
    )


def bisect_right_column(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are at most ``value``, using binary search."""
    bounds_array = long_array_literal(bounds)
    steps = F.lit(
        [1 << bit for bit in reversed(range(max(len(bounds), 1).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def long_array_literal(values: Sequence[int]) -> Column:
    """Build an ``array<bigint>`` literal without making a JVM call per element."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")
