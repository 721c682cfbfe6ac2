"""Size-balanced sharding by sample-based range partitioning, using only DataFrame functions.

A size-weighted sample of keys yields quantile splitters, which define many small key ranges. The
exact size of each range determines whether it must be subdivided and gives its global byte offset.
Shards are equal intervals of those offsets, so a poor sample can skew the tasks but never the
shards.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txguard.llm.corpus import bisect_right_column, long_array_literal
from txguard.session import get_parallelism
from txguard.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 16
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 16
# Rows with equal keys stay together unless their total size exceeds this fraction of a shard.
MAX_UNSPLIT_GROUP_FRACTION = 0.02

_RESERVED_COLUMNS = ("doc_id", "size", "shard", "slot")


@dataclass(frozen=True)
class _RangePartitioner:
    """Maps rows to cells, the sub-partitions of each key range.

    Range ``2i + 1`` holds only the key ``splitters[i]``; even ranges lie between splitters.
    ``bounds`` holds the minimum key, the splitters and the maximum key. Range ``r`` is split into
    the cells from ``first_cell[r]`` up to, but excluding, ``first_cell[r + 1]``.
    """

    bounds: list[int]
    first_cell: list[int]

    def of_row(self) -> Column:
        """Return the row's cell. Ranges are split by key, and a single hot key by row hash."""
        range_id = F.col("range")
        first_cell = long_array_literal(self.first_cell)
        num_cells = first_cell[range_id + 1] - first_cell[range_id]
        low, high = (
            long_array_literal(self.bounds)[F.shiftright(range_id, 1) + i]
            for i in (0, 1)
        )
        fraction = (F.col("key").cast("double") - low) / (high.cast("double") - low + 1)
        by_key = F.least(F.floor(fraction * num_cells), num_cells - 1)
        return first_cell[range_id] + F.when(
            range_id % 2 == 1, F.pmod("tie", num_cells)
        ).otherwise(by_key)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *extra_cols: Column | str,
    key: Column | None = None,
    max_group_fraction: float = MAX_UNSPLIT_GROUP_FRACTION,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``extra_cols``, ``shard`` and ``slot`` (consecutive from 0).

    ``size`` is the text's UTF-8 length plus 16 bytes; null text counts as empty. Shards are ordered
    by ``key``, a long that defaults to a hash of the text, so identical texts are adjacent. Null
    keys are treated as 0. Ties are broken by a hash of id and text, and duplicate rows get distinct
    slots. A shard's size differs from the mean by at most the largest row or ``max_group_fraction``
    of the mean, whichever is greater, so very small inputs can leave some shards empty. Other input
    columns are shuffled only if listed in ``extra_cols``; any whose name collides with one of the
    four reserved output columns is replaced by that column.
    """
    names = docs.select(*extra_cols).columns
    extra_cols = [
        column
        for column, name in zip(extra_cols, names)
        if name.lower() not in _RESERVED_COLUMNS
    ]
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES
    keyed = docs.select(
        F.struct("doc_id", size.alias("size"), *extra_cols).alias("row"),
        size.alias("size"),
        F.coalesce(
            F.xxhash64(text) if key is None else key.cast("long"), F.lit(0)
        ).alias("key"),
        F.xxhash64("doc_id", text).alias("tie"),
    )
    keyed = materialize(keyed, "shard-keys")
    stats = keyed.agg(
        F.count("*"), F.sum("size"), F.max("size"), F.min("key"), F.max("key")
    )
    num_rows, total_bytes, max_row_bytes, min_key, max_key = (
        value or 0 for value in stats.first()
    )
    num_ranges = RANGES_PER_TASK * max(num_shards, get_parallelism(docs.sparkSession))

    splitters = _sample_splitters(keyed, num_ranges, max(total_bytes, 1))
    insertion_point = bisect_right_column(splitters, F.col("key"))
    with_range = keyed.withColumn("range", insertion_point).withColumn(
        "range",
        2 * F.col("range") - _is_splitter(splitters, F.col("range")).cast("int"),
    )
    range_stats = _collect_size_stats(with_range, "range", 2 * len(splitters) + 1)
    cell_counts = (
        max(
            1, n * num_ranges // max(num_rows, 1), b * num_ranges // max(total_bytes, 1)
        )
        for n, b in range_stats
    )
    partitioner = _RangePartitioner(
        [min_key, *splitters, max_key], list(accumulate(cell_counts, initial=0))
    )
    with_cell = with_range.withColumn("cell", partitioner.of_row().cast("int"))

    max_group_bytes = max(
        max_row_bytes, int(max_group_fraction * total_bytes / num_shards)
    )
    assigned = _assign_rank_and_shard(
        with_cell,
        partitioner.first_cell[-1],
        num_shards,
        max(total_bytes, 1),
        max_group_bytes,
    )
    first_ranks = assigned.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return assigned.join(F.broadcast(first_ranks), "shard").select(
        "row.*", "shard", (F.col("rank") - F.col("first_rank")).alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: Column | None = None
) -> None:
    """Write ``doc_id``, ``size``, ``text`` and ``slot`` to a new Parquet partition per shard."""
    assign_shards(docs, num_shards, "text", key=key).write.partitionBy("shard").parquet(
        path
    )


def _sample_splitters(keyed: DataFrame, num_ranges: int, total_bytes: int) -> list[int]:
    """Return key quantiles from rows sampled with probability proportional to their size."""
    uniform = F.pmod(F.xxhash64("tie"), F.lit(1 << 53)) / float(1 << 53)
    sample_size = num_ranges * SAMPLES_PER_RANGE
    sample = (
        keyed.filter(uniform < F.col("size") * (sample_size / total_bytes))
        .select("key", "tie")
        .distinct()
    )
    keys = sorted(row.key for row in sample.select("key").collect())
    return sorted(set(keys[:: max(len(keys) // num_ranges, 1)]))


def _is_splitter(splitters: list[int], insertion_point: Column) -> Column:
    return F.get(long_array_literal(splitters), insertion_point - 1).eqNullSafe(
        F.col("key")
    )


def _collect_size_stats(
    df: DataFrame, column: str, num_values: int
) -> list[tuple[int, int]]:
    """Return the row count and total bytes for each ``column`` value in ``range(num_values)``."""
    rows = df.groupBy(column).agg(F.count("*"), F.sum("size")).collect()
    stats = {value: (n, size) for value, n, size in rows}
    return [stats.get(value, (0, 0)) for value in range(num_values)]


def _assign_rank_and_shard(
    df: DataFrame,
    num_cells: int,
    num_shards: int,
    total_bytes: int,
    max_group_bytes: int,
) -> DataFrame:
    """Assign each row a global ``rank`` and the ``shard`` that contains its byte midpoint.

    Key groups of at most ``max_group_bytes`` use the group's midpoint, so they are not split.
    """
    row_offset, byte_offset = (
        long_array_literal(list(accumulate(sizes, initial=0)))[F.col("cell")]
        for sizes in zip(*_collect_size_stats(df, "cell", num_cells))
    )
    cell_window = Window.partitionBy("cell").orderBy("key", "tie")
    running_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = df.select(
        "*",
        (row_offset + F.row_number().over(cell_window) - 1).alias("rank"),
        (byte_offset + F.sum("size").over(running_window)).alias("end"),
    )
    key_window = Window.partitionBy("cell", "key")
    start = F.col("end") - F.col("size")
    end = F.col("end")
    group_start = F.min(start).over(key_window)
    group_end = F.max(end).over(key_window)
    is_small_group = group_end - group_start <= max_group_bytes
    midpoint = (
        F.when(is_small_group, group_start + group_end).otherwise(start + end) / 2
    )
    shard = F.least(
        F.floor(midpoint * (num_shards / total_bytes)), F.lit(num_shards - 1)
    ).cast("int")
    return ranked.select("row", "rank", shard.alias("shard"))
