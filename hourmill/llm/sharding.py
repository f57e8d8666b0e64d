"""Range-partition documents into shards of nearly equal byte size using sampled splitters.

Documents are ordered by text hash and then by id. This mixes sources and languages, and keeps
duplicate texts adjacent while still allowing a large group of duplicates to span shards.
"""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from hourmill.llm.frames import bind_once, long_array, settle
from hourmill.workspace import unique_name

# Per-record size in addition to the text.
RECORD_OVERHEAD_BYTES = 16

# Number of keys sampled per output range.
_SAMPLES_PER_RANGE = 16

ShardKey = tuple[int, int]


@dataclass(frozen=True)
class ShardPlan:
    """Key range boundaries, with each range's shard and starting slot within that shard."""

    splitters: list[ShardKey]
    shards: list[int]
    first_slots: list[int]

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``size``, ``shard`` and ``slot`` to the documents this plan was built from."""
        key_col = unique_name("key")
        range_col = unique_name("range")
        with_ranges = docs.withColumns({key_col: _shard_key(), "size": _size()})
        with_ranges = with_ranges.withColumn(
            range_col, _range_index(col(key_col), self.splitters)
        )
        row_offset = (
            row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
        )
        shard_columns = {
            "shard": long_array(self.shards)[col(range_col)].cast("int"),
            "slot": long_array(self.first_slots)[col(range_col)] + row_offset,
        }
        return with_ranges.withColumns(shard_columns).drop(key_col, range_col)


def plan_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.002,
    range_bytes: int = 4 * 1024**3,
) -> ShardPlan:
    """Choose splitters and assign consecutive key ranges to shards 0 to ``n_shards - 1``.

    Starting from a single range, each iteration computes exact range sizes and splits oversized
    ranges at the quantiles of a size-weighted key sample. A range is oversized if it exceeds
    ``range_bytes`` or 1/16 of a shard, or ``tolerance`` of a shard if it crosses a shard boundary.
    Shard sizes therefore deviate from the mean by at most that fraction plus one document, and no
    task sorts more than one range. Sampling is hash-based, so the plan is deterministic.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    key_stats = settle(
        docs.groupBy(_shard_key().alias("key")).agg(
            F.sum(_size()).alias("size"), _rows()
        )
    )
    splitters: list[ShardKey] = []
    while True:
        with_ranges = key_stats.withColumn("range", _range_index(col("key"), splitters))
        sums = [F.sum("size").alias("size"), F.sum("n_rows").alias("n_rows")]
        range_stats = sorted(
            with_ranges.groupBy("range")
            .agg(*sums, F.max("size").alias("most"))
            .collect()
        )
        shard_bytes = sum(stats.size for stats in range_stats) / n_shards
        target_sizes = [0] * (len(splitters) + 1)
        byte_offset = 0
        for stats in range_stats:
            crosses_boundary = (
                byte_offset // shard_bytes != (byte_offset + stats.size) // shard_bytes
            )
            limit = min(shard_bytes / 16, range_bytes)
            if crosses_boundary and stats.size - stats.most <= limit:
                limit = min(limit, shard_bytes * tolerance)
            if stats.size - stats.most > limit:
                target_sizes[stats.range] = max(1, int(limit / 2))
            byte_offset += stats.size
        if not any(target_sizes):
            return _assign_ranges_to_shards(splitters, range_stats, shard_bytes)
        splitters = sorted(
            splitters + _split_ranges(with_ranges, target_sizes, seed=len(splitters))
        )


def assign_shards(docs: DataFrame, n_shards: int, **options: float) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 16), ``shard`` and ``slot`` (contiguous from 0 per shard).

    Null text counts as zero bytes, and null ids sort first. Rows with the same id and text get
    consecutive slots in the same shard. Documents are never split, so some shards stay empty if
    there are fewer documents than shards or a document is larger than a shard. ``options`` are
    passed to ``plan_shards``.
    """
    return plan_shards(docs, n_shards, **options).assign(docs)


def write_shards(docs: DataFrame, path: str, n_shards: int, **options: float) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded = assign_shards(docs, n_shards, **options)
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _shard_key() -> Column:
    doc_id = coalesce(col("doc_id").cast("long"), lit(-(2**63)))
    return struct(xxhash64("text").alias("hash"), doc_id.alias("id"))


def _size() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def _rows() -> Column:
    return F.count("*").alias("n_rows")


def _range_index(key: Column, splitters: list[ShardKey]) -> Column:
    """Count the splitters less than or equal to ``key`` using binary search."""
    hashes, ids = (
        long_array(splitter[field] for splitter in splitters) for field in (0, 1)
    )
    steps = long_array(2**bit for bit in reversed(range(len(splitters).bit_length())))

    def is_at_or_before_key(index: Column) -> Column:
        splitter = struct(get(hashes, index).alias("hash"), get(ids, index).alias("id"))
        return (index < len(splitters)) & (splitter <= key)

    def advance(count: Column, step: Column) -> Column:
        return count + when(
            bind_once(count + step - 1, is_at_or_before_key), step
        ).otherwise(0)

    return aggregate(steps.cast("array<int>"), lit(0), advance)


def _split_ranges(
    with_ranges: DataFrame, target_sizes: list[int], seed: int
) -> list[ShardKey]:
    """Return splitters that divide each range with a nonzero target into parts of about that many bytes."""
    stride = long_array(target_sizes)[col("range")] / _SAMPLES_PER_RANGE
    uniform = pmod(xxhash64("key", lit(seed)), lit(2**40)) / 2**40
    sample = with_ranges.filter((stride > 0) & (uniform * stride < col("size")))
    weighted = sample.select("key.hash", "key.id", "range", greatest("size", stride))
    splitters, running_bytes = [], defaultdict(float)
    for text_hash, doc_id, range_id, weight in sorted(weighted.collect()):
        if (
            running_bytes[range_id]
            and running_bytes[range_id] + weight > target_sizes[range_id]
        ):
            splitters.append((text_hash, doc_id))
            running_bytes[range_id] = 0
        running_bytes[range_id] += weight
    return splitters or _split_ranges(with_ranges, target_sizes, seed + 1)


def _assign_ranges_to_shards(
    splitters: list[ShardKey], range_stats: list[Row], shard_bytes: float
) -> ShardPlan:
    """Assign each range to the shard that contains its byte midpoint."""
    shards = [0] * (len(splitters) + 1)
    first_slots = [0] * (len(splitters) + 1)
    byte_offset, rows_per_shard = 0, defaultdict(int)
    for stats in range_stats:
        shard = int((byte_offset + stats.size / 2) / shard_bytes)
        shards[stats.range], first_slots[stats.range] = shard, rows_per_shard[shard]
        byte_offset += stats.size
        rows_per_shard[shard] += stats.n_rows
    return ShardPlan(splitters, shards, first_slots)
