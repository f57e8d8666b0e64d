"""Compute corpus-wide aggregates by hashed key and join them back to each document's keys.

Documents are hash-partitioned into blocks. Each block pre-aggregates its values by key and sends
them as packed arrays to the buckets that own those keys. Each bucket reduces the partial aggregates
and responds to every block in request order. This shuffles about four bytes per key instead of a
full row, and a hot key that occurs in every document reaches its bucket only once per block.
"""

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from hourmill.llm.arrays import to_binary_array, run_start_mask, find_runs
from hourmill.llm.frames import row_key, text_bytes

BLOCK_BYTES = 4 * 1024**2


class DocumentBlock(Protocol):
    """A batch of documents with uint64 ``keys`` and one 64-bit value per key."""

    keys: np.ndarray
    values: np.ndarray

    def conclude(self, global_values: np.ndarray) -> pa.Table:
        """Build the block's result from the corpus-wide aggregate of each key."""


def map_reduce_blocks(
    docs: DataFrame,
    read_block: Callable[[pa.Table], DocumentBlock],
    reducer: np.ufunc,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return all blocks' results. ``read_block`` receives ``doc_id``, ``row_key`` and ``text``.

    Keys are identified by their bucket and low 32 bits. The number of buckets equals the number of
    blocks, so about one key in 5,000 collides with another regardless of corpus size.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        text_bytes().alias("text"),
    )
    total_bytes = docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()[
        0
    ]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def aggregate_block(
        block: DocumentBlock,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        buckets = (block.keys >> 32) * np.uint64(n_blocks) >> 32
        return _reduce_by_key(
            buckets << 32 | block.keys & 0xFFFFFFFF, block.values, reducer
        )

    def map_block(rows: pa.Table) -> pa.Table:
        bucketed_keys, values, _ = aggregate_block(read_block(rows.sort_by("row_key")))
        starts, _ = find_runs(bucketed_keys >> 32)
        offsets = np.append(starts, len(bucketed_keys))
        return pa.table(
            {
                "block": np.full(len(starts), rows["block"][0].as_py(), np.int32),
                "bucket": (bucketed_keys[starts] >> 32).astype(np.int32),
                "codes": to_binary_array(bucketed_keys.astype(np.uint32), offsets),
                "values": to_binary_array(values, offsets),
            }
        )

    def reduce_bucket(partials: pa.Table) -> pa.Table:
        (codes, offsets), (values, _) = unpack_arrays(
            partials["codes"], np.uint32
        ), unpack_arrays(partials["values"])
        _, global_values, inverse = _reduce_by_key(codes, values, reducer)
        # Most keys occur in only one block, so most deltas are zero and compress well.
        deltas = to_binary_array(global_values[inverse] - values, offsets)
        return partials.select(["block", "bucket"]).append_column("changes", deltas)

    def finalize_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = read_block(rows.sort_by("row_key"))
        _, values, inverse = aggregate_block(block)
        deltas, _ = unpack_arrays(responses.sort_by("bucket")["changes"])
        return block.conclude((values + deltas)[inverse])

    with_block_id = texts.withColumn(
        "block", pmod(xxhash64("row_key"), n_blocks).cast("int")
    )
    blocks = group_by_index(with_block_id, "block", n_blocks)
    key_schema = "block int, bucket int"
    partials_df = blocks.applyInArrow(
        map_block, f"{key_schema}, codes binary, values binary"
    )
    buckets = group_by_index(partials_df, "bucket", n_blocks)
    responses = buckets.applyInArrow(reduce_bucket, f"{key_schema}, changes binary")
    return blocks.cogroup(group_by_index(responses, "block", n_blocks)).applyInArrow(
        finalize_block, schema
    )


def group_by_index(df: DataFrame, index_column: str, n_groups: int) -> GroupedData:
    """Group rows by a column of zero-based group indices."""
    n_partitions = min(
        n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Partitioning by index distributes groups evenly; hash partitioning would cause skew.
    return df.repartitionById(n_partitions, index_column).groupBy(index_column)


def unpack_arrays(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.int64
) -> tuple[np.ndarray, ...]:
    """Decode a binary column of packed arrays into flattened values and element offsets."""
    buffers = column.to_pylist()
    offsets = np.cumsum([0, *map(len, buffers)]) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(buffers), dtype), offsets


def _reduce_by_key(
    keys: np.ndarray, values: np.ndarray, reducer: np.ufunc
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys, their reduced values and the inverse indices of the input."""
    order = np.argsort(keys)
    is_start = run_start_mask(sorted_keys := keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_start) - 1
    return (
        sorted_keys[is_start],
        reducer.reduceat(values[order], np.flatnonzero(is_start)),
        inverse,
    )
