"""Pack tokenized documents into as few training sequences as possible.

Only a histogram of piece lengths is collected to the driver. The packing plan built from that
histogram assigns a position to the n-th shortest piece, and the pieces are ranked in parallel.
"""

from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
)

from hourmill.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from hourmill.llm.frames import map_batches, settle, text_bytes, with_struct_fields
from hourmill.llm.linear_grouping import PackingBatch, plan_batches
from hourmill.llm.tokens import Encoder
from hourmill.operators.ranking import running_total

# Groupings to try, as (number of groups, maximum fraction of a sequence that counts as small).
GROUPINGS = ((400, 1 / 3), (128, 1 / 4))

_TOKENIZER_BATCH_BYTES = 3 * 1024**2


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    32-bit integers). Only a document's first piece may be shorter than ``capacity``. A null or
    empty text yields a single one-token piece. Every row produces its own pieces, even if its id
    is null or duplicated.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    return map_batches(
        docs.select(col("doc_id").cast("long"), text_bytes().alias("text")),
        partial(_tokenize_and_split_batch, tokenizer, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
        _TOKENIZER_BATCH_BYTES,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, groupings: Sequence[tuple[int, float]] = GROUPINGS
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and ``offset``, with no gaps between pieces.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Ties in length are broken by ``doc_id`` and ``piece``.
    ``plan_batches`` builds one plan per grouping, and the plan with the fewest sequences is used.
    """
    pieces = settle(
        pieces.select("length", "doc_id", "piece", struct("*").alias("row"))
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        length_counts[length] = count
    plans = [plan_batches(length_counts, *grouping) for grouping in groupings]
    best_plan = min(
        plans, key=lambda batches: sum(batch.n_sequences for batch in batches)
    )
    placement_broadcast = pieces.sparkSession.sparkContext.broadcast(_places(best_plan))

    def lookup_placements(ranks: pa.Array) -> pa.Array:
        first_ranks, table = placement_broadcast.value
        row_indices = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        length, first_sequence, offset, n_slots, _ = table[row_indices].T
        sequence_idx, slot_idx = np.divmod(
            ranks.to_numpy() - first_ranks[row_indices], n_slots
        )
        fields = [first_sequence + sequence_idx, offset + slot_idx * length]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    ranked = running_total(pieces, "rank", lit(1), [], ["length", "doc_id", "piece"])
    placement = arrow_udf(lookup_placements, "sequence_id long, offset long")(
        col("rank") - 1
    )
    row = col("row").withField("sequence_id", col("sequence_id"))
    row = row.withField("offset", col("offset"))
    return (
        with_struct_fields(ranked, placement).select(row.alias("row")).select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate(col("parts").ids, lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts").doc_id.alias("doc_ids"),
            col("parts").offset.alias("offsets"),
        )
    )


def _tokenize_and_split_batch(
    tokenizer: Broadcast, capacity: int, end_id: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    # Workers reuse broadcast values across tasks, so this preserves the encoder's word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    token_ids, counts = tokenizer.value["encoder"].encode(batch["text"].to_pylist())
    token_ids = np.insert(token_ids, np.cumsum(counts), end_id).astype("<u4")
    counts = counts + 1
    n_pieces = -(-counts // capacity)
    doc_indices = parent_indices(n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = counts[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(token_ids, counts_to_offsets(ends - starts)),
        }
    )


def _places(batches: list[PackingBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Build a placement table with one row per run of equal-length pieces, shortest first.

    Returns the rank of each run's first piece, and the table.
    """
    rows, first_sequence = [], 0
    for n_sequences, contents in batches:
        offset = 0
        for length, n_slots in contents:
            rows.append(
                (length, first_sequence, offset, n_slots, n_slots * n_sequences)
            )
            offset += length * n_slots
        first_sequence += n_sequences
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return counts_to_offsets(table[:, -1]), table
