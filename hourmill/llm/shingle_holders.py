"""Inverted shingle index for finding the candidate sources to compare a passage with.

Postings (shingle, source id) far outnumber documents, so they are stored and shuffled as packed
rows whose binary columns are arrays of 64-bit integers. Only the lowest-id postings of probe
shingles are returned as individual rows.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, size, xxhash64

from hourmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lookup_sorted,
    argsort_hashes,
    merge_intervals,
    parent_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from hourmill.llm.blocks import group_by_index, unpack_arrays
from hourmill.llm.frames import materialise_and_count, map_batches, store
from hourmill.llm.words import Words
from hourmill.operators.joins import join_lookup

# The Bloom filter allocates one 64-bit cell per this many shingles, up to 128 MB.
_SHINGLES_PER_CELL = 6
_PAGE_CELLS = 2**12
_MAX_PAGES = 2**12
# Number of shingles probed at a time, sized to fit in the CPU cache.
_CHUNK = 2**14

# Maximum shingles per stored packed row, since Spark reads thousands of rows at a time.
_PACKET_SHINGLES = 512
_POSTINGS_SCHEMA = "shingles binary, ids binary"


class InvertedShingleIndex:
    """Index from each shingle of ``parts`` to the ``sources`` that contain it.

    Sources have ``source_id`` and ``source``; those with fewer than ``length`` shingles are
    skipped. Parts are segments of the sources, with ``doc_id``, ``text`` and a unique ``part``.
    A shingle has ``width`` words.
    """

    def __init__(
        self,
        sources: DataFrame,
        parts: DataFrame,
        width: int,
        length: int,
        block_bytes: int,
    ) -> None:
        def pack_block_shingles(table: pa.Table) -> pa.Table:
            packed = pa.table(
                _pack_columns(shingles=_distinct(_shingles(table["text"], width)[0]))
            )
            return packed.append_column(
                "block", pa.repeat(table["block"][0], len(packed))
            )

        self._width = width
        self._schema = parts.schema.toDDL()
        self._n_blocks = (
            parts.agg(F.sum(F.length("text"))).first()[0] // block_bytes + 1
        )
        block = pmod(xxhash64("part"), self._n_blocks).cast("int")
        self._blocks = group_by_index(
            parts.withColumn("block", block), "block", self._n_blocks
        )
        query_shingles = self._blocks.applyInArrow(
            pack_block_shingles, "shingles binary, block int"
        )
        self._wanted, n_query_shingles = _materialize_and_count(query_shingles)
        bloom_filter = _build_bloom_filter(self._wanted, n_query_shingles)
        self._holders, n_postings = _materialize_and_count(
            _find_shingle_sources(sources, bloom_filter, width, length)
        )
        bloom_filter.unpersist()
        self._n_buckets = 16 * n_postings // block_bytes + 1

    def with_old_shingles(self) -> DataFrame:
        """Return the parts that share shingles with a lower id, listed in ``old``, rarest first.

        Postings are pre-aggregated, so each shingle is shuffled only once per batch.
        """
        width = self._width
        n_buckets = self._n_buckets
        stats_schema = f"{_POSTINGS_SCHEMA}, counts binary"

        def preaggregate_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
            shingles, ids = _unpack_columns(batch, "ids")
            shingles, ids, counts = _aggregate_shingle_counts(
                shingles, ids, np.ones_like(ids)
            )
            return _pack_by_bucket(n_buckets, shingles, ids=ids, counts=counts)

        def bucket_queries(table: pa.Table) -> pa.Table:
            packed = pa.table(
                _pack_by_bucket(n_buckets, np.sort(*_unpack_columns(table)))
            )
            return packed.append_column(
                "block", pa.repeat(table["block"][0], len(packed))
            )

        def lookup_stats(queries: pa.Table, partial_stats: pa.Table) -> pa.Table:
            totals = _aggregate_shingle_counts(
                *_unpack_columns(partial_stats, "ids", "counts")
            )
            shared = [column[totals[2] > 1] for column in totals]
            query_shingles, offsets = unpack_arrays(queries["shingles"], np.uint64)
            matches, positions = lookup_sorted(shared[0], query_shingles)
            packed = [
                to_binary_array(column[positions], matches.searchsorted(offsets))
                for column in shared
            ]
            return pa.table(
                [queries["block"], *packed], ["block", "shingles", "ids", "counts"]
            )

        def annotate_parts(parts: pa.Table, stats: pa.Table) -> pa.Table:
            return _add_seen_shingles(parts.drop_columns("block"), stats, width)

        partial_stats = map_batches(
            self._holders, preaggregate_postings, f"bucket int, {stats_schema}"
        )
        query_blocks = group_by_index(self._wanted, "block", self._n_blocks)
        queries = query_blocks.applyInArrow(
            bucket_queries, "bucket int, shingles binary, block int"
        )
        buckets = group_by_index(queries, "bucket", n_buckets).cogroup(
            group_by_index(partial_stats, "bucket", n_buckets)
        )
        stats = buckets.applyInArrow(lookup_stats, f"block int, {stats_schema}")
        blocks = self._blocks.cogroup(group_by_index(stats, "block", self._n_blocks))
        parts = blocks.applyInArrow(annotate_parts, f"{self._schema}, old array<long>")
        return parts.filter(size("old") > 0)

    def first(self, parts: DataFrame, depth: int) -> DataFrame:
        """Return the ``depth`` lowest source ids for each shingle in the parts' ``probes``.

        Only ids below the highest ``doc_id`` probing that shingle are included. The materialized
        result has ``shingle``, ``source_id`` and the source's 1-based ``rank``.
        """

        def bucket_queries(batch: pa.RecordBatch) -> pa.RecordBatch:
            shingles = batch["probes"].flatten().to_numpy().view(np.uint64)
            ids = (
                batch["doc_id"]
                .to_numpy()
                .repeat(batch["probes"].value_lengths().to_numpy())
            )
            shingles, ids = _max_id_per_shingle(shingles, ids)
            return _pack_by_bucket(n_buckets, shingles, ids=ids)

        def prefilter_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
            shingles, ids = _unpack_columns(batch, "ids")
            matches = _probe_bloom_filter(bloom_filter.value, shingles)
            shingles, ids, _ = _lowest_ids_per_shingle(
                shingles[matches], ids[matches], depth
            )
            return _pack_by_bucket(n_buckets, shingles, ids=ids)

        def rank_sources(queries: pa.Table, postings: pa.Table) -> pa.Table:
            probes, max_ids = _max_id_per_shingle(*_unpack_columns(queries, "ids"))
            shingles, ids, ranks = _lowest_ids_per_shingle(
                *_unpack_columns(postings, "ids"), depth
            )
            matches, positions = lookup_sorted(probes, shingles)
            matches = matches[ids[matches] < max_ids[positions]]
            return pa.table(_rows(shingles[matches], ids[matches])).append_column(
                "rank", [ranks[matches]]
            )

        n_buckets = self._n_buckets
        schema = f"bucket int, {_POSTINGS_SCHEMA}"
        probes = parts.select("doc_id", "probes")
        queries, count = _materialize_and_count(
            probes.mapInArrow(lambda batches: map(bucket_queries, batches), schema)
        )
        bloom_filter = _build_bloom_filter(queries.select("shingles"), count)
        postings = map_batches(self._holders, prefilter_postings, schema)
        buckets = group_by_index(queries, "bucket", n_buckets).cogroup(
            group_by_index(postings, "bucket", n_buckets)
        )
        ranked = store(
            buckets.applyInArrow(
                rank_sources, "shingle long, source_id long, rank long"
            )
        )
        bloom_filter.unpersist()
        return ranked


def select_probe_shingles(
    shingles: np.ndarray,
    uncovered: np.ndarray,
    seen: np.ndarray,
    length: int,
    similarity: float,
) -> np.ndarray:
    """Select probes such that any source covering an ``uncovered`` shingle contains at least one.

    ``seen`` lists the shingles that can occur in a source, rarest first. If all of them together
    cannot form a passage, the result is empty.
    """
    order = np.argsort(seen)
    ranks = np.full(len(shingles), -1)
    matches, positions = lookup_sorted(seen[order], shingles)
    ranks[matches] = order[positions]
    if (
        not len(matches)
        or matches[-1] - matches[0] + 1 < length
        or not uncovered[matches].any()
    ):
        return seen[:0]
    # Similarity is set-based, so only a shingle that occurs once is guaranteed to count as a miss.
    order = shingles.argsort()
    is_unique = np.empty(len(shingles), bool)
    run_mask = run_start_mask(shingles[order])
    run_mask[:-1] &= run_mask[1:]
    is_unique[order] = run_mask

    def find_candidate_spans(n_probes: int) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest passage per start if a source lacks the ``n_probes`` rarest shingles."""
        allowed = ranks >= n_probes
        starts = allowed.nonzero()[0]
        excess_misses = (is_unique & ~allowed).cumsum()[starts] - (
            1 - similarity
        ) * starts
        thresholds = (
            np.minimum.accumulate(excess_misses[::-1])[::-1] - 1 + similarity - 1e-9
        )
        last_indices = thresholds.searchsorted(excess_misses, "right") - 1
        is_uncovered = uncovered[starts]
        ends = starts[last_indices] + 1
        cum_uncovered = is_uncovered.cumsum()
        is_candidate = (ends - starts >= length) & (
            cum_uncovered[last_indices] > cum_uncovered - is_uncovered
        )
        return starts[is_candidate], ends[is_candidate]

    starts, ends = find_candidate_spans(0)
    if not len(starts):
        return seen[:0]
    starts, ends = merge_intervals(starts, ends)
    n_probes = bisect_left(
        range(len(seen)), True, key=lambda n: not len(find_candidate_spans(n)[0])
    )
    span_ranks = _distinct(ranks[concat_ranges(starts, ends - starts)])
    return seen[span_ranks[(span_ranks >= 0) & (span_ranks < n_probes)]]


def _find_shingle_sources(
    sources: DataFrame, cells: Broadcast, width: int, length: int
) -> DataFrame:
    """Return packed, deduplicated postings for every shingle that passes the Bloom filter."""

    def build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, counts = _shingles(batch["source"], width)
        matches = _probe_bloom_filter(cells.value, shingles)
        row_indices = counts.cumsum().searchsorted(matches, "right")
        order = argsort_hashes(shingles := shingles[matches])
        shingles = shingles[order]
        row_indices = row_indices[order]
        keep_mask = (run_start_mask(shingles) | run_start_mask(row_indices)) & (
            counts[row_indices] >= length
        )
        return _pack_columns(
            shingles=shingles[keep_mask],
            ids=batch["source_id"].to_numpy()[row_indices[keep_mask]],
        )

    def explode_postings(packed: pa.RecordBatch) -> pa.RecordBatch:
        return _rows(*_unpack_columns(packed, "ids"))

    def pack_postings(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in partition:
            yield _pack_columns(
                shingles=batch["shingle"].to_numpy(), ids=batch["source_id"].to_numpy()
            )

    id_counts = sources.groupBy("source_id").count()
    duplicate_ids, n_duplicate_ids = materialise_and_count(
        store, id_counts.filter("count > 1").select("source_id")
    )
    if not n_duplicate_ids:
        return map_batches(sources, build_postings, _POSTINGS_SCHEMA)
    # Rows that share an id count as one source, so deduplicate their postings across batches.
    unique_id_postings, duplicate_id_postings = (
        map_batches(
            join_lookup(sources, duplicate_ids, ["source_id"], how),
            build_postings,
            _POSTINGS_SCHEMA,
        )
        for how in ("anti", "semi")
    )
    deduplicated = map_batches(
        duplicate_id_postings, explode_postings, "shingle long, source_id long"
    ).distinct()
    return unique_id_postings.union(
        deduplicated.mapInArrow(pack_postings, _POSTINGS_SCHEMA)
    )


def _add_seen_shingles(parts: pa.Table, stats: pa.Table, width: int) -> pa.Table:
    shared_shingles, min_ids, source_counts = _aggregate_shingle_counts(
        *_unpack_columns(stats, "ids", "counts")
    )
    frequency_order = np.lexsort((shared_shingles.view(np.int64), source_counts))
    ranks = np.empty_like(source_counts)
    ranks[frequency_order] = np.arange(len(shared_shingles))
    shingles, counts = _shingles(parts["text"], width)
    order = argsort_hashes(shingles)
    matches, positions = lookup_sorted(shared_shingles, shingles[order])
    row_indices = parent_indices(counts)[order[matches]]
    is_seen = min_ids[positions] < parts["doc_id"].to_numpy()[row_indices]
    row_rank_keys = _distinct(row_indices[is_seen] << 32 | ranks[positions[is_seen]])
    seen = shared_shingles[frequency_order[row_rank_keys & 0xFFFFFFFF]].view(np.int64)
    sizes = np.bincount(row_rank_keys >> 32, minlength=len(parts))
    return parts.append_column("old", to_list_array(seen, sizes))


def _shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return Words([text.lower() for text in texts.to_pylist()]).shingles(width)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def _aggregate_shingle_counts(
    shingles: np.ndarray, ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct shingles with the minimum id and total count of each."""
    order = argsort_hashes(shingles)
    starts, _ = find_runs(shingles := shingles[order])
    min_ids = np.minimum.reduceat(ids[order], starts)
    return shingles[starts], min_ids, np.add.reduceat(counts[order], starts)


def _max_id_per_shingle(
    shingles: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles with the maximum id of each."""
    order = argsort_hashes(shingles)
    starts, _ = find_runs(shingles := shingles[order])
    return shingles[starts], np.maximum.reduceat(ids[order], starts)


def _lowest_ids_per_shingle(
    shingles: np.ndarray, ids: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the ``depth`` lowest ids per shingle, sorted and with their ranks."""
    order = ids.argsort()
    order = order[argsort_hashes(shingles[order])]
    starts, counts = find_runs(shingles[order])
    counts = np.minimum(counts, depth)
    selected = order[concat_ranges(starts, counts)]
    return (
        shingles[selected],
        ids[selected],
        concat_ranges(np.ones_like(counts), counts),
    )


def _pack_columns(**columns: np.ndarray) -> pa.RecordBatch:
    count = len(columns["shingles"])
    offsets = np.append(np.arange(0, count, _PACKET_SHINGLES), count)
    return pa.record_batch(
        {name: to_binary_array(values, offsets) for name, values in columns.items()}
    )


def _pack_by_bucket(
    n_buckets: int, shingles: np.ndarray, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack shingles into one row per ``bucket``. The shingles must already be sorted."""
    buckets = _bloom_cell_indexes(shingles, n_buckets)
    starts, _ = find_runs(buckets)
    offsets = np.append(starts, len(shingles))
    columns = {"shingles": shingles, **extra_columns}
    packed = {
        name: to_binary_array(values, offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[starts].astype(np.int32), **packed})


def _unpack_columns(
    packed: pa.RecordBatch | pa.Table, *extra_columns: str
) -> list[np.ndarray]:
    return [
        unpack_arrays(packed["shingles"], np.uint64)[0],
        *(unpack_arrays(packed[name])[0] for name in extra_columns),
    ]


def _rows(shingles: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"shingle": shingles.view(np.int64), "source_id": ids})


def _materialize_and_count(packed_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize packed rows and count their shingles in the same pass."""
    observation = Observation()
    packed_df = store(
        packed_df.observe(observation, F.sum(F.length("shingles")).alias("size"))
    )
    return packed_df, (observation.get.get("size") or 0) // 8


def _build_bloom_filter(packed_df: DataFrame, count: int) -> Broadcast:
    n_pages = min(count // (_SHINGLES_PER_CELL * _PAGE_CELLS) + 1, _MAX_PAGES)

    def bucket_by_page(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _pack_by_bucket(n_pages, _distinct(*_unpack_columns(batch)))

    def build_page(table: pa.Table) -> pa.Table:
        (keys,), cells = _unpack_columns(table), np.zeros(_PAGE_CELLS, np.uint64)
        np.bitwise_or.at(
            cells,
            _bloom_cell_indexes(keys, n_pages * _PAGE_CELLS) % _PAGE_CELLS,
            _bloom_bit_masks(keys),
        )
        return pa.table({"page": table["bucket"][:1], "cells": [cells.tobytes()]})

    pages = map_batches(
        packed_df, bucket_by_page, "bucket int, shingles binary"
    ).groupBy("bucket")
    cells = np.zeros((n_pages, _PAGE_CELLS), np.uint64)
    for row in pages.applyInArrow(build_page, "page int, cells binary").collect():
        cells[row.page] = np.frombuffer(row.cells, np.uint64)
    return packed_df.sparkSession.sparkContext.broadcast(cells.ravel())


def _probe_bloom_filter(cells: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return the indices of the shingles that the Bloom filter might contain."""
    might_contain = np.empty(len(shingles), bool)
    for offset in range(0, len(shingles), _CHUNK):
        bits = _bloom_bit_masks(chunk := shingles[offset : offset + _CHUNK])
        might_contain[offset : offset + _CHUNK] = (
            cells.take(_bloom_cell_indexes(chunk, len(cells))) & bits == bits
        )
    return np.flatnonzero(might_contain)


def _bloom_cell_indexes(shingles: np.ndarray, n_cells: int) -> np.ndarray:
    return ((shingles >> 32) * np.uint64(n_cells) >> 32).view(np.int64)


def _bloom_bit_masks(shingles: np.ndarray) -> np.ndarray:
    return 1 << (shingles & 63) | 1 << (shingles >> 6 & 63) | 1 << (shingles >> 12 & 63)
