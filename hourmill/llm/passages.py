"""Remove long passages that are exact or near duplicates of a passage in an earlier document.

For each of several hash functions, the compact windows of all documents are grouped by min-hash,
and each window is assigned the lowest document id in its group. Where windows from enough hash
functions overlap and point to the same document, the passage is verified against that document's
text. A passage in a million documents therefore needs a million comparisons, not all pairs.

The earliest document may contain only a fragment or a dissimilar variant. Any part of a candidate
segment left uncovered is therefore compared with other documents that contain its shingles, until
it is covered or no remaining document could be similar enough.
"""

from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    exists,
    explode,
    flatten,
    floor,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hourmill.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    merge_intervals,
    mix64,
    parent_indices,
    run_start_mask,
)
from hourmill.llm.blocks import BLOCK_BYTES, map_reduce_blocks
from hourmill.llm.compact_windows import (
    SourceIndex,
    find_candidate_starts,
    build_compact_windows,
    rolling_sums,
)
from hourmill.llm.frames import (
    SMALL_BATCH_CONF,
    join_on_row_key,
    materialise_and_count,
    map_batches,
    settle,
    store,
    text_bytes,
    replace_spans,
)
from hourmill.llm.pair_screen import CandidatePairFilter
from hourmill.llm.shingle_holders import InvertedShingleIndex, select_probe_shingles
from hourmill.llm.words import Words
from hourmill.operators.joins import join_lookup, salted_join
from hourmill.operators.ranking import running_total
from hourmill.session import temporary_settings

# Each probe's posting list is scanned in id order, to a depth that grows geometrically per round.
_INITIAL_POSTING_DEPTH = 8
_POSTING_DEPTH_FACTOR = 16

# Spark estimates a stored table by its compressed size, and duplicate text compresses very well.
_NO_STATIC_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_SEGMENT_SCHEMA = "doc_id long, row_key string, origin long, text binary"
_PASSAGE_FIELDS = (
    "start end n_words source_id source_start source_end similarity".split()
)
_PASSAGE_SCHEMA = (
    "doc_id long, row_key string, source_id long, start long, end long, "
    "source_start long, source_end long, n_words long, similarity double"
)


class PassageRule(NamedTuple):
    """Thresholds and search parameters for detecting duplicate passages.

    Passages must have at least ``min_words`` words, and their sets of ``shingle_words``-word
    shingles must have a Jaccard similarity of at least ``similarity``. A source is looked up if
    ``min_agreeing`` of ``n_hashes`` min-hashes occur in earlier documents. With the defaults,
    passages exactly at the threshold share that many min-hashes with 99% probability.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_hashes: int = 8
    min_agreeing: int = 4

    @property
    def length(self) -> int:
        """The minimum passage length in shingles."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per verified passage that a document shares with a lower-id document.

    The result has ``doc_id``, ``row_key``, ``start`` and ``end`` in code points, ``n_words``, the
    earlier passage's ``source_id``, ``source_start`` and ``source_end``, and the exact
    ``similarity``. Words are split on ASCII whitespace, with A-Z lowercased. Null, empty and short
    texts have no passages. Rows with a null id are ignored, and rows that share an id are not
    matched against each other.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    build_block = partial(_WindowBlock, rule)
    schema = f"{_SEGMENT_SCHEMA}, source_ids array<long>"
    sources = docs.select(col("doc_id").cast("long"), text_bytes()).toDF(
        "source_id", "source"
    )
    with temporary_settings(
        docs.sparkSession, _NO_STATIC_BROADCAST_CONF | SMALL_BATCH_CONF
    ):
        segments = settle(
            map_reduce_blocks(docs, build_block, np.minimum, schema, block_bytes)
        )
        candidates = segments.withColumn("source_id", explode("source_ids")).drop(
            "source_ids"
        )
        pairs = salted_join(
            candidates, _filter_referenced_sources(candidates, sources), ["source_id"]
        )
        matches = store(
            map_batches(
                pairs, partial(_verify_candidates, rule), _PASSAGE_SCHEMA
            ).distinct()
        )
        return _search_additional_sources(
            segments.drop("source_ids"), matches, sources, rule, block_bytes
        )


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the ``find_repeated_passages`` matches from ``text``, keeping first occurrences.

    Adds the sorted ``passages`` and ``n_removed_chars``. Every row is kept, even if its text
    becomes empty. Rows without passages keep their original text, including nulls.
    """
    matches = find_repeated_passages(docs, rule, block_bytes)
    passage = struct(*_PASSAGE_FIELDS)
    passages_by_row = matches.groupBy("row_key").agg(
        array_sort(collect_list(passage)).alias("passages")
    )
    n_chars = coalesce(F.length("text"), lit(0)).cast("long")
    return (
        join_on_row_key(docs, settle(passages_by_row).hint("merge"))
        .withColumns(
            {"passages": coalesce("passages", array()), "n_removed_chars": n_chars}
        )
        .withColumn("text", replace_spans(col("passages")))
        .withColumn("n_removed_chars", col("n_removed_chars") - n_chars)
    )


def _search_additional_sources(
    segments: DataFrame,
    matches: DataFrame,
    sources: DataFrame,
    rule: PassageRule,
    block_bytes: int,
) -> DataFrame:
    """Extend ``matches`` by searching other documents for the uncovered parts of ``segments``.

    Each part's ``old`` column lists the shingles that an unchecked earlier document may contain. A
    probe is removed from that list once every earlier document containing it has been compared
    with the part.
    """
    extract_uncovered = partial(_extract_uncovered_parts, rule)
    parts = map_batches(
        _with_spans(segments, matches), extract_uncovered, _SEGMENT_SCHEMA
    ).distinct()
    part_key = concat_ws(":", "row_key", "origin", F.length("text"))
    parts, n_parts = materialise_and_count(store, parts.withColumn("part", part_key))
    if not n_parts:
        return matches
    shingle_index = InvertedShingleIndex(
        sources, parts, rule.shingle_words, rule.length, block_bytes
    )
    parts = shingle_index.with_old_shingles()
    source_sizes = store(
        sources.groupBy("source_id").agg(F.sum(F.length("source")).alias("size"))
    )

    array_fields = "spans array<array<long>>, old array<long>, probes array<long>"
    schema = f"{_SEGMENT_SCHEMA}, part string, {array_fields}"
    matches = matches.withColumn("depth", lit(0))
    depth = _INITIAL_POSTING_DEPTH
    while True:
        parts_with_probes = map_batches(
            _with_spans(parts, matches), partial(_add_probes, rule), schema
        )
        parts, n_parts = materialise_and_count(
            store, parts_with_probes.filter(F.size("probes") > 0)
        )
        if not n_parts:
            return _drop_redundant_passages(matches)
        probes = parts.select("part", "doc_id", explode("probes").alias("shingle"))
        postings = shingle_index.first(parts, depth)
        blocks = _assign_source_blocks(postings, source_sizes, block_bytes)
        postings, source_texts = (
            join_lookup(df, blocks, ["source_id"]) for df in (postings, sources)
        )
        parts = store(
            parts.join(_compute_probe_limits(probes, postings, depth), "part")
        )
        tiles = _tiles(parts, source_texts, block_bytes)
        new_matches = store(
            tiles.applyInArrow(lambda rows: _verify_tile(rule, rows), _PASSAGE_SCHEMA)
        )
        matches = matches.union(new_matches.withColumn("depth", lit(depth)))
        parts = parts.withColumn("old", array_except("old", "spent"))
        parts = parts.drop("probes", "limits", "blocks", "spent")
        depth *= _POSTING_DEPTH_FACTOR


def _filter_referenced_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return join_lookup(
        sources, rows.select("source_id").distinct(), ["source_id"], "semi"
    )


def _assign_source_blocks(
    postings: DataFrame, source_sizes: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign a ``block`` to each ``source_id`` in ``postings``.

    A block exceeds ``block_bytes`` by at most the text of one id. Sources are sorted by the
    min-hash of the probes they contain. This co-locates variants of a text, so a part is shuffled
    to a few blocks instead of nearly all of them.
    """
    min_hashes = postings.groupBy("source_id").agg(F.min("shingle").alias("min_hash"))
    order_by = ["min_hash", "source_id"]
    size = col("size")
    offsets = running_total(
        min_hashes.join(source_sizes, "source_id"), "end", size, [], order_by
    )
    return offsets.select(
        "source_id", floor((col("end") - size) / block_bytes).alias("block")
    )


def _compute_probe_limits(
    probes: DataFrame, postings: DataFrame, depth: int
) -> DataFrame:
    """Compute each part's ``limits`` (the last source id per probe) and its sources' ``blocks``.

    ``spent`` lists the exhausted probes, for which no earlier document can lie beyond the limit.
    """
    posting_stats = postings.groupBy("shingle").agg(
        F.max("source_id"), F.max("rank"), collect_set("block")
    )
    probe_stats = probes.join(
        posting_stats.toDF("shingle", "last_id", "n_holders", "blocks"), "shingle"
    )
    is_exhausted = (col("n_holders") < depth) | (col("last_id") >= col("doc_id"))
    return probe_stats.groupBy("part").agg(
        collect_list(struct("shingle", "last_id")).alias("limits"),
        array_distinct(flatten(collect_set("blocks"))).alias("blocks"),
        collect_list(when(is_exhausted, col("shingle"))).alias("spent"),
    )


def _tiles(parts: DataFrame, sources: DataFrame, block_bytes: int) -> GroupedData:
    """Group each source block with the parts that probe it, about ``block_bytes`` at a time.

    Each text is shuffled once per tile, and pairs are generated only inside tasks.
    """
    columns = ["doc_id", "row_key", "origin", "text", "spans", "limits"]
    block_parts = parts.select(*columns, explode("blocks").alias("block"))
    part_bytes = F.length("text") + 16 * (
        F.size("limits") + F.size(coalesce("spans", array()))
    )
    tile_counts = block_parts.groupBy("block").agg(
        ceil(F.sum(part_bytes) / block_bytes).alias("n_tiles")
    )
    rows = join_lookup(
        block_parts.unionByName(sources, allowMissingColumns=True),
        tile_counts,
        ["block"],
    )
    part_tile = array(pmod(xxhash64("row_key", "origin"), col("n_tiles")))
    tiles = when(isnull("source_id"), part_tile).otherwise(
        sequence(lit(0), col("n_tiles") - 1)
    )
    return rows.withColumn("tile", explode(tiles)).groupBy("block", "tile")


def _with_spans(segments: DataFrame, matches: DataFrame) -> DataFrame:
    spans = matches.groupBy("row_key").agg(
        collect_set(array("start", "end")).alias("spans")
    )
    return segments.drop("spans").join(spans, "row_key", "left")


def _drop_redundant_passages(matches: DataFrame) -> DataFrame:
    """Drop additional-source matches contained in one from an earlier round or lower source id."""

    def append_unless_redundant(acc: Column, match: Column) -> Column:
        is_contained = exists(
            acc, lambda prev: (prev.start <= match.start) & (match.end <= prev.end)
        )
        return when((match.depth > 0) & is_contained, acc).otherwise(
            array_append(acc, match)
        )

    passage = struct(*dict.fromkeys(["depth", "source_id", *_PASSAGE_FIELDS]))
    sorted_passages = array_sort(collect_list(passage)).alias("passages")
    deduplicated = aggregate(
        "passages", F.slice("passages", 1, 0), append_unless_redundant
    )
    rows = matches.groupBy("doc_id", "row_key").agg(sorted_passages)
    return rows.select("doc_id", "row_key", inline(deduplicated)).select(
        matches.drop("depth").columns
    )


class _WindowBlock:
    """The compact windows of a block, keyed by their min-hashes."""

    def __init__(self, rule: PassageRule, rows: pa.Table) -> None:
        self._rule, self._rows = rule, rows
        self._words = Words([text.lower() for text in rows["text"].to_pylist()])
        shingles, self._counts = self._words.shingles(rule.shingle_words)
        windows = []
        keys = []
        hashes = np.empty_like(shingles)
        for multiplier in mix64(np.arange(1, rule.n_hashes + 1, dtype=np.uint64)) | 1:
            np.multiply(shingles, multiplier, out=hashes)
            windows.append(build_compact_windows(hashes, self._counts, rule.length))
            keys.append(mix64(hashes[windows[-1][1]]))
        self._windows = np.concatenate(windows, axis=1)
        self.keys = np.concatenate(keys)
        self._owners = (
            np.searchsorted(counts_to_offsets(self._counts), self._windows[1], "right")
            - 1
        )
        self.values = rows["doc_id"].to_numpy()[self._owners]

    def conclude(self, min_doc_ids: np.ndarray) -> pa.Table:
        """Return segments with enough previously seen min-hashes, and their candidate sources."""
        words = self._words
        rule = self._rule
        seen_earlier = min_doc_ids < self.values
        # Map all documents onto one global axis, with padding between them.
        padding = 2 * rule.length
        doc_offsets = counts_to_offsets(self._counts + padding)
        windows = self._windows[:, seen_earlier] + padding * self._owners[seen_earlier]
        starts, ends = find_candidate_starts(windows, rule.length, rule.min_agreeing)
        starts, ends = merge_intervals(starts, ends - 1 + padding)
        positions, source_ids = _find_candidate_sources(
            windows, min_doc_ids[seen_earlier], doc_offsets[-1], rule
        )
        segment_indices = np.searchsorted(starts, positions, "right") - 1
        order = np.lexsort((source_ids, segment_indices))
        order = order[
            run_start_mask(segment_indices[order]) | run_start_mask(source_ids[order])
        ]
        segment_indices = segment_indices[order]
        source_ids = source_ids[order]
        doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1

        # Extend each side by half a passage so that verification can find the true boundaries.
        first_words = starts - doc_offsets[doc_indices] - rule.length // 2
        last_words = (
            np.minimum(first_words + ends - starts, self._counts[doc_indices])
            + rule.shingle_words
            - 2
        )
        byte_starts = words.starts[
            words.bounds[doc_indices] + np.maximum(first_words, 0)
        ]
        byte_ends = words.ends[words.bounds[doc_indices] + last_words]
        texts = [
            words.data[start:end].tobytes()
            for start, end in zip(byte_starts, byte_ends)
        ]
        return pa.table(
            {
                "doc_id": self._rows["doc_id"].take(doc_indices),
                "row_key": self._rows["row_key"].take(doc_indices),
                "origin": words.code_points(doc_indices, byte_starts)[0],
                "text": pa.array(texts, pa.binary()),
                "source_ids": to_list_array(
                    source_ids, np.bincount(segment_indices, minlength=len(starts))
                ),
            }
        )


def _find_candidate_sources(
    windows: np.ndarray, min_doc_ids: np.ndarray, axis_length: int, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate passage starts and the source id to verify each against."""
    distinct_ids, source_indices = np.unique(min_doc_ids, return_inverse=True)
    candidate_starts, _ = find_candidate_starts(
        windows + axis_length * source_indices, rule.length, rule.min_agreeing
    )
    source_indices, candidate_starts = np.divmod(candidate_starts, axis_length)
    # A passage of common phrases points to many documents. It cannot predate the latest of them.
    starts, ends = find_candidate_starts(windows, rule.length, rule.n_hashes)
    starts, ends = merge_intervals(starts, ends - 1 + rule.length)
    order = np.argsort(windows[1])
    bounds = np.searchsorted(
        windows[1, order], np.stack([starts, ends], axis=1).ravel()
    )
    latest_ids = np.maximum.reduceat(np.append(min_doc_ids[order], 0), bounds)[::2]
    return np.append(candidate_starts, starts), np.append(
        distinct_ids[source_indices], latest_ids
    )


def _extract_uncovered_parts(rule: PassageRule, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Extract the parts of segments outside ``spans``, padded by a passage length on each side."""
    words, parts = Words(rows["text"].to_pylist()), []
    for row_idx, uncovered in enumerate(_uncovered_shingle_masks(words, rows, rule)):
        positions = np.flatnonzero(uncovered)
        intervals = np.clip(
            [positions - rule.length, positions + rule.length + 1], 0, len(uncovered)
        )
        parts += [(row_idx, *part) for part in zip(*merge_intervals(*intervals))]
    row_indices, starts, ends = np.array(parts, np.int64).reshape(-1, 3).T
    byte_starts = words.starts[words.bounds[row_indices] + starts]
    byte_ends = words.ends[words.bounds[row_indices] + ends + rule.shingle_words - 2]
    texts = [
        words.data[start:end].tobytes() for start, end in zip(byte_starts, byte_ends)
    ]
    return pa.record_batch(
        {name: rows[name].take(row_indices) for name in ("doc_id", "row_key")}
        | {
            "origin": rows["origin"].to_numpy()[row_indices]
            + words.code_points(row_indices, byte_starts)[0]
        }
        | {"text": pa.array(texts, pa.binary())}
    )


def _uncovered_shingle_masks(
    words: Words, rows: pa.RecordBatch, rule: PassageRule
) -> list[np.ndarray]:
    """Return a mask for each row marking the shingles that have a word outside its ``spans``."""
    row_indices = parent_indices(
        pc.list_value_length(rows["spans"]).fill_null(0).to_numpy()
    )
    spans = pc.list_flatten(rows["spans"], recursive=True).to_numpy().reshape(-1, 2).T
    # Use global code point offsets across the concatenated texts.
    word_offsets, text_offsets = words.code_points(
        np.zeros(1, np.int64), words.starts, words.text_starts
    )
    spans = spans - rows["origin"].to_numpy()[row_indices] + text_offsets[row_indices]
    bounds = np.searchsorted(
        word_offsets,
        np.clip(spans, text_offsets[row_indices], text_offsets[row_indices + 1]),
    )
    bounds = np.stack(merge_intervals(*bounds), axis=1).ravel()
    run_lengths = np.diff(bounds, prepend=0, append=len(word_offsets))
    uncovered_words = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    uncovered_shingles = rolling_sums(uncovered_words, rule.shingle_words) > 0
    ends = np.maximum(words.bounds[1:] - rule.shingle_words + 1, 0)
    return [
        uncovered_shingles[start:end]
        for start, end in zip(words.bounds.tolist(), ends.tolist())
    ]


def _add_probes(rule: PassageRule, rows: pa.RecordBatch) -> pa.RecordBatch:
    words, shingles = _shingle_texts(rows["text"], rule)
    seen_shingles = (hashes.values.to_numpy().view(np.uint64) for hashes in rows["old"])
    probes = [
        select_probe_shingles(*part, rule.length, rule.similarity).view(np.int64)
        for part in zip(
            shingles, _uncovered_shingle_masks(words, rows, rule), seen_shingles
        )
    ]
    parts = rows.select(["doc_id", "row_key", "origin", "text", "part", "spans", "old"])
    return parts.append_column("probes", pa.array(probes, pa.list_(pa.int64())))


def _verify_candidates(rule: PassageRule, pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Verify candidate passages against the full text of their sources."""
    encoded_sources = pairs["source"].dictionary_encode()
    words, passages = _shingle_texts(pairs["text"], rule)
    source_words, source_shingles = _shingle_texts(encoded_sources.dictionary, rule)
    sources = list(map(SourceIndex, source_shingles))
    matches = [
        (row_idx, source_idx, *match)
        for row_idx, source_idx in enumerate(encoded_sources.indices.to_pylist())
        for match in sources[source_idx].matches(
            passages[row_idx], rule.length, rule.similarity
        )
    ]
    source_ids = pairs["source_id"].to_numpy()[[row_idx for row_idx, *_ in matches]]
    return pa.record_batch(
        _build_passage_columns(rule, matches, pairs, words, source_words, source_ids)
    )


def _verify_tile(rule: PassageRule, tile: pa.Table) -> pa.Table:
    """Find matches that extend each part's ``spans`` in earlier sources containing its probes."""
    parts = tile.filter(pc.is_null(tile["source_id"]))
    sources = tile.select(["source_id", "source"]).drop_null().sort_by("source_id")
    words, passages = _shingle_texts(parts["text"], rule)
    source_words, source_shingles = _shingle_texts(sources["source"], rule)
    masks = list(_uncovered_shingle_masks(words, parts, rule))
    pair_filter = CandidatePairFilter(
        passages, source_shingles, masks, rule.length, rule.similarity
    )

    ids = sources["source_id"].to_numpy()
    limits = parts["limits"].combine_chunks()
    part_indices = limits.value_parent_indices().to_numpy()
    probes, last_ids = (field.to_numpy() for field in limits.flatten().flatten())
    last_ids = np.minimum(last_ids, parts["doc_id"].to_numpy()[part_indices] - 1)
    candidates = pair_filter.holders(
        part_indices, probes.view(np.uint64), ids.searchsorted(last_ids, "right")
    )
    get_source = lru_cache(1)(
        lambda source_idx: SourceIndex(source_shingles[source_idx])
    )
    matches = [
        (row_idx, source_idx, *match)
        for pairs in candidates
        for row_idx, source_idx in pair_filter.promising(*pairs)
        for match in get_source(source_idx).matches(
            passages[row_idx], rule.length, rule.similarity, masks[row_idx]
        )
    ]
    source_ids = ids[[source_idx for _, source_idx, *_ in matches]]
    return pa.table(
        _build_passage_columns(rule, matches, parts, words, source_words, source_ids)
    )


def _build_passage_columns(
    rule: PassageRule,
    matches: list[tuple],
    segments: pa.RecordBatch | pa.Table,
    words: Words,
    source_words: Words,
    source_ids: np.ndarray,
) -> dict[str, np.ndarray | pa.Array]:
    """Build passage columns from ``(segment index, source index, *PassageMatch)`` tuples."""
    table = np.array(matches, np.float64).reshape(-1, 7).T
    row_indices, source_indices, _, starts, ends, source_starts, source_ends = (
        table.astype(np.int64)
    )

    def to_char_spans(
        words: Words, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list:
        first_words, last_words = words.bounds[text_indices] + [
            starts,
            ends + rule.shingle_words - 2,
        ]
        return words.code_points(
            text_indices, words.starts[first_words], words.ends[last_words]
        )

    passage_spans = segments["origin"].to_numpy()[row_indices] + to_char_spans(
        words, row_indices, starts, ends
    )
    source_spans = to_char_spans(
        source_words, source_indices, source_starts, source_ends
    )
    return (
        {name: segments[name].take(row_indices) for name in ("doc_id", "row_key")}
        | {"source_id": source_ids}
        | dict(
            zip(
                ("start", "end", "source_start", "source_end"),
                (*passage_spans, *source_spans),
            )
        )
        | {"n_words": ends - starts + rule.shingle_words - 1, "similarity": table[2]}
    )


def _shingle_texts(
    texts: pa.Array, rule: PassageRule
) -> tuple[Words, list[np.ndarray]]:
    words = Words([text.lower() for text in texts.to_pylist()])
    shingles, counts = words.shingles(rule.shingle_words)
    return words, [
        shingles[start:end]
        for start, end in pairwise(counts_to_offsets(counts).tolist())
    ]
