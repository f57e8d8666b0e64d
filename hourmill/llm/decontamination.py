"""Detect and remove benchmark contamination in training documents, using an FM-index per shard.

A shard is a batch of whole documents within one task. The task that reads a shard indexes it and
searches it for every benchmark n-gram, so the corpus is never shuffled. Words are compared by their
bytes, not by hashes.
"""

import math
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, pmod, struct, xxhash64

from hourmill.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    merge_intervals,
    parent_indices,
    concat_ranges,
)
from hourmill.llm.fm_index import FmIndex
from hourmill.llm.frames import (
    apply_text_udf,
    settle,
    text_bytes,
    with_struct_fields,
    replace_spans,
)
from hourmill.llm.words import NOT_ALPHANUMERIC, Words

_SPAN_FIELDS = ("start", "end", "first_word", "n_words")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_RESULT_SCHEMA = (
    f"n_words: long, n_hit: long, item_ids: array<string>, spans: {_SPANS_TYPE}"
)

# Document separator symbol, which never occurs in an n-gram. Word IDs start after it.
_BETWEEN = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    block_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Flag the words in ``docs`` that match a benchmark n-gram of ``window`` words.

    ``benchmark`` has ``item_id`` and ``text``; an item shorter than the window is a single n-gram.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Adds:

    - ``n_words`` and ``n_hit``: the total word count and the count covered by matching n-grams;
    - ``item_ids``: the distinct IDs of the matched items, as sorted strings;
    - ``spans``: the merged matches, in code points (``start``, ``end``) and in words;
    - ``contaminated``: whether at least one word, and at least ``percent`` percent of words, match.

    The benchmark's size is computed and it is broadcast in blocks of about ``block_bytes``, with one
    corpus pass per block. Null and empty texts have no words in either input. Items with a null ID
    still match but are omitted from ``item_ids``. Each row is evaluated in full and independently,
    regardless of its ID.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    match_columns = {
        "spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    for block in range(n_blocks):
        if block:
            docs, match_columns = settle(docs), {
                name: col(name) for name in match_columns
            }
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        ngrams = docs.sparkSession.sparkContext.broadcast(
            _build_ngram_index(block_items.toArrow(), window)
        )
        docs = with_struct_fields(
            docs,
            apply_text_udf(
                partial(_search_shard, ngrams), _RESULT_SCHEMA, **match_columns
            ),
        )
    n_hit = col("n_hit")
    return docs.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= percent * col("n_words"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, cut_spans: bool = False, **options: int
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving the input columns.

    With ``cut_spans``, also remove any matched spans from the remaining documents.
    """
    nested_docs = docs.select(struct("*").alias("row"), "text")
    clean_docs = find_contamination(nested_docs, benchmark, **options).filter(
        ~col("contaminated")
    )
    if cut_spans:
        clean_docs = clean_docs.withColumn(
            "row", col("row").withField("text", replace_spans(col("spans")))
        )
    return clean_docs.select("row.*")


def _build_ngram_index(items: pa.Table, window: int) -> dict[str, Any]:
    """Dictionary-encode the items' words and represent each n-gram as a slice of the word IDs."""
    words = Words(
        [text.lower() for text in items["text"].to_pylist()], NOT_ALPHANUMERIC
    )
    encoded = words.spellings().dictionary_encode()
    ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
    return {
        "vocabulary": encoded.dictionary,
        "words": encoded.indices.to_numpy(),
        "starts": concat_ranges(words.bounds[:-1], ngram_counts),
        "lengths": np.repeat(np.minimum(words.counts, window), ngram_counts),
        "items": parent_indices(ngram_counts),
        "item_ids": items["item_id"].to_pylist(),
    }


def _search_shard(shared: Broadcast, shard: pa.RecordBatch) -> dict[str, Any]:
    ngrams, n_docs = shared.value, shard.num_rows
    words = Words(
        [text.lower() for text in shard["text"].to_pylist()], NOT_ALPHANUMERIC
    )
    encoded = words.spellings().dictionary_encode()
    shard_symbols = np.insert(
        encoded.indices.to_numpy() + _BETWEEN + 1, words.bounds[1:], _BETWEEN
    )
    index = FmIndex(shard_symbols)
    doc_starts = counts_to_offsets(words.counts + 1)

    symbol_lookup = pc.add(
        pc.index_in(ngrams["vocabulary"], encoded.dictionary), _BETWEEN + 1
    )
    query_symbols = symbol_lookup.fill_null(-1).to_numpy()[ngrams["words"]]
    rows, counts = index.search(query_symbols, ngrams["starts"], ngrams["lengths"])
    matched_ngrams = np.flatnonzero(counts)
    # Identical n-grams map to the same index rows, so deduplicate to locate them only once.
    (rows, counts, lengths), match_ids = np.unique(
        np.stack([rows, counts, ngrams["lengths"]])[:, matched_ngrams],
        axis=1,
        return_inverse=True,
    )
    starts = index.locate(concat_ranges(rows, counts))

    item_ids_by_match = [set() for _ in rows]
    for match_id, item_index in zip(match_ids.ravel(), ngrams["items"][matched_ngrams]):
        item_ids_by_match[match_id].add(ngrams["item_ids"][item_index])
    item_ids = [set(previous_ids) for previous_ids in shard["item_ids"].to_pylist()]
    doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
    for pair_key in np.unique(parent_indices(counts) * n_docs + doc_indices).tolist():
        item_ids[pair_key % n_docs] |= item_ids_by_match[pair_key // n_docs]

    n_hit, spans = _merge_spans(
        words, starts, np.repeat(lengths, counts), shard["spans"]
    )
    sorted_item_ids = pa.array(
        [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
    )
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "item_ids": sorted_item_ids,
        "spans": spans,
    }


def _merge_spans(
    words: Words, starts: np.ndarray, lengths: np.ndarray, previous_spans: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return each document's matched word count and merged spans, including previous blocks."""
    doc_starts = counts_to_offsets(words.counts + 1)
    n_docs = len(words.counts)
    flat_spans = previous_spans.flatten()
    doc_offsets = np.repeat(doc_starts[:-1], previous_spans.value_lengths().to_numpy())
    starts = np.append(starts, doc_offsets + flat_spans.field("first_word").to_numpy())
    lengths = np.append(lengths, flat_spans.field("n_words").to_numpy())
    starts, ends = merge_intervals(starts, starts + lengths)
    doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
    char_offsets = words.code_points(
        doc_indices,
        words.starts[starts - doc_indices],
        words.ends[ends - doc_indices - 1],
    )
    fields = [*char_offsets, starts - doc_starts[doc_indices], ends - starts]
    spans = pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
    n_hit = np.bincount(doc_indices, ends - starts, n_docs).astype(np.int64)
    return n_hit, to_list_array(spans, np.bincount(doc_indices, minlength=n_docs))
