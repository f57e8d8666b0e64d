"""Per-language interpolated modified Kneser-Ney models, trained on a whole corpus.

Tokens are UTF-8 bytes. A byte-level model needs no vocabulary, handles languages without spaces,
and cannot memorise individual documents, so it can score the corpus it was trained on.

An interpolated probability is the product of one factor per observed context (its backoff weight)
and one per observed n-gram (its gain over backing off). The model stores the logs of these factors
in sorted arrays keyed by 64-bit hashes. A text's log-probability is then a sum of lookups, which
can be accumulated one array at a time.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count_if,
    element_at,
    exp,
    explode,
    expr,
    least,
    length,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    try_divide,
    when,
    xxhash64,
)

from hourmill.llm.arrays import lookup_sorted, mix64, find_runs
from hourmill.llm.frames import (
    split_batches,
    materialise_and_count,
    apply_text_udf,
    settle,
    text_bytes,
    with_struct_fields,
)
from hourmill.llm.words import sliding_uint64_view
from hourmill.operators.joins import join_lookup

MAX_ORDER = 5

# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
_BEGIN, _END = b"\xfe", b"\xff"
_ALPHABET_SIZE = 256

_TEXT_BITS = 64 - 8 * MAX_ORDER
_ARRAY_ENTRIES = 2**16
_BUFFERED_GRAMS = 1_000_000

_SCORE_COLUMNS = ("log_probability", "continuation_log_probability")


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. ``arrays`` has a row of sorted ``keys`` and ``weights`` per hash-range ``part``."""

    order: int
    arrays: DataFrame

    def score(
        self,
        docs: DataFrame,
        entries_per_pass: int = 8_000_000,
        alongside: Sequence[Column] = (),
    ) -> DataFrame:
        """Add ``n_tokens``, ``log_probability`` and ``perplexity`` under each text's ``lang`` model.

        ``continuation_log_probability`` excludes the highest-order n-grams. Lower orders use
        continuation counts, so this score does not increase when the corpus repeats a passage.

        At most about ``entries_per_pass`` 12-byte entries are broadcast at once; a larger model
        takes multiple passes over the texts. Null is treated as the empty text, whose only token is
        the end marker. A language missing from the model has a perplexity of 256. The first pass
        also adds the fields of the struct columns in ``alongside``.
        """
        n_entries = self.arrays.agg(F.sum(length("keys") / 8)).first()[0] or 1
        n_passes = math.ceil(n_entries / entries_per_pass)
        running_scores = dict.fromkeys(
            _SCORE_COLUMNS, -math.log(_ALPHABET_SIZE) * (length(text_bytes()) + 1)
        )
        fields = "n_tokens: long" + "".join(
            f", {name}: double" for name in _SCORE_COLUMNS
        )
        for pass_index in range(n_passes):
            if pass_index:
                docs = settle(docs)
                running_scores = {name: col(name) for name in _SCORE_COLUMNS}
                alongside = ()
            parts = sorted(
                self.arrays.filter(col("part") % n_passes == pass_index).collect()
            )
            table = [
                b"".join(part[name] for part in parts) for name in ("keys", "weights")
            ]
            score_batch = partial(
                _score_batch,
                docs.sparkSession.sparkContext.broadcast(table),
                self.order,
            )
            scores = apply_text_udf(
                score_batch, fields, lang=_language_hash(), **running_scores
            )
            docs = with_struct_fields(docs, scores, *alongside)
        return docs.withColumn(
            "perplexity", exp(-col("log_probability") / col("n_tokens"))
        )


def fit_kneser_ney(docs: DataFrame, order: int = MAX_ORDER) -> KneserNeyModel:
    """Count n-grams per ``lang`` and smooth the counts. A null ``lang`` is its own language.

    Counts are pre-aggregated within each task. A context has at most 256 continuations, so
    downstream groups stay small regardless of the input.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 2 to {MAX_ORDER}")
    counts, ngram_count = materialise_and_count(
        settle, _compute_adjusted_counts(docs, order)
    )
    factors = _compute_factors(settle(_apply_discounts(counts)), order)

    def hash_keys(lang: pa.Array, kind: pa.Array, ngram: pa.Array) -> pa.Array:
        return pa.array(
            _hash_ngram_keys(
                *(np.uint64(column) for column in (lang, kind, ngram))
            ).view(np.int64)
        )

    def pack_entries(entries: pa.Table) -> pa.Table:
        keys = entries["key"].to_numpy().view(np.uint64)
        weights = entries["weight"].to_numpy()
        sort_order = np.argsort(keys)
        arrays = {
            "keys": [keys[sort_order].tobytes()],
            "weights": [weights[sort_order].tobytes()],
        }
        return pa.table({"part": entries["part"][:1], **arrays})

    key = arrow_udf(hash_keys, "long")("lang", "kind", "gram")
    entries = factors.select(
        key.alias("key"), log("factor").cast("float").alias("weight")
    )
    part = shiftright(
        shiftrightunsigned("key", 32) * (ngram_count // _ARRAY_ENTRIES + 1), 32
    )
    parts = entries.withColumn("part", part).groupBy("part")
    arrays = parts.applyInArrow(pack_entries, "part long, keys binary, weights binary")
    return KneserNeyModel(order, settle(arrays))


def _language_hash() -> Column:
    return xxhash64(col("lang").cast("string"))


def _ngram_suffix(length_expr: str) -> Column:
    return expr(f"gram & (shiftleft(1L, 8 * ({length_expr})) - 1)")


def _compute_adjusted_counts(docs: DataFrame, order: int) -> DataFrame:
    """Count occurrences of highest-order n-grams, and distinct preceding bytes of lower orders."""
    texts = docs.select(_language_hash().alias("lang"), text_bytes().alias("text"))
    raw_counts = settle(
        texts.mapInArrow(
            partial(_count_ngrams, order), "lang long, gram long, count long"
        )
        .groupBy("lang", lit(order).alias("n"), "gram")
        .agg(F.sum("count").alias("count"))
    )
    continuation_counts = (
        raw_counts.withColumn("n", explode(sequence(lit(1), lit(order - 1))))
        .groupBy("lang", "n", _ngram_suffix("n").alias("gram"))
        .agg(size(collect_set(_ngram_suffix("n + 1"))).cast("long").alias("count"))
    )
    return raw_counts.union(continuation_counts)


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``share``) and its context's ``backoff``."""
    count_of_counts = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}

    def estimate_discount(k: int) -> Column:
        """Return the Chen-Goodman discount for count ``k``, or ``k / 2`` if it has no valid estimate."""
        scale = try_divide(
            count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
        )
        estimate = k - (k + 1) * scale * try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    discount_by_count = array(
        estimate_discount(1), estimate_discount(2), estimate_discount(3)
    )
    discounts = counts.groupBy("lang", "n").agg(discount_by_count.alias("by_count"))
    discount = element_at("by_count", least("count", lit(3)).cast("int"))
    context_window = Window.partitionBy("lang", "n", shiftright("gram", 8))
    context_total = F.sum("count").over(context_window)
    return join_lookup(counts, discounts, ["lang", "n"]).select(
        "lang",
        "n",
        "gram",
        ((col("count") - discount) / context_total).alias("share"),
        (F.sum(discount).over(context_window) / context_total).alias("backoff"),
        (col("gram") == F.min("gram").over(context_window)).alias("leads_context"),
    )


def _compute_factors(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the factor for each n-gram (``kind`` n) and for its context (``kind`` n + 8)."""
    contexts = ngrams.filter("leads_context")
    factors = [contexts.select("lang", col("n") + 8, shiftright("gram", 8), "backoff")]
    current_ngrams = ngrams.filter("n = 1").withColumn("lower", lit(1 / _ALPHABET_SIZE))
    for n in range(1, order + 1):
        backoff_prob = col("backoff") * col("lower")
        factors.append(
            current_ngrams.select("lang", "n", "gram", 1 + col("share") / backoff_prob)
        )
        lower_order_probs = current_ngrams.select(
            "lang", "gram", col("share") + backoff_prob
        )
        next_ngrams = ngrams.filter(col("n") == n + 1).withColumn(
            "suffix", _ngram_suffix("n - 1")
        )
        current_ngrams = next_ngrams.join(
            lower_order_probs.toDF("lang", "suffix", "lower"), ["lang", "suffix"]
        )
    return reduce(DataFrame.union, factors).toDF("lang", "kind", "gram", "factor")


def _hash_ngram_keys(
    lang: np.ndarray, kind: np.ndarray, ngrams: np.ndarray
) -> np.ndarray:
    return mix64((kind << np.uint64(56) | ngrams) ^ lang)


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.int64, np.ndarray, list[bytes]]]:
    languages = batch["lang"].to_numpy()
    for lang in np.unique(languages):
        row_indices = np.flatnonzero(languages == lang)
        yield lang, row_indices, batch["text"].take(row_indices).to_pylist()


def _encode_ngrams(texts: Sequence[bytes], order: int) -> np.ndarray:
    """Encode ``len(text) + order`` integers per text. Those ending in ``_BEGIN`` are not n-grams."""
    padded = b"".join(
        [*(_BEGIN * (order - 1) + text + _END for text in texts), _BEGIN * 7]
    )
    return sliding_uint64_view(np.frombuffer(padded, np.uint8), ">") >> np.uint64(
        64 - 8 * order
    )


def _count_ngrams(
    order: int, partition: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    buffered = []
    for batch in (
        batch for input_batch in partition for batch in split_batches(input_batch)
    ):
        for lang, _, texts in _group_by_language(batch):
            ngrams, counts = np.unique(
                _encode_ngrams(texts, order).view(np.int64), return_counts=True
            )
            table = pa.table(
                {"lang": np.full(len(ngrams), lang), "gram": ngrams, "count": counts}
            )
            buffered.append(table.filter(ngrams & 0xFF != ord(_BEGIN)))
        if sum(map(len, buffered[1:])) > _BUFFERED_GRAMS:
            buffered = [merge_counts(buffered)]
            if len(buffered[0]) > _BUFFERED_GRAMS:
                yield from buffered.pop().to_batches()
    if buffered:
        yield from merge_counts(buffered).to_batches()
    # The worker outlives the task and would otherwise hold the last aggregation's memory while idle.
    buffered.clear()
    pa.default_memory_pool().release_unused()


def _score_batch(
    table: Broadcast, order: int, batch: pa.RecordBatch
) -> dict[str, np.ndarray]:
    keys, weights = map(np.frombuffer, table.value, (np.uint64, np.float32))
    totals = {name: np.array(batch[name]) for name in _SCORE_COLUMNS}
    n_tokens = np.zeros(batch.num_rows, np.int64)
    for lang, row_indices, texts in _group_by_language(batch):
        n_tokens[row_indices] = [len(text) + 1 for text in texts]
        ngram_rows = np.repeat(
            row_indices.astype(np.uint64), n_tokens[row_indices] + order - 1
        )
        packed_pairs = np.sort(_encode_ngrams(texts, order) << _TEXT_BITS | ngram_rows)
        starts, counts = find_runs(packed_pairs >> _TEXT_BITS)
        ngrams = packed_pairs[starts] >> _TEXT_BITS
        scores = np.zeros(len(starts))
        for n in range(1, order + 1):
            suffixes, suffix_indices = np.unique(
                ngrams & np.uint64(256**n - 1), return_inverse=True
            )
            suffix_scores = np.zeros(len(suffixes))
            for kind, lookup_ngrams in ((n, suffixes), (n + 8, suffixes >> 8)):
                hashes = _hash_ngram_keys(
                    lang.view(np.uint64), np.uint64(kind), lookup_ngrams
                )
                # Lookups in ascending order are several times faster due to cache locality.
                sort_order = np.argsort(hashes)
                matched, entry_indices = lookup_sorted(keys, hashes[sort_order])
                suffix_scores[sort_order[matched]] += weights[entry_indices]
            lower_order_scores = scores
            scores = scores + suffix_scores[suffix_indices]
        ngram_rows = (packed_pairs & np.uint64(2**_TEXT_BITS - 1)).view(np.int64)
        for name, ngram_scores in zip(_SCORE_COLUMNS, (scores, lower_order_scores)):
            ngram_scores[ngrams & 0xFF == ord(_BEGIN)] = 0
            totals[name] += np.bincount(
                ngram_rows, np.repeat(ngram_scores, counts), batch.num_rows
            )
    return {"n_tokens": n_tokens, **totals}
