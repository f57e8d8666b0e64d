"""Filter out documents that are too short, too repetitive, or perplexity outliers in their language."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    median,
    percentile,
    sqrt,
    struct,
    xxhash64,
)

from hourmill.llm.arrays import counts_to_offsets, parent_indices
from hourmill.llm.frames import apply_text_udf, row_key, settle
from hourmill.llm.kneser_ney import KneserNeyModel, fit_kneser_ney
from hourmill.llm.words import CONTINUATION_BYTES, WHITESPACE, Words
from hourmill.operators.joins import join_lookup

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# A duplicated text is common if it makes up at least this fraction of rows, so at most 100,000 are.
COMMON_TEXT_SHARE = 1e-5

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


class QualityRules(NamedTuple):
    """Thresholds for document quality filtering.

    Each language has one accepted band for per-byte perplexity and one for per-word perplexity.
    Predictable padding can mask unlikely words in the first, but not in the second. Boilerplate
    and near-duplicates fall below both bands through repetition alone, so a text is rejected as
    too predictable only if it also falls below a third band, based only on continuation counts.

    A band extends ``below`` and ``above`` robust standard deviations from the median
    log-perplexity, with the deviation floored at ``min_deviation`` per byte or
    ``min_word_deviation`` per word. For a text k times shorter than the median, the upper margin
    is scaled by sqrt(k), since short texts have higher variance, and the lower margin by k, since
    a single common phrase has k times the weight. Languages with fewer than ``min_documents``
    distinct texts passing the base rules have no bands.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    below: float = 3.5
    above: float = 3.5
    min_deviation: float = 0.02
    min_documents: int = 30
    min_word_deviation: float = 0.12


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return quality metrics for each row of ``docs``, which must also have a ``lang`` column.

    - ``n_words``, split on ASCII whitespace, and ``word_chars``, their total code points;
    - ``n_symbols``, the count of ``#*$%&|<>``, and ``n_dup_lines``, the duplicate non-blank lines;
    - ``n_repeat_words``, the words covered by 8-grams that occur more than once in the text;
    - ``base_failed``, true if the text has too few words or too many repeated words;
    - per-byte ``perplexity``, with its band from ``min_perplexity`` to ``max_perplexity``;
    - ``word_perplexity`` and ``continuation_perplexity``, each with its own band;
    - ``kept``, true unless the base rules or the bands reject the text (see ``QualityRules``).

    The model is fitted on all texts in ``docs`` unless one is provided; the bands always are.
    Common texts are deduplicated for the model and all texts are deduplicated for the bands, so a
    heavily duplicated text neither falls below its band nor shifts it. Null text is treated as
    empty and fails. A null language forms its own group. Ids do not affect the result, and
    duplicate rows get the same verdict.
    """
    keys = {"row_key": row_key("lang"), "text_hash": xxhash64("text")}
    texts = docs.select("doc_id", "lang", "text").withColumns(keys)
    model = model or fit_kneser_ney(_deduplicate_common_texts(texts))
    counts = apply_text_udf(
        _compute_text_stats, ", ".join(f"{name}: long" for name in _COUNT_COLUMNS)
    )
    scored = model.score(texts, alongside=[counts])
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    metrics = settle(scored.drop("text").withColumn("base_failed", base_failed))

    with_bands = join_lookup(
        metrics, _compute_perplexity_bands(metrics, rules), ["lang"], "left"
    )
    length_factor = greatest(col("usual_tokens") / col("n_tokens"), lit(1.0))
    too_low, too_high, report_columns = {}, {}, []
    for name, value in _log_perplexities().items():
        band = col(f"{name}_band")
        lower_bound = band.centre - rules.below * band.deviation * length_factor
        upper_bound = band.centre + rules.above * band.deviation * sqrt(length_factor)
        too_low[name], too_high[name] = value < lower_bound, value > upper_bound
        log_values = {
            name: value,
            f"min_{name}": lower_bound,
            f"max_{name}": upper_bound,
        }
        report_columns += [
            exp(log_value).alias(alias) for alias, log_value in log_values.items()
        ]
    is_unlikely = too_high["perplexity"] | too_high["word_perplexity"]
    is_predictable = (too_low["perplexity"] | too_low["word_perplexity"]) & too_low[
        "continuation_perplexity"
    ]
    is_accepted = ~col("base_failed") & ~coalesce(
        is_unlikely | is_predictable, lit(False)
    )
    verdict_columns = ["base_failed", is_accepted.alias("kept")]
    return with_bands.select(
        "doc_id", *_COUNT_COLUMNS, *verdict_columns, *report_columns, "row_key"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving the input columns."""
    rejected_keys = (
        evaluate_quality(docs, rules).filter(~col("kept")).select("row_key").distinct()
    )
    keyed_docs = docs.select(row_key("lang").alias("row_key"), struct("*").alias("row"))
    return keyed_docs.join(rejected_keys, "row_key", "anti").select("row.*")


def _deduplicate_common_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate common texts per language. Other rows pass through without a shuffle."""
    is_common = col("count") >= max(2, texts.count() * COMMON_TEXT_SHARE)
    common_hashes = broadcast(
        settle(texts.groupBy("text_hash").count().filter(is_common))
    )
    texts = texts.select("text_hash", "lang", "text")
    deduplicated = texts.join(common_hashes, "text_hash", "semi").distinct()
    return texts.join(common_hashes, "text_hash", "anti").union(deduplicated)


def _log_perplexities() -> dict[str, Column]:
    return {
        "perplexity": -col("log_probability") / col("n_tokens"),
        "word_perplexity": -col("log_probability") / greatest("n_words", lit(1)),
        "continuation_perplexity": -col("continuation_log_probability")
        / col("n_tokens"),
    }


def _compute_perplexity_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-language bands from quartiles, rounding values to keep frequency tables small."""

    def compute_band(name: str, value: Column) -> Column:
        quartiles = percentile(exp(F.round(log(value), 3)), [0.25, 0.5, 0.75])
        min_deviation = (
            rules.min_word_deviation
            if name == "word_perplexity"
            else rules.min_deviation
        )
        deviation = greatest(
            (quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(min_deviation)
        )
        band = struct(quartiles[1].alias("centre"), deviation.alias("deviation"))
        return band.alias(f"{name}_band")

    return (
        metrics.filter(~col("base_failed"))
        .dropDuplicates(["lang", "text_hash"])
        .groupBy("lang")
        .agg(
            *(compute_band(name, value) for name, value in _log_perplexities().items()),
            exp(median(F.round(log("n_tokens"), 2))).alias("usual_tokens"),
            count("*").alias("n_documents"),
        )
        .filter(col("n_documents") >= rules.min_documents)
    )


def count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def count_repeated_words(words: Words, width: int) -> np.ndarray:
    """Count, per text, the words covered by ``width``-word shingles that repeat within that text."""
    shingles, counts = words.shingles(width)
    doc_indices = parent_indices(counts)
    keys = shingles + doc_indices.view(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    positions = np.flatnonzero(is_repeated)
    word_offsets = (
        positions + (words.bounds - counts_to_offsets(counts))[doc_indices[positions]]
    )
    newly_covered = np.minimum(np.diff(word_offsets, prepend=-width), width)
    return np.bincount(doc_indices[positions], newly_covered, len(counts)).astype(
        np.int64
    )


def _compute_text_stats(batch: pa.RecordBatch) -> dict[str, np.ndarray | list[int]]:
    texts = batch["text"].to_pylist()
    words = Words(texts)
    ignored_bytes = WHITESPACE + CONTINUATION_BYTES
    return {
        "n_words": words.counts,
        "word_chars": [len(text.translate(None, ignored_bytes)) for text in texts],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": list(map(count_duplicate_lines, texts)),
        "n_repeat_words": count_repeated_words(words, REPEAT_WINDOW),
    }
