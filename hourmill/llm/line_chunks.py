"""Deduplicate blocks of lines repeated across the corpus, such as menus, footers and quoted posts.

Texts are split by content-defined chunking rather than after a fixed number of lines. A repeated
block therefore gets the same boundaries wherever it appears, and its interior chunks are identical.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hourmill.llm.frames import join_on_row_key, bind_once, row_key


def line_chunks(text: Column, window: int = 2, divisor: int = 2) -> Column:
    """Split a text at line feeds into an array of chunks; joining them by line feeds restores it.

    A line is marked if the rolling hash of the last ``window`` line hashes is a multiple of
    ``divisor``. A chunk ends at each marked line that follows an unmarked one, unless only one
    line would remain. Chunks of a multi-line text therefore have at least two lines, and average
    four with the default settings.
    """

    def mark_lines(hashes: Column) -> Column:
        def rolling_hash(index: Column) -> Column:
            window_hashes = (
                coalesce(get(hashes, index - lag), lit(0)) for lag in range(window)
            )
            return reduce(
                Column.bitwiseXOR, map(_rotate_left, window_hashes, range(window))
            )

        return transform(
            hashes, lambda _, index: pmod(rolling_hash(index), lit(divisor)) == 0
        )

    def find_boundaries(marked: Column) -> Column:
        n_lines = size(marked)

        def is_boundary(index: Column) -> Column:
            is_split_point = (
                index.between(2, n_lines - 2)
                & get(marked, index - 1)
                & ~get(marked, index - 2)
            )
            return (index == 0) | (index == n_lines) | is_split_point

        return F.filter(sequence(lit(0), n_lines), is_boundary)

    def build_chunks(lines: Column) -> Column:
        def split_at(offsets: Column) -> Column:
            return transform(
                F.slice(offsets, 2, size(offsets) - 1),
                lambda end, i: array_join(
                    F.slice(lines, offsets[i] + 1, end - offsets[i]), "\n"
                ),
            )

        hashes = transform(lines, lambda line: xxhash64(line))
        return bind_once(
            bind_once(bind_once(hashes, mark_lines), find_boundaries), split_at
        )

    return when(text.isNotNull(), bind_once(split(text, "\n"), build_chunks))


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, divisor: int = 2
) -> DataFrame:
    """Keep only the first occurrence of each chunk that has two or more non-blank lines.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text. Chunks are
    compared byte for byte. ``text`` is rebuilt from the retained chunks, which may leave it empty,
    and ``n_lines`` and ``n_removed_lines`` are added.

    Identical chunks are combined map-side before the shuffle, so even a block in a third of all
    documents costs one row per task. Null and empty texts are unchanged, and a null text has zero
    lines. Rows with the same id and text are treated as one document and get the same result.
    """
    chunks = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        posexplode(line_chunks(col("text"), window, divisor)).alias("place", "chunk"),
    )
    origin = struct(isnull("doc_id"), "doc_id", "row_key", "place")
    trimmed_chunk = btrim("chunk", lit(" \t\n\v\f\r"))
    exemption_key = when(~trimmed_chunk.contains("\n"), origin)
    # Put the hash first in the grouping key so that sorting rarely has to compare chunk bytes.
    first_occurrences = chunks.groupBy(xxhash64("chunk"), "chunk", exemption_key).agg(
        F.min(origin).alias("origin")
    )
    retained_chunks = array_sort(collect_list(struct("origin.place", "chunk"))).chunk
    rebuilt_texts = first_occurrences.groupBy("origin.row_key").agg(
        array_join(retained_chunks, "\n").alias("text")
    )

    n_lines = coalesce(array_size(split("text", "\n")), lit(0)).cast("long")
    return join_on_row_key(
        docs.withColumn("n_lines", n_lines), rebuilt_texts
    ).withColumns(
        {
            "text": when(col("n_lines") > 0, coalesce("text", lit(""))),
            "n_removed_lines": col("n_lines") - n_lines,
        }
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
