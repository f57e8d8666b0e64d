"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from hourmill.llm.arrays import find_runs
from hourmill.session import temporary_settings
from hourmill.workspace import checkpoint, new_scratch_path, unique_name

# Target amount of text a task processes per batch. A single longer text is processed whole.
BATCH_BYTES = 2 * 1024**2

# Limit Arrow batch size: the JVM and Python workers retain the buffers of their largest batch.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES * 15 // 16)
}

_BINARY_TYPES = (pa.binary(), pa.large_binary())
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_bytes(column_name: str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as an empty string."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit(""))).cast(
        "binary"
    )


def row_key(*extra_columns: str) -> Column:
    """Build a key that identifies a document even if its ID is null or shared with another text."""
    return concat_ws(":", "doc_id", xxhash64("text", *extra_columns))


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and let Spark clean up the upstream shuffle files."""
    with temporary_settings(df.sparkSession, SMALL_BATCH_CONF):
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            df_with_cleanup = df.select("*")
        return checkpoint(df_with_cleanup)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new path in shared storage and read it back.

    Iterative joins need this: a checkpoint preserves Spark's size estimate, which each join squares.
    """
    path = new_scratch_path(df.sparkSession, "step")
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_and_count(
    materialise: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    condition: Column | None = None,
) -> tuple[DataFrame, int]:
    """Materialise ``df`` with ``settle`` or ``store`` and count its rows in the same pass.

    If ``condition`` is given, only matching rows are counted.
    """
    observation = Observation()
    count = F.count("*") if condition is None else count_if(condition)
    return materialise(df.observe(observation, count.alias("n"))), observation.get.get(
        "n", 0
    )


def split_batches(
    batch: pa.RecordBatch, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices with about ``max_bytes`` of binary data each."""
    lengths = [
        pc.binary_length(column)
        for column in batch.columns
        if column.type in _BINARY_TYPES
    ]
    cumulative_bytes = np.cumsum(np.sum(lengths, axis=0, dtype=np.int64) + 16)
    for start, count in zip(*find_runs(cumulative_bytes // max_bytes)):
        yield batch.slice(start, count)
        pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each size-limited Arrow batch of ``df``."""

    def process_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            func(chunk)
            for batch in partition
            for chunk in split_batches(batch, max_bytes)
        )

    return df.mapInArrow(process_partition, schema)


def apply_text_udf(
    func: Callable[[pa.RecordBatch], dict[str, Any]],
    fields: str,
    **extra_columns: Column,
) -> Column:
    """Apply ``func`` to size-limited batches, returning a struct of ``fields`` for each row.

    Only ``text`` and ``extra_columns`` are sent to the Python workers.
    """
    names = ["text", *extra_columns]

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = split_batches(pa.record_batch(list(columns), names))
        return pa.concat_arrays(
            [pa.record_batch(func(chunk)).to_struct_array() for chunk in chunks]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    udf = arrow_udf(process_batch, f"struct<{fields}>").asNondeterministic()
    return udf(text_bytes(), *extra_columns.values())


def with_struct_fields(df: DataFrame, *structs: Column) -> DataFrame:
    """Flatten struct fields into top-level columns, replacing columns with the same names.

    Structs from ``apply_text_udf`` that are added in one call share a Python worker.
    """
    temp_columns = {unique_name("fields"): struct for struct in structs}
    df = df.withColumns(temp_columns)
    fields = {
        field: col(name)[field]
        for name in temp_columns
        for field in df.schema[name].dataType.names
    }
    return df.withColumns(fields).drop(*temp_columns)


def join_on_row_key(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``annotations``, which must have at most one row per ``row_key``."""
    join_key = unique_name("key")
    annotation_columns = annotations.drop("row_key").columns
    keyed_docs = docs.withColumn(join_key, row_key()).drop(*annotation_columns)
    return keyed_docs.join(
        annotations.withColumnRenamed("row_key", join_key), join_key, "left"
    ).drop(join_key)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest key hashes, or all rows if there are fewer.

    Most rows are filtered out first. Otherwise every task would send its own top ``max_rows``.
    """
    hash_fraction = shiftrightunsigned(xxhash64(*keys), 11) / 2**53
    return (
        df.filter(hash_fraction * df.count() < 2 * max_rows + 100)
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often lambdas use it."""
    return transform(array(value), lambda x: func(x))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array of longs, sent to the JVM as one string instead of value by value."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        "array<long>"
    )


def replace_spans(spans: Column, placeholder: str = "") -> Column:
    """Replace each span in ``text`` with ``placeholder``, formatted with the span's fields.

    ``spans`` is an array of structs with ``start`` and ``end`` code point offsets.
    """

    def replace_in_text(
        text: bytes, spans: Sequence[dict[str, Any]] | None
    ) -> str | None:
        if not spans:
            return None
        decoded, parts, offset = text.decode(), [], 0
        for span in sorted(spans, key=lambda span: span["start"]):
            parts += [decoded[offset : span["start"]], placeholder.format(**span)]
            offset = max(offset, span["end"])
        return "".join([*parts, decoded[offset:]])

    def process_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(replace_in_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    affected_text = when(size(spans) > 0, text_bytes())
    return coalesce(
        arrow_udf(process_batch, "string")(affected_text, spans), col("text")
    )
