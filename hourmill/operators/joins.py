"""Skew-resistant joins, for when one key holds a large share of the rows.

Joins are null-safe by default. The join key columns appear once in the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)

from hourmill.functions.numeric import row_hash
from hourmill.operators.sketches import frequent_items
from hourmill.workspace import checkpoint_with_metrics

# A lookup is broadcast only if its measured size is within both limits.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_TEXT_BYTES = 32 * 1024**2

# A key is hot if it reaches both the share and row count thresholds, so there are at most 1,000
# hot keys. The rows of each are spread over SALTS tasks.
HOT_KEY_SHARE = 0.001
HOT_KEY_ROWS = 100_000
SALTS = 1024


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool = True,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on the given keys.

    With ``match_nulls``, Spark shuffles even a side that is already partitioned by the join keys.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    key_pairs = [(col(key), col(right_key)) for key, right_key in right_keys.items()]
    conditions = [
        lhs.eqNullSafe(rhs) if match_nulls else lhs == rhs for lhs, rhs in key_pairs
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table that has one or a few rows per key.

    The lookup is checkpointed and measured. A small one is broadcast to avoid shuffling ``df``;
    a large one goes through ``salted_join``. If its size per partition is small, a shuffle hash
    join is used, so each task holds one lookup partition and streams ``df`` without sorting it.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lookup, metrics = checkpoint_with_metrics(
        lookup,
        small=fits_broadcast(lookup),
        small_shares=fits_broadcast(lookup, n_partitions),
    )
    if metrics["small"]:
        return join_on(df, broadcast(lookup), keys, how)
    if metrics["small_shares"]:
        lookup = lookup.hint("shuffle_hash")
    return salted_join(df, lookup, keys, how)


def fits_broadcast(df: DataFrame, n_partitions: int = 1) -> Column:
    """Return an aggregate that checks whether a table is within the broadcast limits.

    Assumes only string and fixed-size columns. With ``n_partitions``, the limits apply to one of
    that many equal-sized partitions.
    """
    concatenated = concat_ws(
        "", *(name for name, dtype in df.dtypes if dtype == "string")
    )
    n_rows = count("*") / n_partitions
    text_bytes = coalesce(F.sum(octet_length(concatenated)), lit(0)) / n_partitions
    return (n_rows <= MAX_BROADCAST_ROWS) & (text_bytes <= MAX_BROADCAST_TEXT_BYTES)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    partitioned: bool = False,
) -> DataFrame:
    """Shuffle-join to a lookup table of any size, salting hot keys to spread them across tasks.

    Only the lookup rows of hot keys are replicated, once per salt. The join keys must have the
    same types on both sides.

    Set ``partitioned`` if the lookup is already partitioned by the join keys and has no null keys.
    It is then not shuffled again, and any hot keys are handled in separate scans.
    """
    hot_hashes = _find_hot_key_hashes(df, keys)
    if not hot_hashes:
        return join_on(df, lookup, keys, how, match_nulls=not partitioned)
    is_hot = row_hash(keys).isin(hot_hashes)
    if not partitioned:
        return _join_with_salts(df, lookup, keys, how, is_hot)
    hot_df = _join_with_salts(
        df.filter(is_hot), lookup.filter(is_hot), keys, how, is_hot
    )
    return join_on(
        df.filter(~is_hot), lookup, keys, how, match_nulls=False
    ).unionByName(hot_df)


def _join_with_salts(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, is_hot: Column
) -> DataFrame:
    n_salts = when(is_hot, SALTS).otherwise(1)
    # Salt by input partition rather than by content, so identical rows are also spread out.
    salted_df = df.withColumn("_salt", spark_partition_id() % n_salts)
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return join_on(salted_df, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Find hot keys with a fixed-size sketch, in one scan of the key columns."""
    hashes = df.select(row_hash(keys).alias("key_hash"))
    frequent = frequent_items(
        hashes, "key_hash", HOT_KEY_SHARE, error=HOT_KEY_SHARE / 2
    )
    return [
        row.key_hash for row in frequent.filter(col("n_rows") >= HOT_KEY_ROWS).collect()
    ]
