"""Running totals and row numbers over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from hourmill.operators.joins import join_lookup
from hourmill.workspace import checkpoint_with_metrics


def running_total(
    df: DataFrame,
    name: str,
    weight: Column,
    by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add column ``name`` with each group's cumulative ``weight``, including the current row.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned into
    roughly equal sizes; each partition is summed independently and offset by the total of the
    preceding partitions. ``order_by`` must not have ties within a group.
    """
    # Checkpoint to pin the partition boundaries, which Spark resamples on every evaluation.
    partitioned_df, metrics = checkpoint_with_metrics(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", spark_partition_id()
        ),
        n_slices=coalesce(F.max("_slice"), lit(0)) + 1,
    )
    keys = [*by, "_slice"]
    frame = (Window.unboundedPreceding, Window.currentRow)
    offset_window = Window.partitionBy(*by).orderBy("_slice").rowsBetween(*frame)
    partition_window = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*frame)
    # Repartition by id to give each range its own task; hashing would send several to one task.
    totals = partitioned_df.repartitionById(metrics["n_slices"], "_slice").withColumn(
        name, F.sum(weight).over(partition_window)
    )
    if metrics["n_slices"] == 1:
        return totals.drop("_slice")
    offsets = (
        partitioned_df.groupBy(*keys)
        .agg(F.sum(weight).alias("_total"))
        .select(
            *keys,
            (F.sum("_total").over(offset_window) - col("_total")).alias("_offset")
        )
    )
    result = join_lookup(totals, offsets, keys).withColumn(
        name, col(name) + col("_offset")
    )
    return result.drop("_slice", "_offset")


def number_rows(
    df: DataFrame, name: str, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number`` but distributed across tasks."""
    return running_total(df, name, lit(1), by, order_by).withColumn(
        name, col(name).cast("int")
    )
