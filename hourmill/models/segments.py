"""Applicant segmentation using k-means clustering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, log1p

from hourmill import loans
from hourmill.functions.numeric import finite_or_null, row_hash
from hourmill.models.kmeans import fit_centroids, nearest_centroid, standardise
from hourmill.operators.rates import default_rate_aggregates
from hourmill.operators.reshape import alias_columns, create_local_dataframe
from hourmill.workspace import cached

_INPUTS = ("age", "revolving_utilization", "monthly_income", "open_credit_lines")


def segment_applicants(applicants: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster applicants and return each ``segment``'s standardised centroid, size and default rate.

    Utilization is capped and income is log-transformed so that outliers don't form their own
    segments. Rows with a missing or negative input are excluded.
    """
    valid_df = applicants
    for name in _INPUTS:
        valid_df = valid_df.filter(finite_or_null(name) >= 0)
    features = {
        "z_age": col("age"),
        "z_utilization": least("revolving_utilization", lit(1.0)),
        "z_income": log1p("monthly_income"),
        "z_lines": col("open_credit_lines"),
    }
    feature_cols = list(features)
    sampling_key = row_hash(_INPUTS, seed).alias("draw_key")
    points = valid_df.select(
        loans.LABEL, sampling_key, *alias_columns(standardise(valid_df, features))
    )
    with cached(points):
        centroids = fit_centroids(points, feature_cols, k, col("draw_key"))
        by_segment = points.groupBy(
            nearest_centroid(feature_cols, centroids).alias("segment")
        )
        rows = [
            (row.segment, *centroids[row.segment - 1], row.n_rows, row.default_rate)
            for row in by_segment.agg(*default_rate_aggregates(loans.LABEL)).collect()
        ]
    centroid_schema = ", ".join(f"{col_name} double" for col_name in feature_cols)
    schema = f"segment int, {centroid_schema}, n_rows bigint, default_rate double"
    return create_local_dataframe(applicants.sparkSession, sorted(rows), schema)
