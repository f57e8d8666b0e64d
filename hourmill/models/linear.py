"""Linear models trained with MLlib and scored with native column expressions.

A model is stored as a table of terms and weights, so it is human-readable and queryable from SQL.
Scoring stays within Spark's generated code and works on both batch and streaming DataFrames.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from hourmill.operators.reshape import create_local_dataframe
from hourmill.sources.tables import write_table

INTERCEPT = "intercept"

_WEIGHTS_SCHEMA = "term string, weight double"


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches its iteration limit, so its weights must not be used."""


@dataclass(frozen=True)
class LinearModel:
    """A linear model defined by an intercept and one weight per feature."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        df: DataFrame,
        features: Mapping[str, Column],
        label_col: str,
    ) -> "LinearModel":
        """Fit on the rows where ``label_col`` is not null. Features must never be null.

        Raises ``NotConvergedError`` if the estimator reaches its iteration limit.
        """
        labelled_df = df.filter(col(label_col).isNotNull())
        feature_vector = array_to_vector(array(*features.values())).alias("features")
        fitted = estimator.fit(
            labelled_df.select(
                feature_vector, col(label_col).cast("double").alias("label")
            )
        )
        if (n_iterations := fitted.summary.totalIterations) >= estimator.getMaxIter():
            raise NotConvergedError(
                f"the fit of {label_col} is unfinished after {n_iterations} steps"
            )
        weights = zip(features, fitted.coefficients.toArray().tolist(), strict=True)
        return cls({INTERCEPT: fitted.intercept, **dict(weights)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        return cls(dict(spark.read.schema(_WEIGHTS_SCHEMA).parquet(path).collect()))

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the model as a new table of ``term`` and ``weight``, and return that table."""
        return write_table(
            create_local_dataframe(spark, self.weights.items(), _WEIGHTS_SCHEMA), path
        )

    def weighted_sum(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the model's features."""
        values = {INTERCEPT: lit(1.0), **features}
        return sum(
            (values[name] * weight for name, weight in self.weights.items()), lit(0.0)
        )
