"""Exploratory data analysis of the loan applicant table."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from hourmill import loans
from hourmill.functions.numeric import double_literal, finite_or_null
from hourmill.operators.frequencies import bars_up_to
from hourmill.operators.histograms import histogram
from hourmill.operators.outliers import Fences, is_outlier
from hourmill.operators.quantiles import QUARTILES
from hourmill.operators.reshape import (
    unpivot_fields,
    alias_columns,
    create_local_dataframe,
)
from hourmill.operators.selection import first_rows, preview
from hourmill.operators.summaries import describe, dtype_profile
from hourmill.sources.tables import write_table
from hourmill.workspace import checkpoint_with_metrics, run_concurrently

_PREVIEW_ROWS = 5


def explore_applicants(applicants: DataFrame, report_folder: str) -> DataFrame:
    """Profile a typed table, write the results to a new folder and return the ``report`` table.

    The report has one ``figure`` per ``field_name`` and ``metric``. A preview, the column types,
    summary statistics and chart data are written alongside it. If the input uses the source column
    names, so does the output. The input is scanned four times: twice for the summary, once for the
    preview and box plot, and once for the frequency counts used by all other outputs.
    """
    spark = applicants.sparkSession
    df = loans.normalize_field_names(applicants)
    original_names = dict(zip(df.columns, applicants.columns))

    def make_write_task(
        name: str, analysis_fn: Callable[..., DataFrame], *args: object
    ) -> Callable:
        def write() -> DataFrame:
            result = analysis_fn(*args)
            if "field_name" in result.columns:
                result = result.replace(original_names, subset="field_name")
            return write_table(result, f"{report_folder}/{name}")

        return write

    def summarise() -> tuple[DataFrame, dict[str, float]]:
        summary = spark.createDataFrame(describe(df, loans.FIELDS).toArrow())
        preview_df, box = _compute_preview_and_boxplot(df, summary)
        make_write_task("preview", preview_df.withColumnsRenamed, original_names)()
        return summary, box

    def write_chart_data() -> tuple[DataFrame, int]:
        counts, n_rows = _count_frequencies(df)
        histogram_input = counts.withColumns(
            {
                name: when(_is_field_in(name), col("value")).cast("int")
                for name in loans.HISTOGRAM_FIELDS
            }
        )
        labelled = histogram_input.dropna(subset="label_value")
        weighted_histogram = partial(histogram, weight="n_rows")
        frequencies = _build_frequency_table(counts, loans.BAR_CHART_FIELDS)
        run_concurrently(
            spark,
            make_write_task(
                "histograms",
                weighted_histogram,
                histogram_input,
                loans.HISTOGRAM_FIELDS,
            ),
            make_write_task(
                "age_histograms_by_class",
                weighted_histogram,
                labelled,
                ["age"],
                ["label_value"],
            ),
            make_write_task("bar_charts", bars_up_to, frequencies, loans.BAR_CHART_CAP),
        )
        return counts, n_rows

    fields_df = applicants.select(*map(original_names.get, loans.FIELDS))
    write_types = make_write_task("column_types", dtype_profile, fields_df)
    (summary, box), (counts, n_rows), _ = run_concurrently(
        spark, summarise, write_chart_data, write_types
    )
    write_report = make_write_task(
        "report", _build_report, summary, box, counts, n_rows
    )
    return run_concurrently(
        spark, write_report, make_write_task("summary", lambda: summary)
    )[0]


def _compute_preview_and_boxplot(
    df: DataFrame, summary: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Compute the preview rows and the outlier field's whiskers and outlier count in one scan."""
    fences = Fences.of(
        summary.filter(
            _is_field_in(loans.OUTLIER_FIELD) & (col("n_present") > 0)
        ).first()
    )
    outlier_flag = is_outlier(loans.OUTLIER_FIELD, fences)
    box = Observation()
    inlier_value = when(~outlier_flag, finite_or_null(loans.OUTLIER_FIELD))
    whiskers = {"whisker_low": F.min(inlier_value), "whisker_high": F.max(inlier_value)}
    observed = df.observe(
        box, *alias_columns(whiskers), count_if(outlier_flag).alias("outliers")
    )
    sort_columns = [name for name in ("hour_key", *loans.ROW_KEY) if name in df.columns]
    preview_rows = first_rows(observed, _PREVIEW_ROWS, sort_columns).collect()
    preview_df = create_local_dataframe(
        df.sparkSession, preview_rows, df.schema.toDDL()
    )
    return preview(preview_df, _PREVIEW_ROWS, sort_columns), box.get


def _count_frequencies(df: DataFrame) -> tuple[DataFrame, int]:
    """Return row counts by field, label and value, along with the total row count."""
    fields = sorted({loans.LABEL, *loans.HISTOGRAM_FIELDS, *loans.COUNTED_FIELDS})
    labelled = df.withColumn("label_value", col(loans.LABEL).cast("int"))
    unpivoted = unpivot_fields(labelled, fields, ["label_value"])
    counts, metrics = checkpoint_with_metrics(
        unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("n_rows")),
        n_applicants=_count_rows_where(_is_field_in(loans.LABEL)),
    )
    return counts, metrics["n_applicants"]


def _build_frequency_table(counts: DataFrame, fields: Sequence[str]) -> DataFrame:
    return (
        counts.filter(_is_field_in(*fields) & col("value").isNotNull())
        .groupBy("field_name", col("value").cast("int").alias("field_value"))
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _build_report(
    summary: DataFrame, box: dict[str, float], counts: DataFrame, n_rows: int
) -> DataFrame:
    n_missing = n_rows - col("n_present")
    n_defaults = _count_rows_where(_is_field_in(loans.LABEL) & (col("value") == 1))
    label_stats = counts.agg(
        lit(loans.LABEL).alias("field_name"), n_defaults.alias("n_defaults")
    )
    sections = [
        _unpivot_metrics(
            summary,
            count=col("n_present"),
            **{name: col(f"{name}_value") for name in ("mean", "std", "min", "max")},
            **{name: col(name) for name in QUARTILES},
            missing=n_missing,
            missing_share=try_divide(n_missing, lit(n_rows)),
        ),
        _unpivot_metrics(
            label_stats, positive_rate=try_divide("n_defaults", lit(n_rows))
        ),
        _unpivot_metrics(
            summary.filter(_is_field_in(loans.OUTLIER_FIELD)),
            **{name: double_literal(value) for name, value in box.items()},
        ),
        _build_frequency_table(counts, [loans.LABEL, *loans.COUNTED_FIELDS]).select(
            "field_name",
            concat(lit("count_"), "field_value"),
            col("n_rows").cast("double"),
        ),
    ]
    return reduce(DataFrame.union, sections)


def _is_field_in(*fields: str) -> Column:
    return col("field_name").isin(*fields)


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("n_rows"))), lit(0))


def _unpivot_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    metric_columns = {name: column.cast("double") for name, column in metrics.items()}
    wide = df.select("field_name", *alias_columns(metric_columns))
    return wide.unpivot("field_name", list(metrics), "metric", "figure")
