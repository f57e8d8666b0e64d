"""Tests for the positive-unlabeled (PU) quality classifier, evaluated against held-out labels."""

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from hourmill.llm import queries
from hourmill.llm.quality_classifier import (
    classify_quality,
    estimate_prior,
    fit_quality_model,
    text_features,
)
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def test_prior_is_estimated_from_upper_tail_ratio():
    score_histogram = np.array([[30_000, 0], [16_000, 1000], [54_000, 9000]])
    assert estimate_prior(score_histogram) == pytest.approx(0.6)


def test_prior_and_labels_are_recovered_from_a_known_mixture(spark):
    # Corrupt two in five texts, by uppercasing with exclamation marks or by repeating a prefix.
    corruptions = {
        0: lambda text: text.upper().replace(" ", "!! "),
        1: lambda text: text[:20] * 15,
    }
    rows = [
        (n, corruptions.get(n % 5, str)(generate_text(n, 40 + n % 60)))
        for n in range(2000)
    ]
    is_trusted = expr("doc_id % 5 > 1 and doc_id < 700").alias("trusted")
    features_df = create_documents_df(spark, rows).select(
        "doc_id", text_features().alias("features"), is_trusted
    )
    model = fit_quality_model(features_df, sample_size=800)
    assert model.prior == pytest.approx(0.6, abs=0.04)
    is_misclassified = (model.score(col("features")) >= 0.5) != expr("doc_id % 5 > 1")
    assert features_df.where(is_misclassified).count() < 20


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None)], []], ids=["odd", "one", "none"]
)
def test_every_row_gets_a_score(spark, rows):
    docs_df = create_documents_df(spark, rows)
    scored_rows = classify_quality(docs_df, docs_df).collect()
    assert_same_rows([row[:1] for row in scored_rows], [row[:1] for row in rows])
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_score_is_neutral_without_trusted_documents(spark):
    scores_df = classify_quality(
        create_documents_df(spark, [(1, "some text")]), create_documents_df(spark, [])
    )
    assert collect_sorted_rows(scores_df) == [(1, 0.5)]


def test_query_is_accurate_on_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path
):
    labels_pdf = pd.read_parquet(f"{sample_dir}/labels.parquet")
    scores_df = queries.quality_scores(spark, sample_dir)
    eval_pdf = labels_pdf.merge(scores_df.toPandas())
    assert list(eval_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in eval_pdf.doc_id
    ]
    positive_rate_by_label = (
        eval_pdf[eval_pdf.held_out].groupby("quality").predicted.mean()
    )
    assert positive_rate_by_label[1] > 0.95 and positive_rate_by_label[0] < 0.2

    labels_pdf.loc[eval_pdf.held_out, "quality"] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(
        collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))),
        collect_sorted_rows(scores_df),
    )
