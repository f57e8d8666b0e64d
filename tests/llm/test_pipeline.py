"""End-to-end tests for the five pipeline stages, on a corpus with a synthetic case for each."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit, repeat

import corpus_pipeline
from hourmill.llm.frames import BATCH_BYTES, settle
from hourmill.operators.reshape import create_local_dataframe
from hourmill.sources.tables import write_table
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    generate_lines,
    edge_case_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text("item", 40)


def write_tables(spark, data_dir, rows):
    benchmark_df = create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    write_table(benchmark_df, f"{data_dir}/benchmark.parquet")
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    return write_table(docs_df, f"{data_dir}/documents.parquet")


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, tmp_path):
    footer = generate_lines("footer", 25, 30)
    original = generate_text("original", 300)
    stage_cases = {
        100: "too short",
        101: "\n".join(generate_lines("first", 10, 30) + footer),
        102: "\n".join(generate_lines("second", 10, 30) + footer),
        103: "\n".join(generate_lines("first", 10, 30) + footer),
        104: original,
        105: f"{original} kalo",
        106: f"{generate_text(106, 300)} {BENCHMARK_ITEM}",
        107: replace_random_words(original, "noise", 250),
    }
    clean_texts = {n: "\n".join(generate_lines(n, 10, 30)) for n in range(1000, 2000)}
    rows = [
        (*row, "aa") for row in (clean_texts | stage_cases).items()
    ] + edge_case_rows()
    docs_df, remaining_ids, dropped_by_stage = (
        write_tables(spark, tmp_path, rows),
        {*clean_texts, *stage_cases},
        {},
    )
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        assert docs_df.filter(~length("text").eqNullSafe(col("n_chars"))).isEmpty()
        texts = dict(docs_df.select("doc_id", "text").collect())
        docs_df = write_table(
            stage(spark, docs_df, str(tmp_path)), f"{tmp_path}/{name}"
        )
        dropped_by_stage[name] = remaining_ids - {
            row.doc_id for row in docs_df.collect()
        }
        remaining_ids -= dropped_by_stage[name]
    assert list(dropped_by_stage.values()) == [{100, 107}, {103}, {105}, {106}, set()]
    assert footer[12] in texts[101] and footer[12] not in texts[102]
    assert clean_texts.items() <= texts.items()
    assert docs_df.filter("doc_id = 9050").count() == 1


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_preserve_edge_case_rows(spark, tmp_path, stage):
    result_df = stage(
        spark, write_tables(spark, tmp_path, edge_case_rows()), str(tmp_path)
    )
    assert {row.doc_id for row in result_df.collect()} == {
        doc_id for doc_id, _ in edge_case_rows()
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_materialized_step_sends_bounded_arrow_batches_to_python(spark):
    def get_batch_sizes(partition):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in partition)

    texts_df = spark.range(2000, numPartitions=1).select(repeat(lit("word "), 1000))
    batch_sizes = [
        row.size
        for row in settle(texts_df.mapInArrow(get_batch_sizes, "size long")).collect()
    ]
    assert sum(batch_sizes) >= 10**7 and max(batch_sizes) <= BATCH_BYTES
