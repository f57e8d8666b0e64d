"""Tests for content-defined line chunking, and chunk deduplication against a set-based reference."""

import re

from pyspark.sql.functions import col

from hourmill.llm import queries
from hourmill.llm.line_chunks import line_chunks, remove_repeated_chunks
from hourmill.sources.tables import read_table
from tests.llm.corpus import create_documents_df, generate_lines, edge_case_rows
from tests.support import assert_same_rows, explain_plan, collect_sorted_rows


def collect_line_chunks(docs_df):
    return (
        docs_df.select("doc_id", "text", line_chunks(col("text")))
        .orderBy("doc_id")
        .collect()
    )


def brute_force(docs_df):
    seen, expected = set(), []
    for doc_id, text, chunks in collect_line_chunks(docs_df):
        retained_lines = []
        for chunk in chunks:
            if (
                chunk not in seen
                or sum(bool(line.strip()) for line in chunk.split("\n")) < 2
            ):
                retained_lines += chunk.split("\n")
            seen.add(chunk)
        n_lines = text.count("\n") + 1
        expected.append(
            (doc_id, n_lines, n_lines - len(retained_lines), "\n".join(retained_lines))
        )
    return expected


def test_chunking_is_lossless_and_shift_resistant(spark):
    block = generate_lines("block", 20_000, 2)
    texts = ["\n".join(generate_lines(shift, shift) + block) for shift in range(4)]
    rows = collect_line_chunks(create_documents_df(spark, enumerate(texts)))
    for _, text, chunks in rows:
        assert "\n".join(chunks) == text and all("\n" in chunk for chunk in chunks)
        assert 4500 < len(chunks) < 5500 and chunks[-4490:] == rows[0][2][-4490:]


def test_repeated_block_is_kept_only_in_first_document(spark):
    block = generate_lines("footer", 30)
    texts = [
        "\n".join(generate_lines(n, n % 7) + block + generate_lines(-n, n % 3))
        for n in range(1, 200)
    ]
    texts += [
        "\n".join(block).upper(),
        "\n".join(2 * generate_lines("twice", 30)),
        "a\r\nb",
        "a\nb",
        "a\nb",
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    cleaned_df = remove_repeated_chunks(docs_df).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )
    assert_same_rows(rows := collect_sorted_rows(cleaned_df), brute_force(docs_df))
    assert [doc_id for doc_id, *_, text in rows if block[15] in text] == [0]


def test_edge_case_rows_and_single_lines_are_unchanged(spark):
    duplicate_row = (3, "\n".join(generate_lines("twice", 9)))
    rows = [
        (1, "same line\n"),
        (2, "same line\n"),
        duplicate_row,
        duplicate_row,
        (4, "\n\n\n"),
        *edge_case_rows(),
    ]
    cleaned_df = remove_repeated_chunks(
        create_documents_df(spark, [*rows, (None, duplicate_row[1])])
    )
    assert_same_rows(
        collect_sorted_rows(cleaned_df.select("doc_id", "text")), [*rows, (None, "")]
    )
    assert remove_repeated_chunks(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir):
    result_df = queries.line_chunk_dedup(spark, sample_dir)
    assert not re.search("Python|Arrow", explain_plan(result_df))
    assert_same_rows(
        collect_sorted_rows(result_df),
        brute_force(read_table(spark, sample_dir, "documents")),
    )
