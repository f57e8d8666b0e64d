"""Tests for the FM-index and decontamination, using brute-force search as the reference."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourmill.llm import queries
from hourmill.llm.decontamination import drop_contaminated, find_contamination
from hourmill.llm.fm_index import FmIndex, suffix_array
from hourmill.operators.reshape import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    lowercase_words,
    edge_case_rows,
    generate_text,
    ngrams,
)
from tests.support import assert_same_rows, explain_plan, collect_sorted_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM = generate_text("item", 30)
OTHER = generate_text("other", 20)
BENCHMARK_ITEMS = [
    (2, ITEM),
    (10, ITEM),
    (3, OTHER),
    (4, "Short, item!"),
    (5, None),
    (6, "-"),
    (None, "one"),
]
symbol_lists = st.lists(st.integers(1, 3), max_size=150)


def brute_force_contamination(text, items):
    words = lowercase_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    ngram_positions = {}
    for item_id, item in items:
        item = lowercase_words(item, WORD_PATTERN)
        n = min(len(item), 13)
        if n not in ngram_positions:
            ngram_positions[n] = {}
            for start, doc_ngram in enumerate(ngrams(words, n) if n else ()):
                ngram_positions[n].setdefault(doc_ngram, []).append(start)
        for start in (
            pos
            for item_ngram in ngrams(item, n)
            for pos in ngram_positions[n].get(item_ngram, ())
        ):
            matched_positions.update(range(start, start + n))
            matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(matched_positions),
        sorted_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_dataframe(spark, items, "item_id long, text string")


@settings(deadline=None)
@given(symbol_lists, symbol_lists.filter(bool))
def test_index_locates_every_occurrence(text, pattern):
    terminated_text, pattern = [*text, 0], pattern[:4]
    assert list(suffix_array(np.array(terminated_text))) == sorted(
        range(len(terminated_text)), key=lambda i: terminated_text[i:]
    )
    index = FmIndex(np.array(text, int), sample_every=5)
    [first_row], [count] = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize("block_bytes", [10**6, 250])
def test_matches_brute_force_across_block_sizes(spark, block_bytes):
    thirteen_words, twelve_words = (" ".join(ITEM.split()[3 : 3 + n]) for n in (13, 12))
    texts = [ITEM, twelve_words, f"{ITEM}\n{OTHER} {ITEM}", "SHORT item; short"]
    texts += [
        thirteen_words.replace(" ", "-"),
        *(f"{thirteen_words} {generate_text(n, n)}" for n in (247, 248)),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark),
        block_bytes=block_bytes,
    )
    actual = collect_sorted_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )
    assert_same_rows(
        actual,
        [
            (doc_id, *brute_force_contamination(text, BENCHMARK_ITEMS))
            for doc_id, text in rows
        ],
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = create_documents_df(
        spark, [(1, "it is short"), (2, "item two")], partitions=1
    ).orderBy("doc_id")
    assert collect_sorted_rows(
        find_contamination(docs_df, create_benchmark_df(spark)).select("n_hit")
    ) == [(0,), (0,)]


def test_removes_matched_spans_from_retained_documents(spark):
    prefix = generate_text("before", 300)
    suffix = generate_text("after", 300)
    docs_df = create_documents_df(
        spark, [(1, f"{prefix} {OTHER}, {suffix}"), (2, ITEM), (3, None)]
    )
    decontaminated_df = drop_contaminated(
        docs_df, create_benchmark_df(spark), cut_spans=True
    )
    assert decontaminated_df.columns == docs_df.columns
    assert collect_sorted_rows(decontaminated_df.select("doc_id", "text")) == [
        (1, f"{prefix} , {suffix}"),
        (3, None),
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark)
        ).collect()
        == []
    )
    unmatched_df = find_contamination(
        create_documents_df(spark, [(1, ITEM), (2, None)]),
        create_benchmark_df(spark, []),
    )
    assert collect_sorted_rows(unmatched_df.select("n_words", "n_hit")) == [
        (0, 0),
        (30, 0),
    ]


def test_query_matches_brute_force_without_a_shuffle(spark, sample_dir):
    items = list(
        pd.read_parquet(f"{sample_dir}/benchmark.parquet").itertuples(index=False)
    )
    expected = []
    for doc in pd.read_parquet(f"{sample_dir}/documents.parquet").itertuples():
        n_words, n_hit, item_ids, contaminated = brute_force_contamination(
            doc.text, items
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (doc.doc_id, n_words, n_hit, len(item_ids), digest, contaminated)
        )
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert "Exchange" not in explain_plan(result_df)
    assert_same_rows(collect_sorted_rows(result_df.drop("spans")), expected)
