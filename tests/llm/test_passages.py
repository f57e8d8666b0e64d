"""Tests for compact window invariants, and passage deduplication against brute-force search."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from hourmill.llm import passages, queries, shingle_holders
from hourmill.llm.arrays import argsort_hashes
from hourmill.llm.compact_windows import SourceIndex, build_compact_windows
from hourmill.llm.frames import store
from hourmill.llm.passages import find_repeated_passages, remove_repeated_passages
from hourmill.llm.shingle_holders import InvertedShingleIndex, select_probe_shingles
from hourmill.llm.words import Words
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    lowercase_words,
    edge_case_rows,
    generate_text,
    ngrams,
)
from tests.support import assert_same_rows, collect_sorted_rows


def similarity(text_a, text_b):
    a, b = (set(ngrams(lowercase_words(text), 5)) for text in (text_a, text_b))
    return len(a & b) / len(a | b)


def embedded(seed, passage):
    prefix = generate_text((seed, "a"), 40 + seed % 50)
    suffix = generate_text((seed, "z"), 60)
    return f"{prefix} a{seed} {passage} z{seed} {suffix}"


def test_each_long_subsequence_maps_to_the_unique_window_of_its_min_hash():
    hashes = np.random.default_rng(0).integers(0, 2**64, 130, dtype=np.uint64)
    windows = build_compact_windows(hashes, np.array([80, 0, 5, 45]), 9).T
    for doc_start, doc_end in ((0, 80), (85, 130)):
        for start in range(doc_start, doc_end):
            for end in range(start + 9, doc_end + 1):
                centers = [
                    center
                    for left, center, right in windows
                    if left <= start <= center < end <= right
                ]
                assert centers == [start + hashes[start:end].argmin()]


def test_long_run_of_identical_hashes_produces_few_windows():
    assert (
        build_compact_windows(
            np.zeros(10**6, np.uint64), np.array([10**6]), 46
        ).shape[1]
        < 10**5
    )


@pytest.mark.parametrize("block_bytes", [10**7, 20_000])
def test_removes_only_duplicates_of_at_least_fifty_words(spark, block_bytes):
    min_length_passage = generate_text("fifty", 50)
    short_passage = generate_text("shorter", 49)
    unchanged_rows = [
        (0, embedded(0, min_length_passage)),
        *((n, embedded(n, short_passage)) for n in range(200, 210)),
    ]
    unchanged_rows += [*edge_case_rows(), (None, min_length_passage)]
    rows = [
        *unchanged_rows,
        *((n, embedded(n, min_length_passage)) for n in range(1, 120)),
        (300, min_length_passage),
    ]
    expected = [
        *unchanged_rows,
        *((n, embedded(n, "")) for n in range(1, 120)),
        (300, ""),
    ]
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, rows), block_bytes=block_bytes
    )
    assert_same_rows(collect_sorted_rows(cleaned_df.select("doc_id", "text")), expected)


def test_finds_near_duplicate_passages_and_ignores_dissimilar_ones(spark):
    texts = {}
    for n in range(100):
        passage = generate_text(("passage", n), 200)
        texts[n] = embedded(n, passage)
        texts[100 + n] = embedded(100 + n, replace_random_words(passage, n, 4))
        texts[200 + n] = embedded(200 + n, replace_random_words(passage, n, 60))
    matched_word_counts = dict.fromkeys(texts, 0)
    for row in find_repeated_passages(
        create_documents_df(spark, texts.items())
    ).collect():
        matched_text = texts[row.doc_id][row.start : row.end]
        source_text = texts[row.source_id][row.source_start : row.source_end]
        assert row.source_id == row.doc_id - 100 and row.n_words == len(
            matched_text.split()
        )
        assert (
            row.similarity == pytest.approx(similarity(matched_text, source_text))
            and row.similarity >= 0.8
        )
        matched_word_counts[row.doc_id] += row.n_words
    assert min(matched_word_counts[100 + n] for n in range(100)) >= 150
    assert sum(matched_word_counts.values()) > 0.97 * 100 * 200


@pytest.mark.parametrize("n_edits", [0, 1])
def test_finds_duplicate_whose_prefix_also_occurs_earlier_in_source(spark, n_edits):
    prefix = generate_text("line", 35)
    suffix_words = generate_text("rest", 25).split()
    source = (
        f"{prefix} {generate_text('between', 500)} {prefix} {' '.join(suffix_words)}"
    )
    suffix_words[10 : 10 + n_edits] = ["changed"] * n_edits
    duplicate = embedded(2, f"{prefix} {' '.join(suffix_words)}")
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, [(1, source), (2, duplicate)])
    )
    assert_same_rows(
        collect_sorted_rows(cleaned_df.select("doc_id", "text")),
        [(1, source), (2, embedded(2, ""))],
    )


def test_verification_covers_all_exact_duplicates_among_recurring_lines():
    rng = np.random.default_rng(0)
    line_pool = [
        rng.integers(0, 2**64, size, dtype=np.uint64) for size in (7, 12, 18, 25, 31)
    ]
    for _ in range(200):
        passage_shingles, source_shingles = (
            np.concatenate([line_pool[n] for n in rng.integers(0, 5, 9)]) for _ in "ab"
        )
        passage_shingles[rng.integers(0, len(passage_shingles), 2)] = 0
        source_windows = set(ngrams(source_shingles.tolist(), 46))
        covered = np.zeros(len(passage_shingles), bool)
        for match in SourceIndex(source_shingles).matches(passage_shingles, 46, 1.0):
            covered[match.start : match.end] = True
        for start, window in enumerate(ngrams(passage_shingles.tolist(), 46)):
            assert window not in source_windows or covered[start : start + 46].all()


@pytest.mark.parametrize("n_fragments", [2, 40])
def test_finds_duplicate_despite_partial_matches_at_lower_ids(spark, n_fragments):
    unchanged_rows, duplicates = [], {}
    for base_id in range(0, 3000, 300):
        words = generate_text(("passage", base_id), 60).split()
        passage, fragments = " ".join(words), [
            " ".join(words[:49]),
            " ".join(words[11:]),
        ]
        unchanged_rows += [
            (n, embedded(n, fragments[n % 2]))
            for n in range(base_id, base_id + n_fragments)
        ]
        unchanged_rows.append((base_id + 100, embedded(base_id + 100, passage)))
        duplicates |= {
            n: embedded(n, passage) for n in range(base_id + 200, base_id + 203)
        }
    cleaned_rows = remove_repeated_passages(
        create_documents_df(spark, [*unchanged_rows, *duplicates.items()])
    ).collect()
    expected = [*unchanged_rows, *((n, embedded(n, "")) for n in duplicates)]
    assert_same_rows([(row.doc_id, row.text) for row in cleaned_rows], expected)
    relative_source_ids = [
        match.source_id % 300 for row in cleaned_rows for match in row.passages
    ]
    assert len(relative_source_ids) == len(duplicates) and set(relative_source_ids) <= {
        100,
        200,
        201,
    }


def test_finds_exact_and_near_duplicates_despite_dissimilar_variants_at_lower_ids(
    spark,
):
    texts, duplicate_ids = {}, []
    for base_id in range(0, 1000, 100):
        passage = generate_text(("template", base_id), 70)
        words = passage.split()
        near_duplicate = " ".join([*words[:35], "changed", *words[36:]])
        texts |= {
            n: embedded(n, replace_random_words(passage, n, 8))
            for n in range(base_id, base_id + 40)
        }
        texts[base_id + 50] = embedded(base_id + 50, passage)
        texts[base_id + 60] = embedded(
            base_id + 60, near_duplicate if base_id % 200 else passage
        )
        duplicate_ids.append(base_id + 60)
    cleaned_df = remove_repeated_passages(create_documents_df(spark, texts.items()))
    cleaned_texts = dict(collect_sorted_rows(cleaned_df.select("doc_id", "text")))
    assert [n for n in duplicate_ids if cleaned_texts[n] != embedded(n, "")] == []


def test_variants_are_not_materialized_per_probe_and_source(spark, monkeypatch):
    stored_dfs = []

    def store_spy(df):
        stored_dfs.append(store(df))
        return stored_dfs[-1]

    monkeypatch.setattr(passages, "store", store_spy)
    template = generate_text("template", 150)
    docs_df = create_documents_df(
        spark, [(n, replace_random_words(template, n, 9)) for n in range(300)]
    )
    assert find_repeated_passages(docs_df, block_bytes=100_000).count() > 50
    assert max(stored_df.count() for stored_df in stored_dfs) <= 300 * 150


def test_variants_are_colocated_in_few_blocks_of_bounded_size(spark, monkeypatch):
    original_tiles = passages._tiles
    block_counts = []
    block_sizes = []

    def tiles_spy(parts_df, sources_df, block_bytes):
        block_counts.extend(
            len(row.blocks) for row in parts_df.select("blocks").collect()
        )
        sizes_df = sources_df.groupBy("block").agg(F.sum(length("source")))
        block_sizes.extend(size for _, size in sizes_df.collect())
        return original_tiles(parts_df, sources_df, block_bytes)

    texts = [
        replace_random_words(generate_text(("template", n % 30), 150), n, 9)
        for n in range(240)
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    expected = collect_sorted_rows(find_repeated_passages(docs_df))
    monkeypatch.setattr(passages, "_tiles", tiles_spy)
    assert_same_rows(
        collect_sorted_rows(find_repeated_passages(docs_df, block_bytes=20_000)),
        expected,
    )
    assert expected and np.mean(block_counts) < 3
    assert max(block_sizes) <= 20_000 + max(len(text.encode()) for text in texts)


def test_inverted_index_does_not_store_one_row_per_shingle(spark, monkeypatch):
    stored_dfs = []

    def store_spy(df):
        stored_dfs.append(store(df))
        return stored_dfs[-1]

    monkeypatch.setattr(shingle_holders, "store", store_spy)
    line = generate_text("common line", 49)
    docs_df = create_documents_df(spark, [(n, embedded(n, line)) for n in range(300)])
    assert find_repeated_passages(docs_df).count() == 0
    assert 0 < max(stored_df.count() for stored_df in stored_dfs) <= 300


def test_inverted_index_counts_and_ranks_each_source_id_once(spark):
    rows = [
        (1, "a b"),
        *[(2, "a b c")] * 5,
        (2, "c d"),
        (3, "a"),
        (4, "a b c e"),
        (5, "a e"),
    ]
    sources_df = spark.createDataFrame(
        [(source_id, text.encode()) for source_id, text in rows],
        ["source_id", "source"],
    )
    parts_df = spark.createDataFrame(
        [("only", 4, b"a b c e")], ["part", "doc_id", "text"]
    )
    a, b, c = Words([b"a b c"]).shingles(1)[0].view(np.int64).tolist()
    index = InvertedShingleIndex(
        sources_df, parts_df, width=1, length=1, block_bytes=64
    )
    seen_shingles_df = index.with_old_shingles()
    assert seen_shingles_df.first().old == [c, b, a]
    postings_df = index.first(
        seen_shingles_df.withColumnRenamed("old", "probes"), depth=2
    )
    assert_same_rows(
        collect_sorted_rows(postings_df),
        [(a, 1, 1), (a, 2, 2), (b, 1, 1), (b, 2, 2), (c, 2, 1)],
    )


@pytest.mark.parametrize("scale", [1, 2**50])
def test_argsort_hashes_is_stable_for_low_and_high_bit_differences(scale):
    hashes = np.random.default_rng(0).integers(
        0, 300, 1000, dtype=np.uint64
    ) * np.uint64(scale)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


def test_shingles_are_independent_of_hashing_chunk_size(monkeypatch):
    words = Words([generate_text(n, n).encode() for n in (30, 2, 45)])
    expected = words.shingles(5, keep_short=True)[0].tolist()
    monkeypatch.setattr("hourmill.llm.words._CHUNK", 3)
    assert words.shingles(5, keep_short=True)[0].tolist() == expected


def test_removes_entire_duplicate_when_first_source_contains_only_its_prefix(spark):
    words = generate_text("passage", 100).split()
    words_by_doc = {1: words[:70], 2: words[55:], 100: words, 200: words}
    docs_df = create_documents_df(
        spark,
        [
            (n, embedded(n, " ".join(doc_words)))
            for n, doc_words in words_by_doc.items()
        ],
    )
    cleaned_df = remove_repeated_passages(docs_df).where("doc_id = 200")
    assert collect_sorted_rows(cleaned_df.select("text")) == [(embedded(200, ""),)]


def test_selects_no_probes_for_shared_run_below_min_length():
    shingles = np.arange(100, dtype=np.uint64)
    uncovered = np.ones(100, bool)
    assert (
        len(select_probe_shingles(shingles, uncovered, shingles[20:65], 46, 0.8)) == 0
    )
    assert (
        len(select_probe_shingles(shingles, uncovered, shingles[20:66], 46, 0.8)) == 1
    )


def test_removes_duplicate_of_periodic_text(spark):
    text = " ".join([generate_text("period", 7)] * 40)
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, [(1, text), (2, text)])
    )
    assert collect_sorted_rows(cleaned_df.select("doc_id", "n_removed_chars")) == [
        (1, 0),
        (2, len(text)),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    cleaned_df = remove_repeated_passages(create_documents_df(spark, rows))
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == rows


def test_query_removes_all_duplicate_50_grams_found_by_brute_force(spark, sample_dir):
    texts = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id").text
    seen, n_duplicates, n_remaining = set(), 0, 0
    for row in sorted(queries.passage_dedup(spark, sample_dir).collect()):
        input_hashes = set(map(hash, ngrams(lowercase_words(texts[row.doc_id]), 50)))
        output_hashes = set(map(hash, ngrams(lowercase_words(row.text), 50)))
        assert row.n_passages or not input_hashes & seen
        assert row.n_passages or row.text == texts[row.doc_id]
        for match in row.passages:
            source_text = texts[match.source_id][match.source_start : match.source_end]
            assert (
                similarity(texts[row.doc_id][match.start : match.end], source_text)
                >= 0.8
            )
        n_duplicates = n_duplicates + len(input_hashes & seen)
        n_remaining = n_remaining + len(output_hashes & seen)
        seen |= input_hashes
    assert n_duplicates > 1000 and n_remaining == 0
