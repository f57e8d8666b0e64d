"""Tests for the metric-space Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from hourmill.llm import jaccard_join, queries
from hourmill.llm.components import connected_components
from hourmill.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from hourmill.llm.metric_space import JaccardSpace, Region
from hourmill.operators.reshape import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    lowercase_words,
    edge_case_rows,
    generate_text,
    ngrams,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


def shingle_set(text, width):
    words = lowercase_words(text)
    return frozenset(ngrams(words, min(width, len(words))) if words else ())


def brute_force_clusters(rows, width, percent):
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for ((id_a, _), set_a), ((id_b, _), set_b) in combinations(
        zip(rows, shingle_sets), 2
    ):
        overlap = len(set_a & set_b)
        if (
            None not in (id_a, id_b)
            and set_a
            and 100 * overlap >= percent * (len(set_a) + len(set_b) - overlap)
        ):
            clusters |= dict.fromkeys(merged := clusters[id_a] | clusters[id_b], merged)
    return [
        (doc_id, len(shingles), min(clusters[doc_id]))
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def make_overlapping_texts():
    """Return transitively linked slices of one text, plus random a/b texts near the threshold."""
    words = generate_text("chain", 400).split()
    rng = random.Random(2)
    slices = [
        words[start : start + rng.randint(50, 70)]
        for start in rng.sample(range(330), 70)
    ]
    random_sequences = [rng.choices("ab", k=rng.randint(10, 16)) for _ in range(200)]
    return [" ".join(tokens) for tokens in slices + random_sequences]


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_region_components_match_brute_force(percent):
    texts = make_overlapping_texts()
    region = Region(JaccardSpace(4, percent), [text.encode() for text in texts])
    expected = [
        row[2] for row in brute_force_clusters(list(enumerate(texts)), 4, percent)
    ]
    assert list(region.components(np.ones(len(texts), bool))) == expected


@pytest.mark.parametrize("region_shingles", [400_000, 1500])
def test_components_match_brute_force_with_and_without_region_splitting(
    spark, region_shingles
):
    base_text = generate_text("base", 150)
    boundary_words = generate_text("edge", 23).split()
    texts = [
        *make_overlapping_texts(),
        *[base_text] * 30,
        *(replace_random_words(base_text, n, n % 7) for n in range(60)),
    ]
    texts += [
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        *(" ".join(boundary_words[:n]) for n in (23, 20, 17)),
    ]
    rows = [*enumerate(texts), *edge_case_rows(), (None, base_text)]
    components_df = jaccard_components(
        create_documents_df(spark, rows), 4, 85, region_shingles, block_bytes=100_000
    )
    assert_same_rows(
        collect_sorted_rows(components_df.drop("row_key")),
        brute_force_clusters(rows, 4, 85),
    )


def test_links_include_all_similar_pairs_of_distinct_shingle_sets(spark):
    base_text = generate_text("base", 150)
    texts = [
        *make_overlapping_texts(),
        *(replace_random_words(base_text, n, n % 6)[: -1 - n] for n in range(90)),
    ]
    first_id_by_set, expected = {}, []
    for doc_id, text in enumerate(texts):
        if (shingles := shingle_set(text, 4)) in first_id_by_set:
            expected.append((doc_id, first_id_by_set[shingles], 1.0))
            continue
        overlaps = (
            (first_id, len(shingles & other), len(shingles | other))
            for other, first_id in first_id_by_set.items()
        )
        expected += [
            (doc_id, first_id, n_shared / n_union)
            for first_id, n_shared, n_union in overlaps
            if 100 * n_shared >= 80 * n_union
        ]
        first_id_by_set[shingles] = doc_id
    links_df = jaccard_links(
        create_documents_df(spark, enumerate(texts)), 4, 80, region_shingles=2000
    )
    assert_same_rows(collect_sorted_rows(links_df), expected)


@pytest.mark.parametrize(("n_edits", "n_components"), [(1, 1), (6, 2001)])
def test_large_group_of_template_variants_skips_pairwise_comparison(
    spark, monkeypatch, n_edits, n_components
):
    words = generate_text("template", 200).split()
    rows = [(-1, " ".join(words))]
    for n in range(2000):
        edit_positions = {5 + n % 20 + 30 * i for i in range(n_edits)}
        rows.append(
            (
                n,
                " ".join(
                    str(n) if pos in edit_positions else word
                    for pos, word in enumerate(words)
                ),
            )
        )
    monkeypatch.setattr(jaccard_join, "_spanning_links", None)
    components_df = jaccard_components(create_documents_df(spark, rows), 4, 85)
    assert components_df.select("component_id").distinct().count() == n_components


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(1, 25), 24)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    expected = [(node, 1) for node in range(2, 25)] + [
        (n, 100) for n in [*range(101, 200), 500]
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    assert_same_rows(collect_sorted_rows(components_df), expected)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    base_text = generate_text("base", 200)
    rows = [
        (4, replace_random_words(base_text, 1, 1)),
        (2, base_text),
        (2, base_text),
        (3, base_text),
        (5, None),
        (6, ""),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (None, base_text), (7, generate_text("other", 200))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (2,),
        (5,),
        (6,),
        (7,),
        (None,),
    ]


def test_empty_table(spark):
    assert jaccard_components(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.similarity_components(spark, sample_dir)
    assert_matches_sql(
        result_df, queries.SIMILARITY_COMPONENTS_SQL, sample_dir, ["documents"]
    )
