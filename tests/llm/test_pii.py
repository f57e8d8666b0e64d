"""Tests for PII pattern matching against reference regexes, and for the skip-chain tagger.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import hashlib
import re
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourmill.llm import pii, queries, skip_chain
from hourmill.llm.pii import detect_pii, fit_tagger, redact_pii
from hourmill.llm.pii_examples import generate_synthetic_examples
from hourmill.llm.pii_patterns import Span, find_pattern_spans
from hourmill.llm.skip_chain import Graph, SkipChainField
from tests.llm.corpus import (
    create_documents_df,
    generate_lines,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+- (0",
    "b.c",
    "x@y.z",
    "255",
    "256",
    "1.2.",
    "4111 1111",
    "11111111",
    "+49 30",
]


def is_valid_match(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force_spans(text):
    matches = (
        (kind, m) for kind in PATTERNS for m in re.finditer(PATTERNS[kind], text or "")
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_sentences(seed, count):
    return [
        f"{line.capitalize()}. {generate_text(line, 9).capitalize()}."
        for line in generate_lines(seed, count)
    ]


def collect_mentions(spark, texts, tagger):
    tagged_df = detect_pii(
        create_documents_df(spark, enumerate(texts)), tagger
    ).orderBy("doc_id")
    return [
        [(s.kind, row.text[s.start : s.end]) for s in row.spans]
        for row in tagged_df.collect()
    ]


def build_token_graph(texts):
    return pii._Tokens([text.encode() for text in texts]).graph()


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger(
        generate_synthetic_examples(make_sentences("training", 300), 2000)
    )


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert sorted(find_pattern_spans(text.encode())) == sorted(brute_force_spans(text))


def test_patterns_take_linear_time_on_long_runs():
    n = 10**6
    for text in (b"7" * n, b"a" * n + b"@", b"1." * 10**5 + b"9" * n, b"+1" + b" " * n):
        assert {span.kind for span in find_pattern_spans(text)} <= {"ip"}


@pytest.mark.parametrize(("skips", "tolerance"), [([], 1e-3), ([(0, 3), (1, 4)], 0.03)])
def test_marginals_are_exact_on_chains_and_approximate_on_loopy_graphs(
    skips, tolerance
):
    rng = np.random.default_rng(0)
    chain_edges = [(n, n + 1) for n in range(4)]
    crf = SkipChainField(rng.normal(size=(3, 5)), rng.normal(size=(2, 3, 3)) / 2)
    unnormalized_marginals = np.zeros((3, 5))
    for labels in product(range(3), repeat=5):
        score = crf.emissions[labels, range(5)].sum()
        for weights, edges in zip(crf.transitions, (chain_edges, skips)):
            score += sum(weights[labels[a], labels[b]] for a, b in edges)
        unnormalized_marginals[labels, range(5)] += np.exp(score)
    edges = tuple(
        tuple(np.array(edge_list, int).reshape(-1, 2).T)
        for edge_list in (chain_edges, skips)
    )
    marginals = crf.marginals(Graph(np.arange(5)[None], edges))
    assert marginals == pytest.approx(
        unnormalized_marginals / unnormalized_marginals.sum(axis=0), abs=tolerance
    )


def test_message_passing_skips_non_pii_tokens(tagger, monkeypatch):
    original_softmax = skip_chain._softmax
    softmax_sizes = []

    def softmax_spy(scores):
        softmax_sizes.append(scores.shape[1])
        return original_softmax(scores)

    monkeypatch.setattr(skip_chain, "_softmax", softmax_spy)
    graph = build_token_graph(
        [
            f"we met Dr. Okoro at noon {generate_text('between', 20_000)} and then Okoro left"
        ]
    )
    tagger.marginals(graph)
    assert sum(softmax_sizes) < 2 * graph.features.shape[1]


def test_skipping_non_pii_tokens_preserves_marginals(tagger, monkeypatch):
    examples = generate_synthetic_examples(make_sentences("held out", 100), 380, seed=1)
    graph = build_token_graph([text.decode() for text, _ in examples])
    marginals = tagger.marginals(graph)
    monkeypatch.setattr(skip_chain, "_surely_ordinary", lambda *_: np.False_)
    np.testing.assert_array_equal(marginals, tagger.marginals(graph.ungrouped()))


def test_batched_features_match_per_text_features():
    texts = [
        "",
        "a",
        "Dr. Özdemir, 12345",
        "...",
        "ИВАНОВ ß 東京 ǅ",
        "x 10.0.0.1",
        "x 10.0.0.999",
    ]
    texts += (
        [text or "" for _, text in edge_case_rows()]
        + make_sentences("layouts", 50)
        + [""]
    )
    batched_graph = build_token_graph(texts)
    per_text_features = [
        build_token_graph([text]).ungrouped().features for text in texts
    ]
    np.testing.assert_array_equal(
        batched_graph.ungrouped().features, np.hstack(per_text_features)
    )
    assert batched_graph.groups.features.shape[1] < batched_graph.features.shape[1] / 10


def test_rows_with_null_text_or_duplicate_ids_are_tagged_independently(spark, tagger):
    text_with_name = "we met Frau Özdemir at noon"
    rows = [
        (1, text_with_name),
        (1, text_with_name),
        (1, None),
        (None, text_with_name),
        (2, ""),
        (2, " .\n"),
    ]
    tagged_df = detect_pii(create_documents_df(spark, rows), tagger).select(
        "doc_id", "text", "spans"
    )
    actual = [
        (doc_id, text, [*map(tuple, spans)])
        for doc_id, text, spans in tagged_df.collect()
    ]
    assert_same_rows(
        actual,
        [
            (*row, [("name", 12, 19, False)] * (row[1] == text_with_name))
            for row in rows
        ],
    )


def test_skip_edges_propagate_labels_to_distant_mentions(spark, tagger):
    filler = generate_text("between", 2000)
    texts = [
        f"we met Dr. Okoro at noon {filler} and then Okoro left for Lisbon again",
        f"write to mara.quill@example.org {filler} as signed by Quill in town",
        f"ring +1 (202) 555-0143 now {filler} or just 555-0143 but order 731-0199 shipped",
    ]
    assert collect_mentions(spark, texts, tagger) == [
        [("name", "Okoro"), ("name", "Okoro")],
        [("email", "mara.quill@example.org"), ("name", "Quill")],
        [("phone", "+1 (202) 555-0143"), ("phone", "555-0143")],
    ]
    linear_chain_tagger = tagger._replace(
        transitions=tagger.transitions * np.float32([1, 0])[:, None, None]
    )
    assert all(
        len(mentions) <= 1
        for mentions in collect_mentions(spark, texts, linear_chain_tagger)
    )


def test_detects_mentions_regardless_of_script_and_case(spark, tagger):
    filler = generate_text("between", 200)
    email_mention = ("email", "mara.quill@example.org")
    cases = {
        "we met Frau Özdemir at noon": [("name", "Özdemir")],
        "we met Mme Émilie at noon": [("name", "Émilie")],
        f"write to {email_mention[1]} {filler} ask quill for example now": [
            email_mention,
            ("name", "quill"),
        ],
        "log in with password: swordfish at noon": [("secret", "swordfish")],
        "the password was lost and that was all": [],
    }
    for first_mention, second_mention in [
        ("Okoro", "OKORO"),
        ("Okoro", "okoro"),
        ("Иванов", "ИВАНОВ"),
    ]:
        text = f"we met Dr. {first_mention} at noon {filler} and then {second_mention} left for LISBON again"
        cases[text] = [("name", first_mention), ("name", second_mention)]
    assert collect_mentions(spark, list(cases), tagger) == list(cases.values())


def test_tagger_learns_new_cue_for_lowercase_names_from_custom_labels(spark):
    def make_example(seed):
        prefix = f"{generate_text(seed, 9)} alias ".encode()
        name = generate_text((seed, "name"), 1).encode()
        text = prefix + name + f" {generate_text((seed, 'after'), 9)}".encode()
        return text, [Span("name", len(prefix), len(prefix + name))]

    tagger = fit_tagger([make_example(n) for n in range(200)])
    assert collect_mentions(spark, ["known by the alias quill in town"], tagger) == [
        [("name", "quill")]
    ]


def test_held_out_precision_and_recall(spark, tagger):
    examples = generate_synthetic_examples(make_sentences("held out", 100), 380, seed=1)
    predictions = collect_mentions(
        spark, [text.decode() for text, _ in examples], tagger
    )
    ground_truth = [
        [(s.kind, text[s.start : s.end].decode()) for s in spans]
        for text, spans in examples
    ]
    true_positives = sum(
        mention in expected
        for predicted, expected in zip(predictions, ground_truth)
        for mention in predicted
    )
    assert true_positives > 0.95 * sum(map(len, predictions))
    assert true_positives > 0.9 * sum(map(len, ground_truth))


def test_redaction_masks_pii_and_preserves_edge_case_rows(spark, tagger):
    rows = [
        (1, 'é 10.0.0.1 and token = "0a1b2c3d4e5f60718293a4b5" ok'),
        *edge_case_rows(),
    ]
    redacted_df = redact_pii(create_documents_df(spark, rows), tagger).select(
        "doc_id", "text"
    )
    assert_same_rows(
        collect_sorted_rows(redacted_df),
        [(1, 'é [ip] and token = "[secret]" ok'), *edge_case_rows()],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    tagged_df = detect_pii(create_documents_df(spark, rows))
    assert collect_sorted_rows(tagged_df.select("spans")) == [([],)] * len(rows)


def test_query_returns_all_pattern_matches_with_few_false_positives(spark, sample_dir):
    texts = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id").text
    rows = queries.personal_data(spark, sample_dir).collect()
    false_positives = 0
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force_spans(text := texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        false_positives += bool(row.spans) and not re.search("[0-9@]", text)
    assert false_positives <= 0.005 * len(rows)
