"""Test the Kneser-Ney model and the quality rules against pure-Python reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from hourmill.llm import kneser_ney, queries
from hourmill.llm.quality_rules import drop_low_quality, evaluate_quality
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text, ngrams
from tests.support import assert_same_rows, collect_sorted_rows

OTHER_SYLLABLES = "xy qw ff gh jb cc wy bq".split()


class ReferenceKneserNeyModel:
    """Recursive reference implementation of byte-level interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(gram for text in texts for gram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            self.discounts[n] = [0, *(self.discount(count_freqs, k) for k in (1, 2, 3))]
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
            counts = Counter(gram[1:] for gram in counts)

    @staticmethod
    def discount(count_freqs, k):
        if count_freqs[k] and count_freqs[1] + count_freqs[2]:
            estimate = (
                k
                - (k + 1)
                * count_freqs[1]
                / (count_freqs[1] + 2 * count_freqs[2])
                * count_freqs[k + 1]
                / count_freqs[k]
            )
            if 0 < estimate < k:
                return estimate
        return k / 2

    def grams(self, text):
        return ngrams(
            [*["<"] * (self.order - 1), *(text or "").encode(), ">"], self.order
        )

    def probability(self, gram):
        lower_order_prob = self.probability(gram[1:]) if len(gram) > 1 else 1 / 256
        if not (counts := self.followers.get(gram[:-1])):
            return lower_order_prob
        byte_discounts = {
            byte: self.discounts[len(gram)][min(n, 3)] for byte, n in counts.items()
        }
        discounted_count = counts.get(gram[-1], 0) - byte_discounts.get(gram[-1], 0)
        return (
            discounted_count + sum(byte_discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        log_probs = [math.log(self.probability(gram)) for gram in self.grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))


def base_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    gram_counts = Counter(grams := ngrams(words, 8))
    repeated_positions = {
        start + n
        for start, gram in enumerate(grams)
        if gram_counts[gram] > 1
        for n in range(8)
    }
    counts = len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return *counts, len(lines) - len(set(lines)), len(repeated_positions), failed


@pytest.mark.parametrize(("order", "entries_per_pass"), [(5, 10**6), (3, 700)])
def test_perplexity_matches_reference_model(
    spark, monkeypatch, order, entries_per_pass
):
    monkeypatch.setattr(kneser_ney, "_ARRAY_ENTRIES", 200)
    monkeypatch.setattr(kneser_ney, "_BUFFERED_GRAMS", 50)
    rows = [(n, generate_text(n, 25), "aa") for n in range(12)] + [
        (20, None, "aa"),
        (21, "é", "bb"),
    ]
    rows += [(30 + n, generate_text(n, 20, OTHER_SYLLABLES), None) for n in range(5)]
    unseen_rows = [
        (40, generate_text("new", 30) + " ?!", "aa"),
        (41, generate_text(1, 9), None),
        (42, "kalo", "cc"),
    ]
    model = kneser_ney.fit_kneser_ney(create_documents_df(spark, rows), order)
    for row in model.score(
        create_documents_df(spark, rows + unseen_rows), entries_per_pass
    ).collect():
        reference = ReferenceKneserNeyModel(
            [text for _, text, lang in rows if lang == row.lang], order
        )
        context = reference.grams(row.text)[-1][:-1]
        assert sum(
            reference.probability((*context, b)) for b in [*range(255), ">"]
        ) == pytest.approx(1)
        assert row.perplexity == pytest.approx(reference.perplexity(row.text), rel=1e-5)
        lower_order_log_prob = sum(
            math.log(reference.probability(gram[1:]))
            for gram in reference.grams(row.text)
        )
        assert row.continuation_log_probability == pytest.approx(
            lower_order_log_prob, rel=1e-5
        )


def test_base_rules_match_reference_counts(spark):
    repeated_phrase = generate_text("nine", 9)
    texts = [generate_text(1, 19), generate_text(1, 20), "a#\n \na#\n \na# \n<|>\na#"]
    texts += [
        f"{repeated_phrase} {generate_text(n, n)} {repeated_phrase}" for n in (41, 42)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    report = evaluate_quality(create_documents_df(spark, rows))
    expected = [
        (doc_id, *base_counts(text), not base_counts(text)[-1]) for doc_id, text in rows
    ]
    assert_same_rows(collect_sorted_rows(report.select(report.columns[:8])), expected)


def test_applies_upper_and_lower_thresholds_per_language(spark):
    rng = random.Random(0)
    normal_rows = [(n, generate_text(n, 150), "aa") for n in range(200)]
    normal_rows += [
        (200 + n, generate_text(n, 150, OTHER_SYLLABLES), "bb") for n in range(200)
    ]
    noise = " ".join(f"{rng.getrandbits(24):x}" for _ in range(150))
    padded = " ".join(
        f"{word}{'~' * 40}" for word in generate_text("padded", 150).split()
    )
    outlier_rows = [
        (500, noise, "aa"),
        (501, padded, "aa"),
        (502, generate_text("misfiled", 150), "bb"),
    ]
    docs = create_documents_df(spark, normal_rows + outlier_rows)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(400))


def test_word_perplexity_rejects_noise_seen_in_training(spark):
    rng = random.Random(0)
    normal_rows = [(n, generate_text(n, 150)) for n in range(200)]
    noisy_rows = [
        (
            n,
            " ".join(
                word + rng.choice("#*$%&") * 3 for word in generate_text(n, 150).split()
            ),
        )
        for n in range(200, 210)
    ]
    report = evaluate_quality(
        create_documents_df(spark, normal_rows + noisy_rows)
    ).collect()
    assert sorted(row.doc_id for row in report if row.kept) == list(range(200))
    assert all(
        row.word_perplexity > row.max_word_perplexity for row in report if not row.kept
    )


def test_heavy_duplication_does_not_change_verdicts(spark):
    rng = random.Random(0)
    noise = " ".join(f"{rng.getrandbits(24):x}" for _ in range(150))
    normal_rows = [(n, generate_text(n, 150)) for n in range(200)]
    duplicate_rows = [(n, generate_text("popular", 150)) for n in range(200, 400)]
    spam_rows = [(n, noise) for n in range(400, 600)]
    filtered_df = drop_low_quality(
        create_documents_df(spark, normal_rows + duplicate_rows + spam_rows)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(400))


def test_keeps_near_duplicates_despite_low_perplexity(spark):
    normal_rows = [(n, generate_text(n, 150)) for n in range(400)]
    near_duplicate_rows = [
        (n, f"{generate_text('popular', 150)} {generate_text(n, 3)}")
        for n in range(400, 500)
    ]
    report = evaluate_quality(
        create_documents_df(spark, normal_rows + near_duplicate_rows)
    ).collect()
    assert all(
        row.perplexity < row.min_perplexity for row in report if row.doc_id >= 400
    )
    assert all(row.kept for row in report)


def test_empty_table(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []


def test_query_rejects_low_quality_and_keeps_high_quality_documents(spark, sample_dir):
    report = queries.quality_verdicts(spark, sample_dir).toPandas()
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    expected = [(doc.doc_id, *base_counts(doc.text)) for doc in docs.itertuples()]
    assert_same_rows([row[:7] for row in report.itertuples(index=False)], expected)
    labeled_pdf = report[~report.base_failed].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    retention_rates = labeled_pdf.groupby("quality").kept.mean()
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.5
    assert not report.kept[report.base_failed].any()
