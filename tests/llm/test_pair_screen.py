"""Tests for candidate pair filtering against exhaustive verification of all pairs."""

import numpy as np
import pytest

from hourmill.llm import pair_screen
from hourmill.llm.compact_windows import SourceIndex
from hourmill.llm.pair_screen import CandidatePairFilter
from hourmill.llm.words import Words


def variant(draw):
    """Return a fixed synthetic template with random word substitutions, deletions and insertions."""
    words = list(range(160))
    for pos in draw.integers(0, 150, draw.integers(2, 10)):
        words[pos : pos + draw.integers(0, 2)] = draw.integers(
            200, 10**6, draw.integers(0, 2)
        )
    return words


def stutter(draw):
    return np.repeat(draw.integers(0, 8, 5), draw.integers(5, 40, 5))


def shingles_of(words):
    return Words([" ".join(map(str, words)).encode()]).shingles(5)[0]


@pytest.mark.parametrize("text", [variant, stutter])
@pytest.mark.parametrize("similarity", [0.8, 1.0])
def test_filter_keeps_all_matches_and_prunes_most_non_matches(text, similarity):
    rng = np.random.default_rng(0)
    passage_shingles, source_shingles = (
        [shingles_of(text(rng)) for _ in range(30)] for _ in "ab"
    )
    target_masks = [
        np.abs(np.arange(len(shingles)) - rng.integers(len(shingles))) < 30
        for shingles in passage_shingles
    ]
    source_indices, passage_indices = np.divmod(np.arange(900), 30)
    matching_pairs = {
        (p, s)
        for p, s in zip(passage_indices, source_indices)
        if any(
            SourceIndex(source_shingles[s]).matches(
                passage_shingles[p], 46, similarity, target_masks[p]
            )
        )
    }
    candidate_pairs = set(
        CandidatePairFilter(
            passage_shingles, source_shingles, target_masks, 46, similarity
        ).promising(passage_indices, source_indices)
    )
    assert matching_pairs and matching_pairs <= candidate_pairs
    assert len(candidate_pairs - matching_pairs) < (900 - len(matching_pairs)) / 3


def test_source_lookup_returns_distinct_pairs_below_source_limit(monkeypatch):
    monkeypatch.setattr(pair_screen, "_CHUNK", 2)
    passage_shingles = [np.uint64([1, 2]), np.uint64([2, 3])]
    source_shingles = [
        np.uint64(hashes) for hashes in ([1, 2, 1], [3], [], [2], [1, 3])
    ]
    pair_filter = CandidatePairFilter(
        passage_shingles, source_shingles, [np.ones(2, bool)] * 2, 2, 0.8
    )
    chunks = pair_filter.holders(
        np.array([0, 0, 1]), np.uint64([1, 2, 3]), np.array([4, 4, 5])
    )
    assert [pair for chunk in chunks for pair in zip(*chunk)] == [
        (0, 0),
        (0, 3),
        (1, 1),
        (1, 4),
    ]
