"""Vectorized pruning of text pairs for which ``SourceIndex.matches`` would find no match.

The shared shingles of a pair form runs that are consecutive in both texts. Ranges of runs are
split the same way as in verification, but using an upper bound instead of the exact similarity,
so the filter has no false negatives.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from hourmill.llm.arrays import (
    counts_to_offsets,
    argsort_hashes,
    parent_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
)

# Approximate number of postings or shingles to materialize per chunk.
_CHUNK = 2**18


class _ShingledTexts:
    """An index of concatenated texts, built from sorted ``shingle_ids`` and their ``positions``."""

    def __init__(
        self, shingle_ids: np.ndarray, positions: np.ndarray, counts: np.ndarray
    ) -> None:
        self.kinds = np.empty_like(shingle_ids)
        self.counts = counts
        self.bounds = counts_to_offsets(counts)
        self.kinds[positions] = shingle_ids
        text_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        postings = shingle_ids * np.int64(len(counts)) + text_indices[positions]
        is_run_start = run_start_mask(postings)
        self.holdings = postings[is_run_start]
        duplicates = np.flatnonzero(~is_run_start)
        is_first = np.ones(len(shingle_ids), bool)
        is_repeated = np.zeros(len(shingle_ids), bool)
        is_first[positions[duplicates]] = False
        is_repeated[positions[duplicates]] = is_repeated[positions[duplicates - 1]] = (
            True
        )
        # The number of first occurrences in a range is a lower bound on its distinct shingles.
        self.firsts_before = counts_to_offsets(is_first)
        self.repeats_before = counts_to_offsets(is_repeated)


class CandidatePairFilter:
    """Generate and prune candidate (passage, source) pairs using their shingle hashes.

    ``target_masks`` marks the shingles of each passage for which a match is needed.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        sources: Sequence[np.ndarray],
        target_masks: Sequence[np.ndarray],
        length: int,
        similarity: float,
    ) -> None:
        shingles = np.concatenate([*passages, *sources])
        mask = np.concatenate(target_masks)
        order = argsort_hashes(shingles)
        is_run_start = run_start_mask(shingles := shingles[order])
        self._shingles = shingles[is_run_start]
        shingle_ids = is_run_start.cumsum(dtype=np.int32) - 1
        passage_entries = np.flatnonzero(order < len(mask))
        source_entries = np.flatnonzero(order >= len(mask))
        passage_counts, source_counts = (
            np.array(list(map(len, side))) for side in (passages, sources)
        )
        self._own = _ShingledTexts(
            shingle_ids[passage_entries], order[passage_entries], passage_counts
        )
        self._theirs = _ShingledTexts(
            shingle_ids[source_entries],
            order[source_entries] - len(mask),
            source_counts,
        )
        self._wanted_before = counts_to_offsets(mask)
        self._length = length
        self._similarity = similarity
        self._places = np.full(len(self._shingles), -2, np.int32)

    def holders(
        self, passages: np.ndarray, probes: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (passage, source) indices where the source contains the passage's probe.

        ``passages`` must be sorted in ascending order. ``limits`` gives an exclusive upper bound on
        the source index for each probe.
        """
        postings = self._theirs.holdings
        n_passages = len(self._own.counts)
        base_keys = np.searchsorted(self._shingles, probes) * len(self._theirs.counts)
        starts, ends = np.searchsorted(postings, [base_keys, base_keys + limits])
        counts, (run_starts, _) = ends - starts, find_runs(passages)
        run_bounds = np.append(run_starts, len(passages))
        for chunk in _chunks(np.add.reduceat(counts, run_starts)):
            probe_slice = slice(run_bounds[chunk.start], run_bounds[chunk.stop])
            probe_indices = probe_slice.start + parent_indices(counts[probe_slice])
            sources = (
                postings[concat_ranges(starts[probe_slice], counts[probe_slice])]
                - base_keys[probe_indices]
            )
            pair_keys = np.sort(sources * n_passages + passages[probe_indices])
            yield np.divmod(pair_keys[run_start_mask(pair_keys)], n_passages)[::-1]

    def promising(
        self, passages: np.ndarray, sources: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the pairs that may have a match. Fastest when the pairs are grouped by source."""
        for chunk in _chunks(self._own.counts[passages]):
            candidates = chunk.start + self._screen(passages[chunk], sources[chunk])
            yield from zip(passages[candidates].tolist(), sources[candidates].tolist())

    def _runs(
        self, passages: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pair index, passage start, source start and length of each shared run."""
        passage_texts = self._own
        source_texts = self._theirs
        counts = self._own.counts[passages]
        passage_positions = concat_ranges(passage_texts.bounds[passages], counts)
        bounds = counts_to_offsets(counts)
        shingle_ids = passage_texts.kinds[passage_positions]
        source_positions = np.empty(len(passage_positions), np.int32)
        for pair_idx, n_pairs in zip(*find_runs(sources)):
            start, end = source_texts.bounds[
                sources[pair_idx] : sources[pair_idx] + 2
            ].tolist()
            source_shingle_ids = source_texts.kinds[start:end]
            query_slice = slice(bounds[pair_idx], bounds[pair_idx + n_pairs])
            self._places[source_shingle_ids] = np.arange(start, end, dtype=np.int32)
            self._places.take(
                shingle_ids[query_slice], out=source_positions[query_slice], mode="clip"
            )
            self._places[source_shingle_ids] = -2
        breaks = np.ones(len(passage_positions) + 1, bool)
        breaks[1:-1] = np.diff(source_positions) != 1
        breaks[bounds] = True
        run_starts, run_ends = (
            np.flatnonzero(mask & (source_positions >= 0))
            for mask in (breaks[:-1], breaks[1:])
        )
        run_pairs = parent_indices(np.diff(np.searchsorted(run_starts, bounds)))
        return (
            run_pairs,
            passage_positions[run_starts],
            source_positions[run_starts].astype(np.int64),
            run_ends - run_starts + 1,
        )

    def _screen(self, passages: np.ndarray, sources: np.ndarray) -> np.ndarray:
        run_pairs, starts, source_starts, sizes = self._runs(passages, sources)
        passage_cum_distinct = self._own.firsts_before
        source_cum_distinct = self._theirs.firsts_before
        ends = starts + sizes
        shifts = source_starts - starts
        cum_shared = counts_to_offsets(sizes)
        cum_targets = counts_to_offsets(
            self._wanted_before[ends] - self._wanted_before[starts]
        )
        cum_repeats = self._theirs.repeats_before
        has_repeats = (
            np.bincount(
                run_pairs,
                cum_repeats[source_starts + sizes] - cum_repeats[source_starts],
            )
            > 0
        )
        n_distinct = np.bincount(
            run_pairs, passage_cum_distinct[ends] - passage_cum_distinct[starts]
        )
        gaps = starts[1:] - ends[:-1] + 1
        n_unmatched = passage_cum_distinct[starts[1:]] - passage_cum_distinct[ends[:-1]]
        widths = np.where(gaps > 1, gaps + np.abs(np.diff(shifts)), 1)
        # If a source repeats a shared shingle, the split points depend on the exact comparisons.
        # Split those ranges only at gaps that no similar passage can span.
        widths = np.where(has_repeats[run_pairs[1:]], n_unmatched, widths)

        is_candidate = np.zeros(len(passages), bool)
        threshold = self._similarity - 1e-9
        first, counts = find_runs(run_pairs)
        last = first + counts - 1
        while True:
            is_active = ends[last] - starts[first] >= self._length
            is_active &= (
                cum_shared[last + 1] - cum_shared[first] >= threshold * self._length
            )
            is_active &= (cum_targets[last + 1] > cum_targets[first]) & ~is_candidate[
                run_pairs[first]
            ]
            if not is_active.any():
                return np.flatnonzero(is_candidate)
            first, last = first[is_active], last[is_active]
            range_pairs = run_pairs[first]
            n_shared = cum_shared[last + 1] - cum_shared[first]
            run_indices = concat_ranges(first, last - first + 1)
            range_offsets = counts_to_offsets(last - first + 1)[:-1]
            # Every alignment of the passage covers at least this interval of the source.
            left = starts[first] + np.maximum.reduceat(
                shifts[run_indices], range_offsets
            )
            right = ends[last] + np.minimum.reduceat(shifts[run_indices], range_offsets)
            source_bounds = (
                self._theirs.bounds[sources[range_pairs]],
                self._theirs.bounds[sources[range_pairs] + 1],
            )
            left, right = np.clip([left, np.maximum(left, right)], *source_bounds)
            max_intersection = np.minimum(n_shared, n_distinct[range_pairs])
            n_passage_only = np.maximum(
                passage_cum_distinct[ends[last]]
                - passage_cum_distinct[starts[first]]
                - max_intersection,
                0,
            )
            min_symmetric_diff = n_passage_only + np.maximum(
                source_cum_distinct[right]
                - source_cum_distinct[left]
                - max_intersection,
                0,
            )
            splits, is_multi_run = first.copy(), first < last
            splits[is_multi_run] = _find_widest_gaps(
                widths, cum_shared, first[is_multi_run], last[is_multi_run]
            )
            is_ambiguous = is_multi_run & has_repeats[range_pairs]
            min_symmetric_diff[is_ambiguous] = n_unmatched[splits[is_ambiguous]]
            needs_split = is_multi_run & (
                max_intersection < threshold * (max_intersection + min_symmetric_diff)
            )
            is_candidate[range_pairs[~needs_split]] = True
            first = first[needs_split]
            splits = splits[needs_split]
            last = last[needs_split]
            first = np.append(first, splits + 1)
            last = np.append(splits, last)


def _find_widest_gaps(
    widths: np.ndarray, cum_shared: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the run before each range's widest gap, breaking ties by distance to the middle."""
    gap_indices = concat_ranges(first, last - first)
    range_indices = parent_indices(last - first)
    steps = cum_shared[gap_indices + 1] - cum_shared[first][range_indices] - 1
    n_steps = np.maximum(cum_shared[last + 1] - cum_shared[first] - 2, 1)[range_indices]
    scores = widths[gap_indices] - np.abs(
        np.where(steps == n_steps, 1, steps * (1 / n_steps)) - 0.5
    )
    max_scores = np.maximum.reduceat(scores, counts_to_offsets(last - first)[:-1])
    best = np.flatnonzero(scores == max_scores[range_indices])
    return gap_indices[best[run_start_mask(range_indices[best])]]


def _chunks(sizes: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, start + n)
        for start, n in zip(*find_runs(np.cumsum(sizes) // _CHUNK))
    )
