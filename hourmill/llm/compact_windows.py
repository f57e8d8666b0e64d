"""Near-duplicate passage detection using MinHash compact windows (Feng and Deng).

In the Cartesian tree of a hash sequence, each node is the minimum of the range its subtree spans.
It is therefore the MinHash of every subsequence of that range that contains it, so one *compact
window* represents quadratically many subsequences. Only about two in every ``min_length``
positions have a window wide enough for a passage of that length.
"""

from collections.abc import Iterator
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np

from hourmill.llm.arrays import (
    counts_to_offsets,
    lookup_sorted,
    parent_indices,
    concat_ranges,
    find_runs,
)

_LOW_32_MASK = np.uint64(2**32 - 1)
_PERMUTATION_MULTIPLIER = np.uint64(0x9E3779B1)
_INVERSE_MULTIPLIER = np.uint64(pow(int(_PERMUTATION_MULTIPLIER), -1, 2**32))

# Approximate number of shingle positions per batch when computing alignments.
_POSITION_BATCH_SIZE = 2048


class PassageMatch(NamedTuple):
    """Two half-open ranges of shingles and the Jaccard similarity of their sets."""

    similarity: float
    start: int
    end: int
    source_start: int
    source_end: int


class _Passage(NamedTuple):
    """A candidate passage, described by the shingles it shares with the source.

    ``shared`` holds their positions and ``kinds`` their shingle IDs. ``distinct`` indexes the first
    occurrence of each ID. ``size`` counts all distinct shingles in the passage, shared or not.
    """

    shared: np.ndarray
    kinds: np.ndarray
    distinct: np.ndarray
    size: int


def build_compact_windows(
    hashes: np.ndarray, counts: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the sequences' compact windows as rows ``left``, ``centre`` and ``right`` (exclusive).

    The trees of all sequences are built together, top-down, to subtrees of ``min_length``.
    Hashes are compared by their upper 32 bits. Ties are broken by permuted position, which keeps
    the tree shallow for highly repetitive input.
    """
    keys = np.empty(len(hashes) + 1, np.uint64)
    np.bitwise_and(hashes, ~_LOW_32_MASK, out=keys[:-1])
    keys[:-1] |= _permute_positions(len(hashes))
    keys[-1] = _LOW_32_MASK
    offsets = counts_to_offsets(counts)
    spans = np.stack([offsets[:-1], offsets[1:]], axis=1)
    levels = [np.zeros((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= min_length]):
        min_keys = np.minimum.reduceat(keys[: spans[-1, 1] + 1], spans.ravel())[::2]
        centres, (lefts, rights) = (
            min_keys * _INVERSE_MULTIPLIER & _LOW_32_MASK
        ).astype(np.int64), spans.T
        levels.append(np.stack([lefts, centres, rights]))
        spans = np.stack([lefts, centres, centres + 1, rights], axis=1).reshape(-1, 2)
    return np.concatenate(levels, axis=1)


def find_candidate_starts(
    windows: np.ndarray, length: int, min_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return half-open start ranges for passages of ``length`` in at least ``min_windows`` windows.

    This is a sweep-line interval join. A passage lies in exactly one window per hash function.
    """
    lefts, centres, rights = windows
    starts = np.maximum(lefts, centres - length + 1)
    ends = np.minimum(centres, rights - length) + 1
    events = np.sort(np.concatenate([2 * starts + 1, 2 * ends]))
    candidates = np.flatnonzero(np.cumsum(2 * (events & 1) - 1) >= min_windows)
    return events[candidates] >> 1, events[candidates + 1] >> 1


def rolling_sums(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the sum of every ``window_size`` consecutive values, modulo 2**64."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=prefix_sums[1:])
    return prefix_sums[window_size:] - prefix_sums[:-window_size]


class SourceIndex:
    """An index of a source text's shingle hashes, used to verify candidate passages."""

    def __init__(self, shingles: np.ndarray) -> None:
        self._shingles = shingles
        self._places = np.argsort(shingles, kind="stable")
        self._firsts, self._counts = find_runs(shingles[self._places])
        self._first_places = self._places[self._firsts]
        self._distinct = shingles[self._first_places]

    def matches(
        self,
        shingles: np.ndarray,
        min_length: int,
        threshold: float,
        target_mask: np.ndarray | None = None,
    ) -> Iterator[PassageMatch]:
        """Yield matches of at least ``min_length`` shingles that meet the Jaccard ``threshold``.

        A passage begins and ends with a shared shingle. If it fails exact verification under every
        alignment, it is split where it diverges most from the source and each part is retried.
        Every exact duplicate of ``min_length`` shingles is covered, regardless of the splits.
        If ``target_mask`` is given, only passages that share a shingle it selects are considered.
        """
        positions, shingle_ids = lookup_sorted(self._distinct, shingles)
        unmatched = np.zeros(len(shingles), bool)
        unmatched[positions] = True if target_mask is None else target_mask[positions]
        if not unmatched.any():
            return
        for match in self._similar(
            shingles, positions, shingle_ids, unmatched, min_length, threshold
        ):
            unmatched[match.start : match.end] = False
            yield match
        if not np.count_nonzero(unmatched):
            return
        last_positions = positions[min_length - 1 :]
        starts = (
            last_positions[
                last_positions - positions[: len(last_positions)] < min_length
            ]
            - min_length
            + 1
        )
        if len(starts) and len(
            starts := starts[rolling_sums(unmatched, min_length)[starts] > 0]
        ):
            yield from self._equal(shingles, starts, min_length)

    def _similar(
        self,
        shingles: np.ndarray,
        positions: np.ndarray,
        shingle_ids: np.ndarray,
        target_mask: np.ndarray,
        min_length: int,
        threshold: float,
    ) -> Iterator[PassageMatch]:
        previous = _find_previous_occurrences(shingles, shingles.argsort(kind="stable"))
        previous_shared = previous[positions]
        target_mask = target_mask[positions]
        initial_widths = _compute_gap_widths(positions, self._first_places[shingle_ids])
        stack = [(0, len(positions))]
        while stack:
            low, high = stack.pop()
            start = positions.item(low)
            end = positions.item(high - 1) + 1
            segment = slice(low, high)
            if high - low < threshold * min_length or end - start < min_length:
                continue
            if not np.count_nonzero(target_mask[segment]):
                continue
            set_size = int(np.count_nonzero(previous[start:end] < start))
            distinct = (previous_shared[segment] < start).nonzero()[0]
            if len(distinct) < int(threshold * set_size):
                widths = initial_widths[low : high - 1]
            else:
                passage = _Passage(
                    positions[segment], shingle_ids[segment], distinct, set_size
                )
                best, source_positions = self._best_match(
                    passage, min_length, threshold
                )
                if best.similarity >= threshold:
                    yield best
                    continue
                widths = _compute_gap_widths(passage.shared, source_positions)
            split = low + _find_widest_gap(widths) + 1
            stack += [(low, split), (split, high)]

    def _best_match(
        self, passage: _Passage, min_length: int, threshold: float
    ) -> tuple[PassageMatch, np.ndarray]:
        """Return the first match to meet ``threshold``, else the best, with its source positions."""
        start = passage.shared.item(0)
        end = passage.shared.item(-1) + 1
        seen = set()
        in_passage = np.zeros(len(self._distinct), bool)
        in_passage[passage.kinds] = True
        best = (-1.0, 0, 0)
        best_positions = passage.shared
        for shift, min_position, max_position, source_positions in self._alignments(
            passage, threshold
        ):
            for source_start, source_end in (
                (start + shift, end + shift),
                (min_position, max_position + 1),
            ):
                source_end = min(
                    max(source_end, source_start + min_length, min_length),
                    len(self._shingles),
                )
                source_start = max(min(source_start, source_end - min_length), 0)
                if (source_start, source_end) in seen:
                    continue
                seen.add((source_start, source_end))
                source_ids = self._kinds[source_start:source_end][
                    self._previous[source_start:source_end] < source_start
                ]
                overlap = int(np.count_nonzero(in_passage[source_ids]))
                if (
                    candidate := (
                        overlap / (passage.size + len(source_ids) - overlap),
                        source_start,
                        source_end,
                    )
                ) > best:
                    best, best_positions = candidate, source_positions
            if best[0] >= threshold:
                break
        return PassageMatch(best[0], start, end, *best[1:]), best_positions

    def _alignments(
        self, passage: _Passage, threshold: float
    ) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield candidate alignments as (shift, min position, max position, source positions).

        A similar range can miss only a bounded number of shingles, so it must contain one of the
        rarest few (prefix filtering). The alignment on first occurrences is tried first, followed
        by every occurrence of those rare shingles.
        """
        positions, shingle_ids, distinct, set_size = passage
        source_positions = self._first_places[shingle_ids]
        shifts = source_positions - positions
        shifts.sort()
        min_pos = source_positions.item(source_positions.argmin())
        max_pos = source_positions.item(source_positions.argmax())
        yield shifts.item(len(positions) // 2), min_pos, max_pos, source_positions
        counts = self._counts[shingle_ids[distinct]]
        if not np.count_nonzero(counts > 1):
            return
        rarest = np.lexsort((shingle_ids[distinct], counts))[
            : len(distinct) - int(threshold * set_size) + 1
        ]
        anchors, counts = distinct[rarest], counts[rarest]
        source_positions = self._places[
            concat_ranges(self._firsts[shingle_ids[anchors]], counts)
        ]
        shifts, votes = np.unique(
            source_positions - positions[anchors].repeat(counts), return_counts=True
        )
        shifts = shifts[(-votes).argsort(kind="stable")]
        batch_size = _POSITION_BATCH_SIZE // len(positions) + 1
        for offset in range(0, len(shifts), batch_size):
            batch = shifts[offset : offset + batch_size]
            aligned = self._nearest(shingle_ids, positions + batch[:, None])
            yield from zip(
                batch.tolist(),
                aligned.min(1).tolist(),
                aligned.max(1).tolist(),
                aligned,
            )

    def _nearest(self, shingle_ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each shingle's source position nearest to its target, per row of ``targets``."""
        insertion_points = self._axis.searchsorted(
            shingle_ids * len(self._shingles) + targets
        )
        first_indices = self._firsts[shingle_ids]
        last_indices = first_indices + self._counts[shingle_ids] - 1
        left = self._places[
            np.minimum(np.maximum(insertion_points - 1, first_indices), last_indices)
        ]
        right = self._places[
            np.minimum(np.maximum(insertion_points, first_indices), last_indices)
        ]
        return np.where(targets - left <= right - targets, left, right)

    @cached_property
    def _axis(self) -> np.ndarray:
        return parent_indices(self._counts) * len(self._shingles) + self._places

    @cached_property
    def _kinds(self) -> np.ndarray:
        shingle_ids = np.empty_like(self._places)
        shingle_ids[self._places] = parent_indices(self._counts)
        return shingle_ids

    @cached_property
    def _previous(self) -> np.ndarray:
        return _find_previous_occurrences(self._shingles, self._places)

    def _equal(
        self, shingles: np.ndarray, starts: np.ndarray, min_length: int
    ) -> Iterator[PassageMatch]:
        """Yield exact matches covering every passage at ``starts`` that occurs in the source."""
        source_sums, source_positions = np.unique(
            rolling_sums(self._shingles, min_length), return_index=True
        )
        matched, sum_indices = lookup_sorted(
            source_sums, rolling_sums(shingles, min_length)[starts]
        )
        end = 0
        for start, source_start in zip(starts[matched], source_positions[sum_indices]):
            if start + min_length > end:
                query = shingles[start + min_length :]
                source = self._shingles[source_start + min_length :]
                is_equal = query[: len(source)] == source[: len(query)]
                length = min_length + np.append(is_equal, False).argmin()
                query = shingles[start : start + length]
                source = self._shingles[source_start : source_start + length]
                if np.array_equal(query, source) or set(query.tolist()) == set(
                    source.tolist()
                ):
                    end = start + length
                    yield PassageMatch(
                        1.0, start, end, source_start, source_start + length
                    )


@lru_cache(1)
def _permute_positions(count: int) -> np.ndarray:
    return np.arange(count, dtype=np.uint64) * _PERMUTATION_MULTIPLIER & _LOW_32_MASK


def _find_previous_occurrences(shingles: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the position of each shingle's previous occurrence, or -1, given a stable argsort.

    The distinct shingles of a range are those whose previous position precedes the range.
    """
    sorted_shingles = shingles[order]
    previous = np.full(len(order), -1)
    duplicates = (sorted_shingles[1:] == sorted_shingles[:-1]).nonzero()[0]
    previous[order[duplicates + 1]] = order[duplicates]
    return previous


def _compute_gap_widths(
    positions: np.ndarray, source_positions: np.ndarray
) -> np.ndarray:
    """Measure the gaps between consecutive shared shingles, in both the passage and the source."""
    gaps = positions[1:] - positions[:-1]
    drift = np.abs(source_positions[1:] - source_positions[:-1] - gaps)
    return np.where(gaps > 1, gaps + drift, drift > 0)


def _find_widest_gap(widths: np.ndarray) -> int:
    """Return the index of the widest gap, breaking ties by proximity to the middle."""
    max_width = widths[widths.argmax()]
    last_index = len(widths) - 1
    candidates = (widths == max_width).nonzero()[0]
    if len(candidates) == 1:
        return candidates.item()
    centre_distances = np.abs(
        np.where(candidates == last_index, 1, candidates * (1 / last_index)) - 0.5
    )
    return candidates.item((max_width - centre_distances).argmax())
