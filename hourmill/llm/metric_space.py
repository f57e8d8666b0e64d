"""Voronoi partitioning and single-region similarity joins of shingle sets under Jaccard distance.

If a set's nearest pivot is p, then by the triangle inequality each of its matches is at most two
radii farther from p than from its own nearest pivot. A cell, together with the sets in that window
around it, therefore contains every link of the sets in the cell.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from hourmill.llm.arrays import (
    counts_to_offsets,
    lookup_sorted,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from hourmill.llm.words import Words

N_PIVOTS = 8

# A split is worthwhile if it leaves at most this fraction of a region's members or comparisons.
USEFUL_SHARE = 0.75

_MAX_LEAF_QUERIES = 32
_MATRIX_CHUNK_SIZE = 1024
_ROUNDING_TOLERANCE = 1e-9


class JaccardSpace(NamedTuple):
    """Links texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent."""

    shingle_words: int
    percent: int

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets, plus a rounding tolerance."""
        return 1 - self.percent / 100 + _ROUNDING_TOLERANCE

    def sets(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes, concatenated, and the set sizes."""
        words = Words([text.lower() for text in texts])
        hashes, counts = words.shingles(self.shingle_words, keep_short=True)
        offsets = counts_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(hashes)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return hashes[distinct_mask], np.diff(counts_to_offsets(distinct_mask)[offsets])

    def links(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check which pairs meet the similarity threshold, using exact integer arithmetic."""
        return 100 * intersection_sizes >= self.percent * union_sizes

    def largest_partner(self, sizes: np.ndarray, max_overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a match for sets that can share only ``max_overlap`` shingles."""
        return max_overlap * (100 + self.percent) // self.percent - sizes


class Region:
    """A group of non-blank texts that fits in one task. Texts are identified by index."""

    def __init__(self, space: JaccardSpace, texts: Sequence[bytes]) -> None:
        self._space = space
        hashes, self._sizes = space.sets(texts)
        _, shingles, doc_freqs = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingles] > 1
        self._shingles = shingles[is_shared]
        self._bounds = counts_to_offsets(is_shared)[counts_to_offsets(self._sizes)]

    def cells(
        self, members: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's nearest pivot and a member-by-pivot mask of window membership."""
        distances = np.concatenate(
            [1 - np.divide(*self._compare(chunk, pivots)) for chunk in _chunks(members)]
        )
        max_distances = distances.min(axis=1, keepdims=True) + 2 * self._space.radius
        return distances.argmin(axis=1), distances <= max_distances

    def components(self, is_query: np.ndarray) -> np.ndarray:
        """Return the smallest index in each text's component, using links that involve a query."""
        roots = np.arange(len(is_query))
        for left, right, _ in self.links(np.arange(len(is_query)), is_query):
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(roots, compressed := roots[roots]):
                    roots = compressed
        return roots

    def links(
        self, members: np.ndarray, is_query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of query indices, matching member indices and their similarities."""
        queries = members[is_query]
        if len(queries) > _MAX_LEAF_QUERIES:
            nearest_pivots, windows = self.cells(
                members, queries[:: -(-len(queries) // N_PIVOTS)]
            )
            partitions = [
                (members[w], (is_query & (nearest_pivots == c))[w])
                for c, w in enumerate(windows.T)
            ]
            n_comparisons = sum(
                len(cell_members) * query_mask.sum()
                for cell_members, query_mask in partitions
            )
            if n_comparisons <= USEFUL_SHARE * len(members) * len(queries):
                for partition in partitions:
                    yield from self.links(*partition)
                return
        for left in _chunks(queries):
            for right in _chunks(members):
                intersection_sizes, union_sizes = self._compare(left, right)
                rows, columns = linked = np.nonzero(
                    self._space.links(intersection_sizes, union_sizes)
                )
                yield left[rows], right[columns], intersection_sizes[
                    linked
                ] / union_sizes[linked]

    def _compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute pairwise intersection and union sizes by multiplying incidence matrices."""
        incidences = [self._incidences(left), self._incidences(right)]
        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        for common_shingles in _chunks(
            np.intersect1d(incidences[0][0], incidences[1][0])
        ):
            matrices = [
                np.zeros((len(side), len(common_shingles)), np.float32)
                for side in (left, right)
            ]
            for matrix, (shingles, row_indices) in zip(matrices, incidences):
                chunk_slice = slice(
                    *np.searchsorted(
                        shingles, [common_shingles[0], common_shingles[-1] + 1]
                    )
                )
                matched, columns = lookup_sorted(common_shingles, shingles[chunk_slice])
                matrix[row_indices[chunk_slice][matched], columns] = 1
            intersection_sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
        intersection_sizes = np.where(
            left[:, None] == right, self._sizes[right], intersection_sizes
        )
        return (
            intersection_sizes,
            self._sizes[left, None] + self._sizes[right] - intersection_sizes,
        )

    def _incidences(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self._bounds[members + 1] - self._bounds[members]
        shingles = self._shingles[concat_ranges(self._bounds[members], counts)]
        sort_order = np.argsort(shingles)
        return shingles[sort_order], parent_indices(counts)[sort_order]


def _chunks(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + _MATRIX_CHUNK_SIZE]
        for start in range(0, len(values), _MATRIX_CHUNK_SIZE)
    )
