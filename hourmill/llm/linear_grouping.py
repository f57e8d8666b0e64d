"""Bin packing by linear grouping (Fernandez de la Vega and Lueker), using only a length histogram.

Sequences with the same packing pattern are handled as one batch, so time and memory depend on the
capacity rather than on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import deque
from typing import NamedTuple

import numpy as np

# The LP solver stops once it is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 2e-4


class PackingBatch(NamedTuple):
    """``n_sequences`` sequences with the same ``contents``, given as ``(length, copies)`` pairs."""

    n_sequences: int
    contents: tuple[tuple[int, int], ...]

    @property
    def n_tokens(self) -> int:
        return sum(length * copies for length, copies in self.contents)


def plan_batches(
    counts: np.ndarray, n_groups: int, small_share: float
) -> list[PackingBatch]:
    """Pack ``counts[length]`` pieces of each length into sequences of ``len(counts) - 1`` tokens.

    Lengths above ``small_share`` of the capacity are sorted into ``n_groups`` groups of equal
    cardinality and rounded up to their group's maximum. A linear program chooses how often to use
    each configuration of the rounded sizes. The actual lengths then replace the rounded ones, and
    best-fit decreasing packs the small pieces and any left over from rounding.
    """
    capacity = len(counts) - 1
    remaining_counts = counts.copy()
    groups = _build_linear_groups(
        counts, range(capacity - 1, int(capacity * small_share), -1), n_groups
    )
    batches = []
    if groups:
        sizes = np.array(list(groups))
        demands = np.array(
            [sum(count for _, count in group) for group in groups.values()]
        )
        for configuration, n_sequences in zip(
            *_solve_configurations(sizes, demands, capacity)
        ):
            slots = [groups[size] for size in np.repeat(sizes, configuration)]
            batches += _fill_slots(slots, int(n_sequences))
    for batch in batches:
        for length, copies in batch.contents:
            remaining_counts[length] -= copies * batch.n_sequences
    return _pack_best_fit(batches, remaining_counts)


def _build_linear_groups(
    counts: np.ndarray, lengths: range, n_groups: int
) -> dict[int, deque]:
    """Map each rounded size to its ``[length, count]`` runs, merging groups that share that size."""
    cardinality = -(-int(sum(counts[length] for length in lengths)) // n_groups)
    groups, free_slots = {}, 0
    for length in lengths:
        count = int(counts[length])
        while count:
            if not free_slots:
                group = groups.setdefault(length, deque())
                free_slots = cardinality
            n_assigned = min(count, free_slots)
            group.append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations and floored counts, by simplex with column generation (Gilmore-Gomory)."""
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb each demand slightly, since equal demands would make most pivots degenerate.
    solution = basis_inverse @ (
        demands * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    )
    lower_bound = sizes @ demands / capacity
    while True:
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _best_configurations(sizes, dual_prices, capacity)
        lower_bound = max(
            lower_bound, solution.sum() / max((candidates @ dual_prices).max(), 1)
        )
        if solution.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            return basis, np.floor(solution)
        while (
            candidate_values := candidates @ dual_prices
        ).max() > 1 + _OPTIMALITY_GAP / 2:
            entering = candidates[candidate_values.argmax()]
            nonzero_indices = np.flatnonzero(entering)
            direction = basis_inverse[:, nonzero_indices] @ entering[nonzero_indices]
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                np.argmin(solution[eligible_rows] / direction[eligible_rows])
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inverse[affected_rows] -= np.outer(
                direction[affected_rows], pivot_row
            )
            solution = np.maximum(solution - step * direction, 0)
            basis_inverse[leaving], solution[leaving], basis[leaving] = (
                pivot_row,
                step,
                entering,
            )
            dual_prices = dual_prices - (candidate_values.max() - 1) * pivot_row


def _best_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for residual in range(sizes.min(), capacity - sizes.min() + 1):
        values = np.where(
            sizes <= residual, dual_prices + best_value[residual - sizes], 0
        )
        if values[best_index := values.argmax()] > 0:
            best_value[residual], best_item[residual] = values[best_index], best_index
    configurations = np.eye(len(sizes))
    residuals = capacity - sizes
    while len(rows := np.flatnonzero(best_item[residuals] >= 0)):
        items = best_item[residuals[rows]]
        configurations[rows, items] += 1
        residuals[rows] -= sizes[items]
    return configurations


def _fill_slots(slots: list[deque], n_sequences: int) -> list[PackingBatch]:
    """Fill each slot of identically configured sequences with its group's next actual lengths."""
    batches = [PackingBatch(n_sequences, ())]
    for group in slots:
        next_batches = []
        for n_remaining, contents in batches:
            while n_remaining and group:
                length = group[0][0]
                n_filled = min(n_remaining, group[0][1])
                next_batches.append(PackingBatch(n_filled, (*contents, (length, 1))))
                n_remaining -= n_filled
                group[0][1] -= n_filled
                if not group[0][1]:
                    group.popleft()
            if n_remaining:
                next_batches.append(PackingBatch(n_remaining, contents))
        batches = next_batches
    return [batch for batch in batches if batch.contents]


def _pack_best_fit(
    batches: list[PackingBatch], counts: np.ndarray
) -> list[PackingBatch]:
    """Pack pieces by best-fit decreasing, opening new sequences when no existing one fits."""
    capacity = len(counts) - 1
    batches_by_residual: list[list[PackingBatch]] = [[] for _ in counts]
    residuals: list[int] = []

    def add_batch(batch: PackingBatch) -> None:
        if batch.n_sequences:
            if not batches_by_residual[residual := capacity - batch.n_tokens]:
                insort(residuals, residual)
            batches_by_residual[residual].append(batch)

    for batch in (*batches, PackingBatch(int(counts.sum()), ())):
        add_batch(batch)
    for length in range(capacity, 0, -1):
        n_remaining = int(counts[length])
        while n_remaining:
            residual = residuals[index := bisect_left(residuals, length)]
            n_sequences, contents = batches_by_residual[residual].pop()
            if not batches_by_residual[residual]:
                del residuals[index]
            copies = min(residual // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // copies)
            add_batch(PackingBatch(n_filled, (*contents, (length, copies))))
            add_batch(PackingBatch(n_sequences - n_filled, contents))
            n_remaining -= n_filled * copies
    return [batch for bucket in batches_by_residual[:capacity] for batch in bucket]
