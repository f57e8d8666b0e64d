"""An FM-index over integer symbols with vectorised batch search (Ferragina and Manzini)."""

import numpy as np

from hourmill.llm.arrays import counts_to_offsets, run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a unique 0 sentinel.

    Uses prefix doubling: each iteration sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(62 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - shift] |= symbols[shift:]
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        key_order = np.argsort(keys)
        order[rows] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class RankBitVector:
    """A packed bit vector with constant-time rank (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = counts_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, is_set: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where zeros are stably partitioned before ones."""
        ranks = self.rank(positions)
        return np.where(is_set, self.n_zeros + ranks, positions - ranks)


class FmIndex:
    """An index of positive symbols: a Burrows-Wheeler transform and a sampled suffix array.

    The transform is stored level by level as a wavelet matrix, least significant bit first. The
    leaves are therefore in symbol order, so one traversal gives a symbol's rank plus the number of
    smaller symbols. Neither the text nor the full suffix array is stored.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 16) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        self._size = len(symbols)
        is_sampled = suffixes % sample_every == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._levels = []
        bwt = symbols[suffixes - 1]
        for bit in range(int(symbols.max()).bit_length()):
            is_set = bwt & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each pattern ``symbols[start:start + length]``.

        Returns each pattern's first row in the index and its number of occurrences.
        """
        rows = np.array([[0], [self._size]]).repeat(len(starts), axis=1)
        active, n_matched = np.arange(len(starts)), 0
        while len(active):
            n_matched += 1
            next_symbols = symbols[starts[active] + lengths[active] - n_matched]
            bounds = rows[:, active]
            for bit, level in enumerate(self._levels):
                bounds = level.descend(bounds, next_symbols & (1 << bit) != 0)
            rows[:, active] = bounds = bounds * (
                (next_symbols > 0) & (next_symbols < 2 ** len(self._levels))
            )
            active = active[(bounds[0] < bounds[1]) & (lengths[active] > n_matched)]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of index rows by LF-mapping to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            for level in self._levels:
                rows = level.descend(rows, level.at(rows))
        return positions
