"""Exact set membership as a column expression, using a Bloom filter cascade.

The first filter contains the member keys. The second contains the first filter's false positives,
the third the members that pass the second, and so on until a filter has no false positives. A key
is a member if the first filter to reject it is at an even level, counting from 1. The result is
exact for the keys the cascade was built over, and takes a few bytes per member regardless of key
length.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from hourmill.llm.frames import materialise_and_count, long_array, settle


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words. Different seeds give independent hash functions."""

    seed: int
    n_hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, seed: int, n_hashes: int
    ) -> "BloomFilter":
        """Build a filter on the ``key`` column with a false positive rate of ``2 ** -n_hashes``."""
        words = [0] * max(1, math.ceil(n_keys * n_hashes / math.log(2) / 64))
        bit_positions = _places(col("key"), seed, n_hashes, len(words))
        word_masks = (
            keys.select(explode(array(*bit_positions)).alias("place"))
            .groupBy(shiftright("place", 6))
            .agg(bit_or(expr("shiftleft(1L, int(place % 64))")))
        )
        for index, bits in word_masks.collect():
            words[index] = bits
        return cls(seed, n_hashes, tuple(words))

    def passes(self, key: Column) -> Column:
        """Test whether the filter might contain a key. Allows false positives, never negatives."""
        words = long_array(self.words)
        return forall(
            array(*_places(key, self.seed, self.n_hashes, len(self.words))),
            lambda pos: getbit(
                words[shiftright(pos, 6).cast("int")], (pos % 64).cast("int")
            )
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A filter of the member keys, followed by filters of each previous level's false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls, members: DataFrame, universe: DataFrame, n_hashes: int = 7
    ) -> "BloomCascade":
        """Build a cascade separating ``members`` from the rest of ``universe`` by column ``key``.

        The universe is scanned once, and only the keys that pass the first filter are shuffled.
        """
        levels = [BloomFilter.of(members, members.count(), 0, n_hashes)]
        positives = universe.filter(levels[0].passes(col("key")))
        candidates = (
            members.select("key", lit(True).alias("listed"))
            .unionByName(positives.select("key", lit(False).alias("listed")))
            .groupBy("key")
            .agg(F.max("listed").alias("listed"))
        )
        while True:
            is_false_positive = col("listed") == (len(levels) % 2 == 0)
            candidates, n_false_positives = materialise_and_count(
                settle, candidates, is_false_positive
            )
            if not n_false_positives:
                return cls(tuple(levels))
            level = BloomFilter.of(
                candidates.filter(is_false_positive),
                n_false_positives,
                len(levels),
                n_hashes,
            )
            levels.append(level)
            candidates = candidates.filter(level.passes(col("key")))

    def contains(self, key: Column) -> Column:
        """Test whether a key from the universe is a member of the set."""
        is_member = lit(len(self.levels) % 2 == 1)
        for index, level in reversed(list(enumerate(self.levels))):
            is_member = when(level.passes(key), is_member).otherwise(index % 2 == 1)
        return is_member


def _places(key: Column, seed: int, n_hashes: int, n_words: int) -> list[Column]:
    hashes = (xxhash64(lit(seed), lit(i), key) for i in range(n_hashes))
    return [pmod(value, lit(64 * n_words)) for value in hashes]
