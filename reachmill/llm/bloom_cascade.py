"""Exact membership as a column expression, by a cascade of Bloom filters. Only built-in functions are used.

The first filter holds the listed keys. The second holds those other keys of a known universe that pass the
first, the third the listed keys that pass the second, and so on until no key is mistaken (Larisch et al.,
2017). For every key of the universe, the first filter that rejects it then tells whether it is listed.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    from_json,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from reachmill.operators.scaling import MAX_BROADCAST_BYTES
from reachmill.scratch import checkpoint

# Later levels are built with this error rate. A half would be smallest, but takes four times the levels.
LEVEL_FALSE_POSITIVE_RATE = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """Bits in 64-bit `words`, of which a key sets `probes`. The `seed` makes the levels independent."""

    seed: int
    probes: int
    words: list[int]

    @classmethod
    def of(cls, keys: DataFrame, seed: int, probes: int, size: int) -> "BloomFilter":
        """A filter of `size` words over the column `key`. The executors set the bits, and only words come back."""
        positions = (
            _bit_index(col("key"), seed, lit(probe), size) for probe in range(probes)
        )
        bits = keys.select(explode(array(*positions)).alias("bit"))
        mask = call_function("shiftleft", lit(1).cast("long"), col("bit") % 64)
        filled = dict(bits.groupBy(shiftright("bit", 6)).agg(bit_or(mask)).collect())
        return cls(seed, probes, [filled.get(index, 0) for index in range(size)])

    @classmethod
    def within(
        cls, keys: DataFrame, max_bytes: int, bits_per_key: int = 16
    ) -> "BloomFilter":
        """A filter of bounded size over the column `key`. The more keys share it, the more strangers it admits."""
        count = max(keys.count(), 1)
        size = min(math.ceil(count * bits_per_key / 64), max_bytes // 8)
        return cls.of(
            keys,
            0,
            max(int(math.log(2) * min(64 * size / count, bits_per_key)), 1),
            size,
        )

    def admits(self, key: Column) -> Column:
        """True for every key that was added, and for a few others."""
        words = from_json(lit(json.dumps(self.words)), "array<long>")

        def is_set(probe: Column) -> Column:
            bit = _bit_index(key, self.seed, probe, len(self.words))
            return getbit(words[shiftright(bit, 6)], bit % 64) == 1

        return forall(lit(list(range(self.probes))), is_set)


def _bit_index(key: Column, seed: int, probe: Column, size: int) -> Column:
    return pmod(xxhash64(lit(seed), probe, key), lit(64 * size)).cast("int")


@dataclass(frozen=True)
class BloomCascade:
    """Filters that in turn hold listed keys and the mistakes of the filter before."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Whether a key is listed. This is exact for the keys of the universe, and for no others."""
        listed = lit(False)
        for level in reversed(self.levels):
            listed = level.admits(key) & ~listed
        return listed


def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> BloomCascade | None:
    """The cascade that tells the listed values of `key` from the rest of the universe, or None if it is too large.

    Keys must not be null, and may repeat. The universe is scanned twice and never shuffled whole: the first
    level is sized to let through only about as many strangers as there are listed keys.
    """
    members = checkpoint(listed.select("key").distinct())
    count = members.count()
    error = min(
        LEVEL_FALSE_POSITIVE_RATE,
        count / max(universe.agg(approx_count_distinct("key")).first()[0], 1),
    )
    others, levels = universe.select("key"), []
    while count:
        probes = math.ceil(-math.log2(error))
        size = math.ceil(count * probes / math.log(2) / 64)
        if 8 * (size + sum(len(level.words) for level in levels)) > max_bytes:
            return None
        level = BloomFilter.of(members, len(levels), probes, size)
        mistaken = others.filter(level.admits(col("key")))
        if not levels:
            mistaken = mistaken.distinct().join(members, "key", "left_anti")
        members, others, error = (
            checkpoint(mistaken),
            members,
            LEVEL_FALSE_POSITIVE_RATE,
        )
        count = members.count()
        levels.append(level)
    return BloomCascade(tuple(levels))
