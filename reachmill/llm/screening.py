"""Ruling out chance meetings at a venue from a bit or two per shingle, before any text is sent there.

The larger a corpus, the more of a set's prefix also occurs in unrelated texts, and so the more venues it visits.
A *sketch* has one bit for each bucket of shingles: whether the set has an odd number of them. Two sketches differ
in no more bits than their sets differ in shingles, so a visit that they rule out could not have led to a link.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
)

from reachmill.llm import tiles
from reachmill.llm.shingles import SimilaritySpec
from reachmill.operators.scaling import prevent_broadcast
from reachmill.scratch import checkpoint

MIN_SKETCH_WORDS = 4

# Sketches are so much smaller than texts that a part of a venue holds this many times as many.
SKETCHES_PER_TEXT = 16


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A set's sketch in 64-bit words. Their number is a power of two, so a sketch can be folded in half."""
    bits = max(64 * MIN_SKETCH_WORDS, 1 << len(shingles).bit_length())
    return np.packbits(np.bincount(shingles & (bits - 1), minlength=bits) & 1).view(
        np.int64
    )


def screen_bucket_members(
    visitors: DataFrame, sets: DataFrame, similarity: SimilaritySpec, tile_shingles: int
) -> DataFrame:
    """The visitors that may be similar to another at their venue, judging by the `sketch` of their set.

    The search ends at the first such partner and begins in the visitor's own part, so it is linear in a family
    of near copies. Only those who find none there go round the other parts.
    """
    venues = checkpoint(
        tiles.count_bucket_parts(visitors, SKETCHES_PER_TEXT * tile_shingles)
    )
    sketches = prevent_broadcast(sets.select("set_key", "size", "sketch"))
    seats = tiles.assign_parts_by_hash(
        visitors.select("set_key", "venue"), venues
    ).join(sketches, "set_key")
    promising = _join_candidate_partners(seats, seats, similarity, "left_semi")
    if not venues.filter(col("parts") > 1).isEmpty():
        parted = checkpoint(seats.filter(col("parts") > 1))
        lonely = _join_candidate_partners(
            parted, parted, similarity, "left_anti"
        ).withColumn("part", explode(tiles.all_parts()))
        promising = promising.unionByName(
            _join_candidate_partners(lonely, parted, similarity, "left_semi")
        )
    return visitors.join(promising, ["set_key", "venue"], "left_semi")


def _join_candidate_partners(
    guests: DataFrame, hosts: DataFrame, similarity: SimilaritySpec, how: str
) -> DataFrame:
    """A semi or anti join of seats with the others in their part that may be similar to them."""
    together = expr(
        "guest.venue = host.venue and guest.part = host.part and guest.set_key != host.set_key"
    )
    return guests.alias("guest").join(
        prevent_broadcast(hosts).alias("host"),
        together & _may_be_similar(similarity),
        how,
    )


def _may_be_similar(similarity: SimilaritySpec) -> Column:
    """Whether sizes and sketches allow a link. Array lambdas are interpreted, so compiled tests go first."""
    own = col("guest.sketch")
    other = col("host.sketch")
    width = least(size(own), size(other))

    def differing_bits(word: Column) -> Column:
        folded = coalesce(get(own, word + width), get(other, word + width), lit(0))
        return bit_count(
            get(own, word).bitwiseXOR(get(other, word)).bitwiseXOR(folded)
        ).cast("long")

    def allows(difference: Column) -> Column:
        return (100 + similarity.percent) * difference <= (
            100 - similarity.percent
        ) * expr("guest.size + host.size")

    in_first_words = sum(differing_bits(lit(word)) for word in range(MIN_SKETCH_WORDS))
    words = sequence(lit(0), width - 1)
    in_all_words = aggregate(
        words, lit(0).cast("long"), lambda bits, word: bits + differing_bits(word)
    )
    beyond_one_fold = greatest(size(own), size(other)) > 2 * width
    by_sketch = beyond_one_fold | (allows(in_first_words) & allows(in_all_words))
    return allows(expr("abs(guest.size - host.size)")) & by_sketch
