"""Split each bucket (`venue`) of shingle sets into parts of bounded size, and choose which parts to compare.

An *assignment* is a bucket member together with its `part`. It is replicated to one tile for each part that its
own part must be compared with, so a tile holds the members of one or two parts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count,
    floor,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from reachmill.llm.rows import broadcast_or_salted_join
from reachmill.operators.scaling import lookup
from reachmill.scratch import checkpoint

# Approximate number of shingles on one side of a tile. A fixed overhead per member also bounds the member count.
TILE_SHINGLES = 200_000
MEMBER_OVERHEAD = 1_500

# A bucket with more parts is oversized: it is cheaper to find its large components before comparing all parts.
MAX_UNCROWDED_PARTS = 8


def count_bucket_parts(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return the number of `parts` for each bucket with at least two members."""
    buckets = members.groupBy("venue").agg(
        _required_part_count(tile_shingles).alias("parts"), count("*").alias("n")
    )
    return buckets.filter(col("n") > 1).drop("n")


def is_oversized_bucket() -> Column:
    """Return whether the bucket is large enough that `nearby_parts` skips some pairs of parts."""
    return col("parts") > MAX_UNCROWDED_PARTS


def assign_parts_by_hash(members: DataFrame, venues: DataFrame) -> DataFrame:
    """Hash-partition each bucket's members evenly into parts, for use with `all_parts` and `nearby_parts`."""
    with_part_counts = lookup(members, venues, "venue", salt_by=["set_key"])
    return with_part_counts.withColumn("part", pmod(xxhash64("set_key"), col("parts")))


def all_parts() -> Column:
    """Return every part of the bucket, so that each pair of members shares exactly one tile."""
    return sequence(lit(0), col("parts") - 1)


def nearby_parts() -> Column:
    """Return the member's own part and its binary-tree neighbours if the bucket is oversized, else all parts."""
    part = col("part")
    tree_parts = array(floor((part - 1) / 2), part, 2 * part + 1, 2 * part + 2)
    neighbours = F.filter(tree_parts, lambda other: other.between(0, col("parts") - 1))
    return when(is_oversized_bucket(), neighbours).otherwise(all_parts())


def assign_parts_by_component(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign members to parts by the `root` of their known connected component, for `other_component_parts`.

    A component that needs several parts gets its own block of parts, and the bucket's remaining members share one
    block. Members with no parts left to compare with are dropped, so a bucket that consists of a single such
    component yields no rows.
    """
    component_block = concat_ws(":", "venue", F.hex("root"))
    members = checkpoint(members.withColumn("block", component_block))
    block_width = _required_part_count(tile_shingles).alias("width")
    large_components = (
        members.groupBy("block")
        .agg(block_width)
        .filter(col("width") > 1)
        .select("block", lit(True).alias("linked"))
    )
    with_blocks = broadcast_or_salted_join(
        members, large_components, "block", "left", salt_by=["set_key"]
    ).withColumn(
        "block",
        when(col("linked"), col("block")).otherwise(col("venue").cast("string")),
    )
    bucket_window = Window.partitionBy("venue")
    blocks = (
        with_blocks.groupBy("venue", "block")
        .agg(block_width)
        .select(
            "block",
            "width",
            F.sum("width").over(bucket_window.orderBy("block")).alias("block_end"),
            F.sum("width").over(bucket_window).alias("parts"),
        )
    )
    return (
        broadcast_or_salted_join(with_blocks, blocks, "block", salt_by=["set_key"])
        .withColumn(
            "part", col("block_end") - 1 - pmod(xxhash64("set_key"), col("width"))
        )
        .withColumn(
            "meetings", col("parts") - when(col("linked"), col("width")).otherwise(0)
        )
        .filter(col("meetings") > 0)
    )


def other_component_parts() -> Column:
    """Return all parts except those dedicated to the member's component, wrapping around from its block's end."""
    unwrapped_parts = sequence(col("block_end"), col("block_end") + col("meetings") - 1)
    return transform(unwrapped_parts, lambda part: part % col("parts"))


def _required_part_count(tile_shingles: int) -> Column:
    return least(ceil(F.sum(col("size") + MEMBER_OVERHEAD) / tile_shingles), count("*"))
