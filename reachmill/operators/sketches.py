"""Audience reach and overlap estimated from theta sketches.

A sketch with `2 ** size_bits` entries takes 8 bytes per entry regardless of audience size. It is exact
up to that many browsers, and has a relative standard error of `2 ** (-size_bits / 2)` above that.
"""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from reachmill.operators.staged_files import (
    FILE_KEY,
    has_browser_id,
    is_malformed_line,
    parse_line_fields,
)

SKETCH_SCHEMA = "category_id int, line_count bigint, sketch binary"
SIZE_BITS = 14
CATEGORIES_PER_BLOCK = 64

# Sentinel `category_id` for a row that combines several categories.
COMBINED = -1


def category_sketches(lines: DataFrame, size_bits: int = SIZE_BITS) -> DataFrame:
    """Compute the exact `line_count` and a `sketch` of browser ids for each category in the accepted files.

    The lines are scanned once: every file is aggregated, and the aggregates of rejected files are discarded.
    """
    is_malformed = col("is_bad")
    parsed = lines.select(
        *FILE_KEY,
        is_malformed_line().alias("is_bad"),
        has_browser_id().alias("has_id"),
        *parse_line_fields()
    )
    is_valid = ~is_malformed & col("has_id")
    file_sketches = parsed.groupBy(
        *FILE_KEY, is_malformed, when(is_valid, col("category_id")).alias("category_id")
    ).agg(
        count("*").alias("line_count"),
        theta_sketch_agg("browser_id", size_bits).alias("sketch"),
    )
    return (
        file_sketches.withColumn(
            "is_rejected", bool_or(is_malformed).over(Window.partitionBy(*FILE_KEY))
        )
        .filter(~col("is_rejected") & col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            theta_union_agg("sketch", size_bits).alias("sketch"),
        )
    )


def combine_sketches(
    sketches: DataFrame,
    categories: Collection[int] | None = None,
    size_bits: int = SIZE_BITS,
) -> DataFrame:
    """Union the sketches of `categories` (default: all) into one row, or no row if none of them has any lines."""
    selected = (
        sketches
        if categories is None
        else sketches.filter(col("category_id").isin(*categories))
    )
    return selected.groupBy(lit(COMBINED).alias("category_id")).agg(
        F.sum("line_count").alias("line_count"),
        theta_union_agg("sketch", size_bits).alias("sketch"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each sketch's distinct browser count as `reach`."""
    return sketches.select(
        "category_id", "line_count", theta_sketch_estimate("sketch").alias("reach")
    )


def estimate_overlaps(sketches: DataFrame, size_bits: int = SIZE_BITS) -> DataFrame:
    """Estimate `union_size` and `shared_size` for each category pair, with the lower id first.

    Categories are hashed into blocks and a task compares two blocks, so each sketch is shuffled once per block.
    """
    block_count = math.ceil(max(sketches.count(), 1) / CATEGORIES_PER_BLOCK)
    block = pmod(F.hash("category_id"), lit(block_count))
    other_block = col("other")
    member = struct("category_id", block.alias("block"), "sketch")
    block_pairs = (
        sketches.withColumn("other", explode(sequence(lit(0), lit(block_count - 1))))
        .groupBy(
            least(block, other_block).alias("low"),
            greatest(block, other_block).alias("high"),
        )
        .agg(collect_list(member).alias("members"))
    )
    category_pairs = (
        block_pairs.select(
            "*", inline("members").alias("first_category", "first_block", "first")
        )
        .select(
            "*", inline("members").alias("second_category", "second_block", "second")
        )
        .filter(col("first_category") < col("second_category"))
        .filter(
            (col("low") == col("high")) | (col("first_block") != col("second_block"))
        )
    )
    union_size = theta_sketch_estimate(theta_union("first", "second", size_bits))
    shared_size = theta_sketch_estimate(theta_intersection("first", "second"))
    return category_pairs.select(
        "first_category",
        "second_category",
        union_size.alias("union_size"),
        least(shared_size, union_size).alias("shared_size"),
    )
