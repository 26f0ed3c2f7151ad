"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, shiftright, xxhash64

from reachmill.defaults import FOLD_COUNT, SEED
from reachmill.operators.scaling import get_shuffle_parallelism
from reachmill.scratch import checkpoint


def _get_slice_count(df: DataFrame) -> int:
    """Return enough slices for a single group to keep every shuffle partition busy."""
    return 4 * get_shuffle_parallelism(df.sparkSession)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add `running_<measure>`, the cumulative sum including the current row, and the group's `total_<measure>`.

    The `slice` column must range-partition each group by `order_by`. Each slice is summed
    independently and then offset by the totals of the preceding slices.
    """
    slice_key = [*group_cols, "slice"]
    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy(*slice_key)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *slice_key,
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"before_{name}"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )
    slice_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{name}": col(f"before_{name}") + F.sum(name).over(slice_window)
        for name in measures
    }
    with_totals = df.join(offsets, slice_key).withColumns(running_cols)
    return with_totals.drop("slice", *(f"before_{name}" for name in measures))


def with_running_totals_by_score(
    score_counts: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Apply `with_running_totals` in descending order of `p` to a table with one row per group and `p`.

    Slice boundaries are quantiles of the distinct scores, so slices stay balanced even when scores are skewed.
    """
    score_counts = checkpoint(score_counts)
    slice_count = _get_slice_count(score_counts)
    boundaries = score_counts.approxQuantile(
        "p", [i / slice_count for i in range(1, slice_count)], 0.25 / slice_count
    )
    infinity = float("inf")
    bucketizer = Bucketizer(
        splits=sorted({-infinity, 0.0, *boundaries, infinity}),
        inputCol="p",
        outputCol="slice",
    )
    sliced = bucketizer.transform(score_counts).withColumn(
        "slice", -col("slice").cast("int")
    )
    return with_running_totals(sliced, group_cols, [desc("p")], measures)


def assign_stratified_folds(
    users: DataFrame,
    strata: Sequence[str],
    fold_count: int = FOLD_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Add a `fold` to each stratum's distinct users; fold sizes within a stratum differ by at most one.

    Folds are assigned round-robin in order of a seeded hash of the user id, so the result does not depend
    on how the input is ordered or partitioned. The hash's leading bits split each stratum into even slices.
    """
    slice_bits = _get_slice_count(users).bit_length()
    user_hash = xxhash64(lit(seed), "user_id")
    hashed = users.withColumns(
        {
            "draw": user_hash,
            "slice": shiftright(user_hash, 64 - slice_bits),
            "users": lit(1),
        }
    )
    ranked = with_running_totals(hashed, strata, ["draw", "user_id"], ["users"])
    return ranked.select(
        *users.columns,
        ((col("running_users") - 1) % fold_count).cast("int").alias("fold"),
    )
