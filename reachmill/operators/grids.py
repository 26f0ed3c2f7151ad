"""Aggregate measures at every threshold of a grid in a single pass over the scores."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)


@dataclass(frozen=True)
class ThresholdGrid:
    """Evenly spaced thresholds as integer percentages. Scores are compared with `>` if `strict`, else with `>=`."""

    first: int
    last: int
    step: int
    strict: bool

    @property
    def points(self) -> range:
        return range(self.first, self.last + 1, self.step)

    def highest_passed(self, p: Column) -> Column:
        """Return the highest grid point that a probability passes, or one step below the grid if it passes none.

        Floating-point scaling can be off by one near a grid point, so `p` is compared directly with the nearest one.
        """
        nearest = ((p * 100 - self.first) / self.step + 0.5).cast(
            "int"
        ) * self.step + self.first
        passes = p > nearest / 100.0 if self.strict else p >= nearest / 100.0
        point = nearest - (~passes).cast("int") * self.step
        return least(greatest(point, lit(self.first - self.step)), lit(self.last))


# Candidate thresholds for campaign models, per-class curves and the confusion overview, respectively.
CAMPAIGN_GRID = ThresholdGrid(first=20, last=72, step=1, strict=True)
CLASS_GRID = ThresholdGrid(first=0, last=100, step=2, strict=False)
COARSE_GRID = ThresholdGrid(first=0, last=100, step=5, strict=False)


def sweep_thresholds(
    df: DataFrame,
    group_cols: Sequence[str],
    grid: ThresholdGrid,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group and `threshold_pct`, with each measure summed as `selected_<name>` and `total_<name>`.

    A row is selected if its `p` passes the threshold. Map-side aggregation reduces the rows to a histogram,
    so group size is bounded by the grid size from the first shuffle on. Cumulative sums over that
    histogram give identical values for thresholds that select the same rows.
    """
    histogram = df.groupBy(
        *group_cols, grid.highest_passed(col("p")).alias("point")
    ).agg(
        struct(*(F.sum(value).alias(name) for name, value in measures.items())).alias(
            "sums"
        )
    )
    points = sequence(lit(grid.first - grid.step), lit(grid.last), lit(grid.step))
    dense_histogram = (
        histogram.groupBy(*group_cols)
        .agg(map_from_entries(collect_list(struct("point", "sums"))).alias("histogram"))
        .withColumn("threshold_pct", explode(points))
        .select(
            *group_cols,
            "threshold_pct",
            try_element_at("histogram", "threshold_pct").alias("sums"),
        )
    )
    desc_window = Window.partitionBy(*group_cols).orderBy(desc("threshold_pct"))
    frames = {
        "selected": desc_window.rowsBetween(Window.unboundedPreceding, 0),
        "total": desc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sum_cols = (
        F.sum(coalesce(col("sums")[name], lit(0))).over(frame).alias(f"{prefix}_{name}")
        for prefix, frame in frames.items()
        for name in measures
    )
    return dense_histogram.select(*group_cols, "threshold_pct", *sum_cols).filter(
        col("threshold_pct") >= grid.first
    )


def sweep_confusion_counts(
    df: DataFrame, group_cols: Sequence[str], grid: ThresholdGrid
) -> DataFrame:
    """Compute `tp`, `fp`, `fn` and `tn` at every threshold from rows with `p` and a binary `label`."""
    counts = sweep_thresholds(
        df, group_cols, grid, {"positives": col("label"), "negatives": 1 - col("label")}
    )
    return counts.select(
        *group_cols,
        "threshold_pct",
        col("selected_positives").alias("tp"),
        col("selected_negatives").alias("fp"),
        (col("total_positives") - col("selected_positives")).alias("fn"),
        (col("total_negatives") - col("selected_negatives")).alias("tn"),
    )
