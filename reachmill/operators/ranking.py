"""Ranking metrics: ROC AUC, precision-recall curves and volume cut-offs.

The operators take rows with a score `p` and, for evaluation metrics, a 0/1 `label`. Tied scores are
aggregated before sorting, so even a score shared by a third of all rows is sorted as a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from reachmill.operators.ordered import with_running_totals_by_score
from reachmill.operators.scaling import broadcast_if_small, materialize_if_small


def _label_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def _pair_fraction(pair_count: Column) -> Column:
    return try_divide(
        F.sum(pair_count), F.sum("positives").cast("double") * F.sum("negatives")
    )


def _auc_columns() -> list[Column]:
    """Return the AUC aggregates for label counts accumulated in descending score order.

    Each negative forms a concordant pair with every higher-scoring positive; ties count as half.
    """
    concordant_pairs = col("negatives") * (
        col("running_positives") - col("positives") / 2
    )
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        _pair_fraction(concordant_pairs).alias("auc"),
    ]


def compute_roc_auc(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's `positives`, `negatives` and exact `auc`, which is null unless both labels occur."""
    score_counts = scores.groupBy(*group_cols, "p").agg(*_label_counts())
    return (
        with_running_totals_by_score(score_counts, group_cols, ["positives"])
        .groupBy(*group_cols)
        .agg(*_auc_columns())
    )


def approx_roc_auc(
    scores: DataFrame,
    group_cols: Sequence[str],
    tolerance: float = 0.005,
    bins: int = 4096,
) -> DataFrame:
    """Approximate the ROC AUC of probabilities to within `tolerance`, using one small histogram per group.

    Pairs in the same bin are treated as ties, which adds an error of at most 0.5 per pair, and none if the
    bin holds a single distinct score. Groups whose error bound exceeds `tolerance` fall back to `compute_roc_auc`.
    """
    histogram = scores.groupBy(*group_cols, floor(col("p") * bins).alias("bin")).agg(
        *_label_counts(), (F.min("p") < F.max("p")).alias("is_mixed")
    )
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc("bin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    error_bound = when(
        col("is_mixed"), col("positives") / 2 * col("negatives")
    ).otherwise(0.0)
    estimates = materialize_if_small(
        histogram.withColumn(
            "running_positives", F.sum("positives").over(cumulative_window)
        )
        .groupBy(*group_cols)
        .agg(
            *_auc_columns(),
            (_pair_fraction(error_bound) > tolerance)
            .eqNullSafe(True)
            .alias("is_rough"),
        )
    )
    within_tolerance = estimates.filter(~col("is_rough")).drop("is_rough")
    fallback_groups = estimates.filter("is_rough").select(*group_cols)
    if fallback_groups.isEmpty():
        return within_tolerance
    fallback_scores = (
        scores.join(broadcast_if_small(fallback_groups), list(group_cols), "left_semi")
        if group_cols
        else scores
    )
    return within_tolerance.unionByName(compute_roc_auc(fallback_scores, group_cols))


def _compute_pr_points(
    scores: DataFrame, group_cols: Sequence[str], weight: Column | None
) -> DataFrame:
    """Compute precision and recall at each distinct score, down to the lowest-scoring positive."""
    weight = lit(1.0) if weight is None else weight
    measures = {
        "rows": count("*"),
        "positives": F.sum("label"),
        "mass": F.sum(weight),
        "hits": F.sum(weight * col("label")),
    }
    score_counts = (
        scores.filter(weight > 0)
        .groupBy(*group_cols, "p")
        .agg(*(v.alias(k) for k, v in measures.items()))
    )
    cumulative = with_running_totals_by_score(score_counts, group_cols, list(measures))
    recall = when(col("running_positives") == col("total_positives"), 1.0).otherwise(
        col("running_hits") / col("total_hits")
    )
    return cumulative.filter(
        col("running_positives") - col("positives") < col("total_positives")
    ).withColumns(
        {"precision": col("running_hits") / col("running_mass"), "recall": recall}
    )


def _average_precision() -> Column:
    return try_divide(F.sum(col("hits") * col("precision")), F.sum("hits")).alias(
        "average_precision"
    )


def compute_pr_curve(
    scores: DataFrame,
    group_cols: Sequence[str],
    weight: Column | None = None,
    with_average: bool = False,
) -> DataFrame:
    """Compute the precision-recall curve of each group that has a positive, optionally with `average_precision`.

    The curve has a point for each distinct score down to full recall, and an endpoint that selects no rows.
    Rows with weight 0 are ignored.
    """
    pr_points = _compute_pr_points(scores, group_cols, weight)
    field_names = ("selected_rows", "threshold", "precision", "recall")

    def make_point(*values: Column) -> Column:
        return struct(
            *(
                value.alias(name)
                for name, value in zip(field_names, values, strict=True)
            )
        )

    point = make_point(*map(col, ("running_rows", "p", "precision", "recall")))
    endpoint = make_point(
        lit(0).cast("bigint"), lit(None).cast("double"), lit(1.0), lit(0.0)
    )
    is_top_score = col("running_rows") == col("rows")
    curve = pr_points.select(
        *group_cols,
        inline(when(is_top_score, array(endpoint, point)).otherwise(array(point))),
    )
    if not with_average:
        return curve
    averages = pr_points.groupBy(*group_cols).agg(_average_precision())
    if not group_cols:
        return curve.withColumn("average_precision", averages.scalar())
    return curve.join(broadcast_if_small(averages), list(group_cols))


def average_precision(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean precision at each positive's score, per group; null for groups without positives."""
    score_counts = scores.groupBy(*group_cols, "p").agg(
        count("*").alias("rows"), F.sum("label").alias("hits")
    )
    cumulative = with_running_totals_by_score(
        score_counts, group_cols, ["rows", "hits"]
    )
    return (
        cumulative.withColumn("precision", col("running_hits") / col("running_rows"))
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("hits").alias("positives"),
            _average_precision(),
        )
    )


def compute_volume_cutoffs(
    scores: DataFrame,
    group_cols: Sequence[str],
    volumes_pct: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the score cut-off for the top `volume_pct` percent of each group, to a rank error of 1/`accuracy`."""
    quantiles = [1 - volume / 100 for volume in volumes_pct]
    summary = scores.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        percentile_approx("p", quantiles, accuracy).alias("cutoffs"),
    )
    volume_cutoffs = explode(map_from_arrays(lit(list(volumes_pct)), "cutoffs")).alias(
        "volume_pct", "cutoff"
    )
    return summary.select(*group_cols, "row_count", volume_cutoffs).select(
        *group_cols, "volume_pct", "row_count", "cutoff"
    )
