"""Monitor model inputs and scores: calibration, label agreement and feature drift."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    posexplode_outer,
    stack,
    struct,
    try_divide,
    try_element_at,
    when,
)

from reachmill.functions.ages import age_group
from reachmill.functions.features import (
    LABEL_COLUMNS,
    SNAPSHOT_KEY,
    feature_array,
    feature_name,
)
from reachmill.operators.grids import ThresholdGrid
from reachmill.operators.ordered import with_running_totals_by_score
from reachmill.operators.scaling import (
    collect_bounded,
    broadcast_if_small,
    create_local_table,
    get_shuffle_parallelism,
)
from reachmill.operators.snapshots import POPULATION, ROW_KEY, TRAINING, feature_columns
from reachmill.scratch import checkpoint

SCORE_BANDS = ThresholdGrid(first=0, last=90, step=10, strict=False)

# Target number of feature values each task sorts during deduplication. Sparse rows are about fifty times
# larger in memory than on disk, so partitions sized by their stored bytes would be far too large.
CELLS_PER_TASK = 16_000_000

_SIDES = {"training": TRAINING, "population": POPULATION}
_DRIFT_KEY = ["population_date", "training_date", "position"]


def compute_calibration(
    scores: DataFrame, group_cols: Sequence[str], bands: ThresholdGrid = SCORE_BANDS
) -> DataFrame:
    """Compute the mean `p` and observed positive rate per score band, and each group's expected calibration error."""
    band = (bands.highest_passed(col("p")) / bands.step).cast("int").alias("band")
    band_stats = struct(
        F.count("*").alias("rows"),
        F.sum("label").alias("positives"),
        avg("p").alias("p"),
    )
    dense_bands = (
        scores.groupBy(*group_cols, band)
        .agg(band_stats.alias("sums"))
        .groupBy(*group_cols)
        .agg(map_from_entries(collect_list(struct("band", "sums"))).alias("bands"))
        .select(
            *group_cols,
            "bands",
            explode(lit(list(range(len(bands.points))))).alias("band"),
        )
        .select(*group_cols, "band", try_element_at("bands", "band").alias("sums"))
    )
    row_count = col("sums.rows")
    predicted_rate = col("sums.p")
    window = Window.partitionBy(*group_cols)
    observed_rate = col("sums.positives") / row_count
    return dense_bands.select(
        *group_cols,
        "band",
        coalesce(row_count, lit(0)).alias("row_count"),
        coalesce("sums.positives", lit(0)).alias("positives"),
        predicted_rate.alias("predicted_rate"),
        observed_rate.alias("observed_rate"),
        (
            F.sum(row_count * F.abs(predicted_rate - observed_rate)).over(window)
            / F.sum(row_count).over(window)
        ).alias("calibration_error"),
    )


def compute_label_agreement(
    snapshots: DataFrame, genders: DataFrame, ages: DataFrame
) -> DataFrame:
    """Count each snapshot's users by supplier and ground-truth value for gender and age group, including nulls."""
    users = (
        snapshots.select(*ROW_KEY, *LABEL_COLUMNS)
        .distinct()
        .join(
            genders.select("user_id", col("gender").alias("true_gender")),
            "user_id",
            "left",
        )
        .join(
            ages.select("user_id", age_group(col("age")).alias("true_age_group")),
            "user_id",
            "left",
        )
    )
    comparison_cols = ("attribute", "supplier_value", "true_value")
    stacked = stack(
        lit(2),
        *(item for name in LABEL_COLUMNS for item in (lit(name), name, f"true_{name}")),
    )
    unpivoted_df = users.select(*SNAPSHOT_KEY, stacked.alias(*comparison_cols))
    counts = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("user_count")
    )
    share = col("user_count") / F.sum("user_count").over(
        Window.partitionBy(*SNAPSHOT_KEY, "attribute")
    )
    return counts.withColumns(
        {"share": share, "agrees": col("supplier_value") == col("true_value")}
    )


def feature_drift(snapshots: DataFrame) -> DataFrame:
    """Compute per-feature drift between each population snapshot and the latest training snapshot as of its date.

    Null, NaN and infinite values count as missing. `ks_distance` is the exact Kolmogorov-Smirnov distance of the
    non-missing values. Users are counted by value first, so the zeros of a sparse feature collapse to one row,
    and the cumulative distributions are computed in slices, so no feature has to fit in a single task.
    """
    features = feature_columns(snapshots)
    value_counts = checkpoint(_count_feature_values(snapshots, features))
    is_present = col("p").isNotNull()

    def count_users(side: str, condition: Column) -> Column:
        return F.sum(when(condition, col(side)).otherwise(0))

    def compute_mean(side: str) -> Column:
        return try_divide(F.sum(col("p") * col(side)), count_users(side, is_present))

    summary = value_counts.groupBy(*_DRIFT_KEY).agg(
        *(F.sum(side).alias(f"{side}_users") for side in _SIDES),
        *(count_users(side, ~is_present).alias(f"{side}_missing") for side in _SIDES),
        *(compute_mean(side).alias(f"{side}_mean") for side in _SIDES),
    )
    training_cdf, population_cdf = (
        try_divide(f"running_{side}", f"total_{side}") for side in _SIDES
    )
    distances = (
        with_running_totals_by_score(
            value_counts.filter(is_present), _DRIFT_KEY, list(_SIDES)
        )
        .groupBy(*_DRIFT_KEY)
        .agg(F.max(F.abs(training_cdf - population_cdf)).alias("ks_distance"))
    )
    drift = summary.join(distances, _DRIFT_KEY, "left").withColumnRenamed(
        "position", "feature"
    )
    return drift.withColumn("feature", feature_name(col("feature"), features))


def _count_feature_values(snapshots: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count distinct training and population users per snapshot pair, feature `position` and value `p`."""
    row_counts = {
        (day, role): count
        for day, role, count in collect_bounded(
            snapshots.groupBy(*SNAPSHOT_KEY).count()
        )
    }
    pairs = []
    for population_date in (day for day, role in row_counts if role == POPULATION):
        if training_date := max(
            (
                day
                for day, role in row_counts
                if role == TRAINING and day <= population_date
            ),
            default=None,
        ):
            pairs += [
                (population_date, training_date, training_date, TRAINING),
                (population_date, training_date, population_date, POPULATION),
            ]
    schema = "population_date date, training_date date, snapshot_date date, snapshot_role string"
    pairs_df = broadcast_if_small(
        create_local_table(snapshots.sparkSession, pairs, schema)
    )
    cell_count = len(features) * sum(
        row_counts[snapshot] for snapshot in {pair[2:] for pair in pairs}
    )
    num_partitions = max(
        get_shuffle_parallelism(snapshots.sparkSession),
        math.ceil(cell_count / CELLS_PER_TASK),
    )

    role = col("snapshot_role")
    value = col("value")
    return (
        snapshots.filter(
            role.isin(*_SIDES.values())
            & col("snapshot_date").isin([pair[2] for pair in pairs])
        )
        .select(*ROW_KEY, feature_array(features).alias("cells"))
        .repartition(num_partitions, *ROW_KEY)
        .dropDuplicates(list(ROW_KEY))
        .select(*SNAPSHOT_KEY, posexplode_outer("cells").alias("position", "value"))
        .groupBy(
            *SNAPSHOT_KEY,
            "position",
            when(F.abs(value) < float("inf"), value).alias("p"),
        )
        .count()
        .join(pairs_df, list(SNAPSHOT_KEY))
        .groupBy(*_DRIFT_KEY, "p")
        .agg(
            *(
                F.sum(when(role == name, col("count")).otherwise(0)).alias(side)
                for side, name in _SIDES.items()
            )
        )
    )
