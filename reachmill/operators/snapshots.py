"""Selecting, cleaning, labelling and profiling wide feature snapshots."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lead,
    lit,
    posexplode_outer,
    sequence,
    when,
)

from reachmill.defaults import SNAPSHOT_LAG_DAYS
from reachmill.errors import SchemaMismatchError
from reachmill.functions.features import (
    LABEL_COLUMNS,
    SNAPSHOT_KEY,
    FeatureFamily,
    feature_array,
    feature_name,
    missing_as_zero,
    missing_count,
    nan_as_null,
    quoted,
)
from reachmill.operators.labels import attach_labels
from reachmill.operators.scaling import create_local_table, lookup, prevent_broadcast

TRAINING, TESTING, POPULATION = ROLES = ("training", "testing", "demographic")
ROW_KEY = ("user_id", *SNAPSHOT_KEY)


def select_snapshot(
    snapshots: DataFrame, snapshot_date: date, *roles: str
) -> DataFrame:
    """Filter to one date and the given roles. Partition pruning applies if the table is partitioned by them."""
    return snapshots.filter(
        (col("snapshot_date") == lit(snapshot_date)) & col("snapshot_role").isin(*roles)
    )


def with_user_id(snapshot: DataFrame) -> DataFrame:
    """Ensure the snapshot has a `user_id` column, renaming the legacy `uid` column if needed."""
    if "user_id" in snapshot.columns:
        return snapshot
    if "uid" not in snapshot.columns:
        raise SchemaMismatchError("a snapshot needs a user_id or uid column")
    return snapshot.withColumnRenamed("uid", "user_id")


def feature_columns(snapshot: DataFrame) -> tuple[str, ...]:
    """Return the names of all columns except the keys and the supplier's labels, in schema order."""
    return tuple(
        name
        for name in snapshot.columns
        if name not in (*ROW_KEY, "uid", *LABEL_COLUMNS)
    )


def drop_incomplete(
    snapshot: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Drop the rows with a null or NaN in any of `features` (default: all feature columns)."""
    return snapshot.dropna(
        subset=[quoted(name) for name in features or feature_columns(snapshot)]
    )


def assemble_features(
    snapshot: DataFrame,
    features: Sequence[str],
    keep_cols: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Assemble the named columns, in order, into a `features` vector alongside `keep_cols`.

    Missing values mean no activity and are filled with 0. Most features are 0, so the vectors are sparse
    and about a tenth of the size of the wide rows; assemble them before any shuffle.
    """
    metadata = {"ml_attr": {"num_attrs": len(features)}}
    dense_vector = array_to_vector(
        expr(f"array({', '.join(map(missing_as_zero, features))})")
    )
    assembler = VectorAssembler(inputCols=["dense"], outputCol="features")
    assembled = assembler.transform(
        snapshot.select(*keep_cols, dense_vector.alias("dense", metadata=metadata))
    )
    return assembled.select(
        *keep_cols, col("features").alias("features", metadata=metadata)
    )


def normalize(snapshot: DataFrame, *families: FeatureFamily) -> DataFrame:
    """Divide each family's sums by its counter where the counter is positive. NaN sums become null."""
    share_exprs = {
        name: f"{nan_as_null(name)} / if({nan_as_null(family.counter)} > 0, {quoted(family.counter)}, 1D)"
        for family in families
        for name in family.columns
    }
    return snapshot.selectExpr(
        *(
            f"{share_exprs.get(name, quoted(name))} as {quoted(name)}"
            for name in snapshot.columns
        )
    )


def explode_features(
    snapshot: DataFrame, features: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Unpivot a snapshot to long format: one row per cell, with its `position` in `features` and its `value`.

    Using `posexplode_outer` keeps Spark from building each array twice to check whether it is empty.
    """
    with_array = snapshot.select(*keep_cols, feature_array(features).alias("cells"))
    return with_array.select(
        *keep_cols, posexplode_outer("cells").alias("position", "value")
    )


def _aggregate_nonzero_cells(
    snapshots: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Aggregate non-zero and missing cells by snapshot and position. Position 0 keeps its zeros to give a row count."""
    value = expr(nan_as_null("value"))
    return (
        explode_features(snapshots, features, SNAPSHOT_KEY)
        .filter((col("position") == 0) | ~col("value").eqNullSafe(0))
        .groupBy(*SNAPSHOT_KEY, "position")
        .agg(
            count("*").alias("cell_count"),
            count_if(value.isNull()).alias("missing_count"),
            count_if(value != 0).alias("nonzero_count"),
            F.sum(value).alias("value_sum"),
            F.max(value).alias("value_max"),
        )
    )


def profile_features(snapshots: DataFrame) -> DataFrame:
    """Compute the row, missing and non-zero counts, sum and maximum of every feature in every snapshot.

    Most cells are 0, so only the others are aggregated. A feature's zeros are inferred from the row count.
    """
    features = feature_columns(snapshots)
    position_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy("position")
    # All-zero features have no aggregate row, so fill the gaps by exploding each row up to the next position present.
    feature_stats = (
        _aggregate_nonzero_cells(snapshots, features)
        .withColumn("row_count", first("cell_count").over(position_window))
        .withColumn(
            "next_position",
            lead("position", default=len(features)).over(position_window),
        )
        .withColumn("feature", explode(sequence("position", col("next_position") - 1)))
    )

    def stat_or_null(name: str) -> Column:
        return when(col("feature") == col("position"), col(name))

    missing = stat_or_null("missing_count").otherwise(0)
    nonzero = stat_or_null("nonzero_count").otherwise(0)
    implicit_zero = when(missing + nonzero < col("row_count"), 0.0)
    return feature_stats.select(
        *SNAPSHOT_KEY,
        feature_name(col("feature"), features).alias("feature"),
        "row_count",
        missing.alias("missing_count"),
        nonzero.alias("nonzero_count"),
        coalesce(stat_or_null("value_sum"), implicit_zero).alias("value_sum"),
        greatest(stat_or_null("value_max"), implicit_zero).alias("value_max"),
    )


def join_labels(snapshot: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `(user_id, features, gender, age_group)` for the complete rows whose user is in `labels`."""
    snapshot = with_user_id(snapshot)
    vectors = assemble_features(drop_incomplete(snapshot), feature_columns(snapshot))
    return lookup(
        prevent_broadcast(vectors),
        labels.select("user_id", *LABEL_COLUMNS),
        "user_id",
        source=snapshot,
    )


def with_known_age(snapshots: DataFrame, ages: DataFrame) -> DataFrame:
    """Return the complete rows of users in `ages`, with `age` in place of the supplier's labels.

    `attach_labels` derives every campaign's dataset from this without another shuffle, so the features
    are shuffled and stored once, regardless of the number of campaigns.
    """
    return lookup(
        drop_incomplete(snapshots).drop(*LABEL_COLUMNS),
        ages,
        "user_id",
        source=snapshots,
    )


def training_funnel(
    snapshots: DataFrame, ages: DataFrame, age_labels: DataFrame
) -> DataFrame:
    """Count the rows left at each funnel stage (snapshot, labelled, complete, positive) per campaign and role."""
    is_complete = (missing_count(feature_columns(snapshots)) == 0).alias("is_complete")
    counts_by_age = (
        lookup(
            snapshots.select("snapshot_role", "user_id", is_complete),
            ages,
            "user_id",
            "left",
            source=snapshots,
        )
        .groupBy("snapshot_role", "age")
        .agg(count("*").alias("rows"), count_if("is_complete").alias("complete"))
    )
    # Fill null ages with an existing age so that unlabelled rows also join to every campaign that has labels.
    placeholder_age = ages.select(F.min("age")).scalar()
    filled_counts = counts_by_age.withColumns(
        {
            "known": col("age").isNotNull().cast("int"),
            "age": coalesce("age", placeholder_age),
        }
    )
    has_age = col("known")
    complete_count = col("complete")
    return (
        attach_labels(filled_counts, age_labels)
        .groupBy("campaign", "snapshot_role")
        .agg(
            F.sum("rows").alias("snapshot_rows"),
            F.sum(has_age * col("rows")).alias("labelled_rows"),
            F.sum(has_age * complete_count).alias("complete_rows"),
            F.sum(has_age * complete_count * col("label")).alias("positive_rows"),
        )
    )


def snapshot_readiness(
    snapshots: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Report, per calendar day, the row counts of the snapshots it would use and whether it would train and score."""
    lag = timedelta(days=SNAPSHOT_LAG_DAYS)
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    calendar = create_local_table(
        snapshots.sparkSession,
        [(day, day - lag) for day in days],
        "calendar_date date, run_date date",
    )
    row_counts = (
        snapshots.filter(col("snapshot_date").between(start_date - lag, end_date - lag))
        .groupBy(col("snapshot_date").alias("run_date"))
        .agg(
            *(
                count_if(col("snapshot_role") == role).alias(f"{role}_rows")
                for role in ROLES
            )
        )
    )
    return (
        calendar.join(row_counts, "run_date", "left")
        .fillna(0)
        .select(
            *calendar.columns,
            *(f"{role}_rows" for role in ROLES),
            ((col("training_rows") > 0) & (col("testing_rows") > 0)).alias(
                "will_train"
            ),
            (col("demographic_rows") > 0).alias("will_score"),
        )
    )
