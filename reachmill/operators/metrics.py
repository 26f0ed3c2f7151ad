"""Classification metrics. Each call evaluates all groups, such as campaigns or tasks, at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    explode,
    floor,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from reachmill.defaults import BALANCED_THRESHOLD
from reachmill.functions import measures
from reachmill.functions.probabilities import decide

OUTCOMES = ("tp", "fp", "fn", "tn")
CUTOFF_KEY = ("cut_off", "threshold")
_REPORTED_METRICS = {
    "precision": measures.precision,
    "recall": measures.recall,
    "f1": measures.f1_score,
}


def binary_metrics(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision, recall, F1, accuracy and decision AUC from binary `label` and `decision`."""
    is_positive = col("label") == 1
    is_selected = col("decision") == 1
    counts = predictions.groupBy(*group_cols).agg(
        count_if(is_selected & is_positive).alias("tp"),
        count_if(is_selected & ~is_positive).alias("fp"),
        count_if(~is_selected & is_positive).alias("fn"),
        count_if(~is_selected & ~is_positive).alias("tn"),
    )
    metric_funcs = {
        **_REPORTED_METRICS,
        "accuracy": measures.accuracy,
        "decision_auc": measures.decision_auc,
    }
    return counts.withColumns(
        {name: func(*map(col, OUTCOMES)) for name, func in metric_funcs.items()}
    )


def confusion_matrix(
    predictions: DataFrame, group_cols: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Compute `row_count` and total `weight` for every `(true_class, predicted)` pair, including empty cells.

    Each input row must have its group's `class_count`, which determines the size of the matrix.
    """
    class_count = col("class_count")
    cell_index = (col("true_class") * class_count + col("predicted")).alias("cell")
    sums = struct(
        count("*").alias("rows"),
        F.sum(lit(1.0) if weight is None else weight).alias("weight"),
    )
    dense_matrix = (
        predictions.groupBy(*group_cols, "class_count", cell_index)
        .agg(sums.alias("sums"))
        .groupBy(*group_cols, "class_count")
        .agg(map_from_entries(collect_list(struct("cell", "sums"))).alias("cells"))
        .withColumn("cell", explode(sequence(lit(0), class_count * class_count - 1)))
    )
    cell_sums = try_element_at("cells", "cell")
    return dense_matrix.select(
        *group_cols,
        floor(col("cell") / class_count).cast("int").alias("true_class"),
        (col("cell") % class_count).alias("predicted"),
        coalesce(cell_sums["rows"], lit(0)).alias("row_count"),
        coalesce(cell_sums["weight"], lit(0.0)).alias("weight"),
    )


def classification_report(matrix: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-class, micro, macro and weighted precision, recall, F1 and support from a `confusion_matrix`."""
    is_actual = col("true_class") == col("cls")
    is_predicted = col("predicted") == col("cls")
    conditions = {
        "tp": is_actual & is_predicted,
        "fp": ~is_actual & is_predicted,
        "fn": is_actual & ~is_predicted,
    }
    class_totals = (
        matrix.withColumn(
            "cls", explode(array_distinct(array("true_class", "predicted")))
        )
        .groupBy(*group_cols, "cls")
        .agg(
            *(
                F.sum(when(cond, col("weight")).otherwise(0.0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
    count_cols = (*map(col, conditions), lit(0.0))
    pooled_counts = (*map(F.sum, conditions), lit(0.0))
    support = col("tp") + col("fn")
    class_metrics = [func(*count_cols) for func in _REPORTED_METRICS.values()]

    def build_row(
        name: Column, values: Sequence[Column], row_support: Column
    ) -> Column:
        metric_cols = (
            value.alias(column)
            for column, value in zip(_REPORTED_METRICS, values, strict=True)
        )
        return struct(
            name.alias("row_name"), *metric_cols, row_support.alias("support")
        )

    total_support = F.sum(support)
    averages = array(
        build_row(
            lit("micro"),
            [func(*pooled_counts) for func in _REPORTED_METRICS.values()],
            total_support,
        ),
        build_row(lit("macro"), [avg(value) for value in class_metrics], total_support),
        build_row(
            lit("weighted"),
            [
                measures.safe_divide(F.sum(value * support), total_support)
                for value in class_metrics
            ],
            total_support,
        ),
    )
    report_rows = concat(
        collect_list(build_row(col("cls").cast("string"), class_metrics, support)),
        averages,
    )
    return (
        class_totals.groupBy(*group_cols)
        .agg(report_rows.alias("lines"))
        .select(*group_cols, inline("lines"))
    )


def compute_cutoff_confusion_matrices(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute two confusion matrices per group from rows with `label`, `p` and `threshold`.

    `cut_off` is 'tuned' for the matrix at the row's threshold and 'balanced' for the matrix at 0.5.
    """
    cutoffs = create_map(
        lit("tuned"), "threshold", lit("balanced"), lit(BALANCED_THRESHOLD)
    )
    exploded_df = scores.select(
        *group_cols,
        "p",
        col("label").alias("true_class"),
        explode(cutoffs).alias(*CUTOFF_KEY),
    )
    predictions = exploded_df.withColumns(
        {"class_count": lit(2), "predicted": decide(col("p"), col("threshold"))}
    )
    return confusion_matrix(predictions, [*group_cols, *CUTOFF_KEY])
