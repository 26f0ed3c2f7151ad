"""Job that releases the general gender and age segments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from reachmill.defaults import POPULATION_SHARES
from reachmill.jobs.workspace import Workspace
from reachmill.operators.competition import (
    assign_segments,
    compute_competing_thresholds,
)
from reachmill.operators.identity import resolve_browsers
from reachmill.operators.scores import (
    filter_labelled_predictions,
    filter_valid_predictions,
)
from reachmill.scratch import checkpoint
from reachmill.sources.audience_files import write_audience


def release_segments(
    class_scores: DataFrame,
    identity_map: DataFrame,
    workspace: Workspace,
    shares: Mapping[str, Sequence[float]] = POPULATION_SHARES,
    conversion: float = 1.0,
) -> DataFrame:
    """Fit thresholds on labelled users, and return the `segment` and `browser_id` of every scored row.

    The thresholds are written to `segment_thresholds` and read back before use. Each segment's browsers are
    written to `segments`. A report counts rows with no segment (`shadow_rows`) and rows with no browser.
    """
    class_counts = {task: len(class_shares) for task, class_shares in shares.items()}
    thresholds = compute_competing_thresholds(
        filter_labelled_predictions(class_scores, class_counts),
        shares,
        conversion=conversion,
    )
    with workspace.output("segment_thresholds").replacing() as path:
        thresholds.write.parquet(path)
    stored_thresholds = workspace.spark.read.schema(thresholds.schema).parquet(path)

    assigned_df = assign_segments(
        filter_valid_predictions(class_scores, class_counts), stored_thresholds
    )
    resolved_df = resolve_browsers(
        assigned_df.select("user_id", "task", "segment"),
        identity_map,
        True,
        class_scores,
    )
    segments_df = checkpoint(resolved_df)
    with workspace.output("segments").replacing() as path:
        audience_df = segments_df.dropna().withColumn("category_id", col("segment"))
        write_audience(audience_df, path, by=["task", "segment"])
    counts = segments_df.groupBy("task").agg(
        count("*").alias("row_count"),
        count_if(col("segment").isNull()).alias("shadow_rows"),
        count_if(col("browser_id").isNull()).alias("unresolved_rows"),
    )
    workspace.reports.write("segments/row_counts", counts)
    return segments_df
