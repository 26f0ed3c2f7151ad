"""Validating, selecting and converting staged audience files, given as a table of their raw lines.

A file is accepted or rejected as a whole. Its lines are never collected into one partition: verdicts are
computed by aggregation and joined back to the distributed lines.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    length,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from reachmill.functions.text import (
    CATEGORY_PATTERN,
    is_non_empty,
    full_match,
    strip_extension,
)
from reachmill.operators.scaling import (
    collect_bounded,
    broadcast_if_small,
    materialize_if_small,
)

FILE_KEY = ("campaign", "file_date")

# Line pattern of the current format, then the header and line pattern of the legacy format.
LINE_PATTERN = f"[^ ]* {CATEGORY_PATTERN}"
LEGACY_HEADER = "browser_id\tcategory_id"
LEGACY_LINE_PATTERN = f"[^ \t]+\t{CATEGORY_PATTERN}"


def is_malformed_line() -> Column:
    """Return whether a line is malformed. Blank lines are allowed; others must be an id, one space and a category."""
    return is_non_empty(col("line_text")) & ~full_match(col("line_text"), LINE_PATTERN)


def has_browser_id() -> Column:
    """Return whether a line starts with an id. A line with an empty id is skipped without invalidating its file."""
    return is_non_empty(col("line_text")) & ~col("line_text").startswith(" ")


def parse_line_fields(separator: str = " ") -> list[Column]:
    """Parse `browser_id` and `category_id` from a line that is assumed to be valid."""
    return [
        substring_index("line_text", separator, 1).alias("browser_id"),
        substring_index("line_text", separator, -1)
        .try_cast("int")
        .alias("category_id"),
    ]


def count_file_lines(lines: DataFrame, file_key: Sequence[str] = FILE_KEY) -> DataFrame:
    """Count lines per file. Partial counts for chunks of a file can be merged with `merge_line_counts`."""
    bad_line_no = when(is_malformed_line(), col("line_no"))
    return lines.groupBy(*file_key).agg(
        count_if(is_non_empty(col("line_text"))).alias("line_count"),
        count(bad_line_no).alias("bad_lines"),
        F.min(bad_line_no).alias("first_bad_line"),
        count_if(has_browser_id()).alias("id_lines"),
    )


def merge_line_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial line counts into one row per file."""
    agg_funcs = {
        "line_count": F.sum,
        "bad_lines": F.sum,
        "first_bad_line": F.min,
        "id_lines": F.sum,
    }
    return partial_counts.groupBy(*FILE_KEY).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def with_file_verdict(line_counts: DataFrame) -> DataFrame:
    """Add each file's publishable `row_count` and its `verdict`: 'ok', 'empty' or 'rejected'."""
    is_rejected = col("bad_lines") > 0
    return line_counts.withColumns(
        {
            "row_count": when(is_rejected, 0).otherwise(col("id_lines")),
            "verdict": when(is_rejected, "rejected")
            .when(col("id_lines") == 0, "empty")
            .otherwise("ok"),
        }
    ).drop("id_lines")


def audit_files(lines: DataFrame, file_key: Sequence[str] = FILE_KEY) -> DataFrame:
    """Return one row per file with its line counts, first malformed line number and verdict."""
    return with_file_verdict(count_file_lines(lines, file_key))


def get_accepted_rows(
    lines: DataFrame, audit: DataFrame, file_key: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Return `(browser_id, category_id)` from all files that passed the audit. Duplicates are kept."""
    accepted_files = broadcast_if_small(
        audit.filter(col("verdict") == "ok").select(*file_key)
    )
    return (
        lines.join(accepted_files, list(file_key), "left_semi")
        .filter(has_browser_id())
        .select(*parse_line_fields())
    )


def get_latest_files(
    settings: DataFrame, lines: DataFrame, run_date: date
) -> DataFrame:
    """Return each active campaign's `folder` and its latest `file_date` on or before the run date, or null.

    The folder is the campaign's full name if that folder has a file, otherwise the name without its extension.
    """
    latest_dates = (
        lines.filter(col("file_date") <= lit(run_date))
        .groupBy(col("campaign").alias("folder"))
        .agg(F.max("file_date").alias("file_date"))
    )
    short_name = strip_extension(col("campaign"))
    folders = explode(array_distinct(array("campaign", short_name))).alias("folder")
    candidates = (
        settings.filter("active")
        .select("campaign", folders)
        .join(latest_dates, "folder", "left")
    )
    eligible = candidates.filter(
        col("file_date").isNotNull() | (col("folder") == short_name)
    )
    longest_match = max_by(struct("folder", "file_date"), length("folder"))
    return (
        eligible.groupBy("campaign")
        .agg(longest_match.alias("file"))
        .select("campaign", "file.*")
    )


def _join_file_lines(files: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """Join `lines` to the selected files. Filtering on literal folders and dates lets the scan prune all others."""
    selected_files = [file for file in collect_bounded(files) if file.file_date]
    folders = sorted({file.folder for file in selected_files})
    dates = sorted({file.file_date for file in selected_files})
    pruned = lines.filter(col("campaign").isin(folders) & col("file_date").isin(dates))
    return pruned.withColumnRenamed("campaign", "folder").join(
        broadcast_if_small(files), ["folder", "file_date"], how
    )


def audit_latest_files(
    settings: DataFrame, lines: DataFrame, run_date: date
) -> DataFrame:
    """Return `get_latest_files` with `age_days`, `verdict` and `row_count`. Older files are not validated."""
    files = materialize_if_small(get_latest_files(settings, lines, run_date))
    audit = audit_files(
        _join_file_lines(files, lines, "left_semi"), ["folder", "file_date"]
    )
    return files.join(audit, ["folder", "file_date"], "left").select(
        "campaign",
        "folder",
        "file_date",
        datediff(lit(run_date), "file_date").alias("age_days"),
        coalesce("verdict", lit("missing")).alias("verdict"),
        coalesce("row_count", lit(0)).alias("row_count"),
    )


def build_file_audiences(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `(campaign, audience_date, browser_id, category_id)` from the files that passed `audit_latest_files`."""
    accepted_files = materialize_if_small(
        files.filter(col("verdict") == "ok").select("campaign", "folder", "file_date")
    )
    accepted_lines = _join_file_lines(accepted_files, lines, "inner").filter(
        has_browser_id()
    )
    return accepted_lines.select(
        "campaign", col("file_date").alias("audience_date"), *parse_line_fields()
    )


def convert_legacy_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the files in the legacy tab-separated format, returning the parsed rows and the malformed lines."""
    line_text = col("line_text")
    header_positions = lines.groupBy(*FILE_KEY).agg(
        F.min("line_no").alias("first_line"),
        F.min(when(line_text == LEGACY_HEADER, col("line_no"))).alias("header_line"),
    )
    legacy_files = broadcast_if_small(
        header_positions.filter(col("header_line") == col("first_line"))
    )
    data_lines = lines.join(legacy_files, list(FILE_KEY)).filter(
        (col("line_no") > col("header_line")) & is_non_empty(line_text)
    )
    is_valid = full_match(line_text, LEGACY_LINE_PATTERN)
    return data_lines.filter(is_valid).select(
        *FILE_KEY, *parse_line_fields("\t")
    ), data_lines.filter(~is_valid).select(*lines.columns)
