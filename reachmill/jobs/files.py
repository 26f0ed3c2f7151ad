"""Jobs that process supplied files: merge audiences, convert legacy files and tag ID lists."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reachmill.errors import EmptyAudienceError
from reachmill.jobs.workspace import Workspace
from reachmill.operators import audiences
from reachmill.operators.scaling import create_local_table, materialize_if_small
from reachmill.operators.staged_files import (
    FILE_KEY,
    get_accepted_rows,
    audit_files,
    convert_legacy_files,
)
from reachmill.sources import storage
from reachmill.sources.audience_files import (
    read_audience,
    read_file_lines,
    write_audience,
)


def merge_lines(
    lines: DataFrame,
    workspace: Workspace,
    file_key: Sequence[str] = FILE_KEY,
    single_file: bool = False,
) -> DataFrame:
    """Merge the rows of all valid files into the `merged` audience, and report the unusable files.

    Raises `EmptyAudienceError` without writing an audience if no file has a usable row.
    """
    audit = materialize_if_small(audit_files(lines, file_key))
    workspace.reports.write(
        "merge/unusable_files", audit.filter(col("verdict") != "ok")
    )
    if audit.filter(col("verdict") == "ok").isEmpty():
        raise EmptyAudienceError("none of the audience files has a usable line")
    with workspace.output("merged").replacing() as path:
        write_audience(
            get_accepted_rows(lines, audit, file_key), path, single_file=single_file
        )
    return read_audience(workspace.spark, path)


def merge_files(
    paths: Sequence[str], workspace: Workspace, single_file: bool = False
) -> DataFrame:
    """Run `merge_lines` on gzip files or directories of gzip files, and report any missing paths."""
    spark = workspace.spark
    files = [path for path in paths if path.endswith(".gz")]
    for directory in (path.rstrip("/") for path in paths if not path.endswith(".gz")):
        files += [
            f"{directory}/{name}"
            for name in storage.list_names(spark, directory)
            if name.endswith(".gz")
        ]
    missing_paths = [(path,) for path in paths if not storage.exists(spark, path)]
    workspace.reports.write(
        "merge/missing_files", create_local_table(spark, missing_paths, "path string")
    )
    return merge_lines(read_file_lines(spark, files), workspace, ["path"], single_file)


def convert_legacy(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Convert legacy tab-separated files, writing the results to `converted` and invalid lines to `quarantine`."""
    converted_df, quarantined_df = convert_legacy_files(lines)
    with workspace.output("quarantine").replacing() as path:
        quarantined_df.write.parquet(path)
    with workspace.output("converted").replacing() as path:
        write_audience(converted_df, path, by=FILE_KEY)
    return read_audience(workspace.spark, path, campaign="string", file_date="date")


def tag_uid_lists(
    uid_lists: DataFrame,
    workspace: Workspace,
    categories: Mapping[str, int],
    default_category: int,
) -> DataFrame:
    """Write one direct audience per ID list to `tagged`, and report the number of IDs dropped from each list."""
    with workspace.output("tagged").replacing() as path:
        write_audience(
            audiences.tag_id_lists(uid_lists, categories, default_category),
            path,
            by=["list_name"],
        )
    workspace.reports.write("tagging/lost_ids", audiences.lost_ids(uid_lists))
    return read_audience(workspace.spark, path, list_name="string")
