"""Plans that validate, merge and convert staged audience files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reachmill.defaults import RUN_DATE
from reachmill.errors import EmptyAudienceError
from reachmill.jobs import files
from reachmill.jobs.workspace import Workspace
from reachmill.operators.staged_files import audit_files, audit_latest_files
from reachmill.plans.outcomes import no_rows_on
from reachmill.sources.tables import TableCatalog


def audit_audience_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged file can be published, and its first malformed line if any."""
    return audit_files(TableCatalog(spark, data_dir)["audience_lines"])


def audience_freshness(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the staged file each active campaign would publish, with its age and validation status."""
    tables = TableCatalog(spark, data_dir)
    return audit_latest_files(
        tables.settings(run_date), tables["audience_lines"], run_date
    )


@no_rows_on(EmptyAudienceError, "browser_id string, category_id int")
def merge_audience_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the merged lines of all well-formed files, and report the skipped files."""
    return files.merge_lines(
        TableCatalog(spark, data_dir)["audience_lines"], Workspace(spark, output_dir)
    )


def convert_legacy_audiences(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Convert legacy tab-separated files to the current format and return their rows."""
    return files.convert_legacy(
        TableCatalog(spark, data_dir)["audience_lines"], Workspace(spark, output_dir)
    )
