"""The CSV dialect shared by all exchange files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from reachmill.sources.subfolders import partitioned_writer

# Values are written without trimming; those containing a delimiter, quote or line break are quoted.
QUOTE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_writer(df: DataFrame, by: Sequence[str] = ()) -> DataFrameWriter:
    """Return a writer partitioned by the `by` columns, with the quoting and line ending `csv_reader` expects."""
    return partitioned_writer(df, by).options(**QUOTE_OPTIONS, lineSep="\n")


def csv_reader(
    spark: SparkSession, schema: str, own_output: bool = False
) -> DataFrameReader:
    """Return a reader with an explicit schema, against which any header is validated.

    Set `own_output` for files written by `csv_writer` to preserve quoted line breaks. Other files are
    parsed line by line, so they remain splittable and an unbalanced quote corrupts only its own line.
    """
    reader = spark.read.schema(schema).options(escape='"', enforceSchema=False)
    return reader.options(multiLine=True, lineSep="\n") if own_output else reader
