"""Helpers for building small tables and comparing results."""

import gzip
import math
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachmill.operators.scaling import create_local_table
from reachmill.sources.tables import SCHEMAS

NAN = float("nan")


@cache
def database(data_dir):
    """Return an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path}{'/*.parquet' if path.is_dir() else ''}'"
        )
    return connection


def table(spark, name, rows):
    """Create a DataFrame with the named input table's schema from tuples or dicts. Missing dict keys become null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return create_local_table(
        spark, [_as_tuple(row, schema.names) for row in rows], schema
    )


def write_tables(folder, **tables):
    """Write all input tables to `folder` as Parquet and return its path. Unspecified tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, _as_tuple(row, schema.names), strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(folder, f"{name}.parquet")
        )
    return str(folder)


def _as_tuple(row, columns):
    return (
        tuple(row.get(column) for column in columns) if isinstance(row, dict) else row
    )


def _sort_key(row):
    """Sort by non-float values first, so that floating-point error cannot misalign the rows being compared."""
    exact_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual, expected = collect_sorted_rows(df), sorted(
        map(tuple, expected), key=_sort_key
    )
    mismatches = [
        (got, want)
        for got, want in zip(actual, expected)
        if not all(map(_values_match, got, want))
    ]
    assert not mismatches[:3]
    assert [len(row) for row in actual] == [len(row) for row in expected]


def assert_matches_sql(df, sql, data_dir):
    expected = database(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())


def auc(labels, scores):
    """Compute the ROC AUC using the rank-sum formula."""
    labels = pd.Series(list(labels))
    ranks = pd.Series(list(scores)).rank()
    positives = labels.sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def read_gzip_lines(folder):
    """Return the sorted lines of all gzip files under `folder`."""
    files = Path(folder).rglob("*.gz")
    return sorted(
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).decode().splitlines()
    )


def write_gzip(path, *lines):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(
        gzip.compress("".join(f"{line}\n" for line in lines).encode())
    )
    return str(path)


def get_final_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def get_last_executed_plan(spark):
    """Return the physical plan of the most recently executed query, such as a write."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
