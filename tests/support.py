"""Test helpers for creating DataFrames and comparing results regardless of row order."""

import contextlib
import json
import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from casewright.sources.layouts import TABLE_SCHEMAS

# Prevent adaptive query execution from coalescing the small shuffle partitions in tests.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_arrow_table(table_name, rows):
    """Create an Arrow table from dicts using the named table's schema. Missing columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name].schema))


def create_table_df(spark, table_name, rows):
    """Create a DataFrame from dicts using the named table's schema. Missing columns are null."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def collect_rows(df):
    """Collect a DataFrame's rows as a list of dicts."""
    return df.toArrow().to_pylist()


def read_report_rows(summary, dataset_name):
    """Read the rows of the named JSON Lines or Parquet dataset in a job's report."""
    dataset_dir = Path(summary["report"], dataset_name)
    json_rows = [
        json.loads(line)
        for file in sorted(dataset_dir.glob("part-*.json"))
        for line in file.read_bytes().splitlines()
    ]
    return json_rows + [
        row
        for file in dataset_dir.glob("part-*.parquet")
        for row in pq.read_table(file).to_pylist()
    ]


@contextlib.contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_value(column_name, value):
    if isinstance(value, datetime):
        return (
            (value if value.tzinfo else value.replace(tzinfo=UTC))
            .astimezone(UTC)
            .isoformat()
        )
    if column_name.endswith("_json") and value:
        with contextlib.suppress(ValueError):
            return json.dumps(
                json.loads(value) if isinstance(value, str) else value, sort_keys=True
            )
    return value


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected, columns=None):
    """Assert that two lists of rows match on `columns` (default: all columns of `actual`), ignoring row order.

    Missing columns are treated as null. JSON columns are compared by parsed value, and floats with a relative
    tolerance of 1e-9.
    """
    columns = columns or list(actual[0] if actual else ())

    def normalize_and_sort(rows):
        values = [
            [_normalize_value(name, row.get(name)) for name in columns] for row in rows
        ]
        return sorted(
            values,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    for actual_row, expected_row in zip(
        normalize_and_sort(actual), normalize_and_sort(expected)
    ):
        differences = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert (
            not differences
        ), f"At {str(actual_row)[:200]}, found and wanted differ: {str(differences)[:1500]}"
    assert len(actual) == len(expected)
