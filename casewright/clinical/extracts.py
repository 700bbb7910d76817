"""Read and profile hospital extracts, which are delivered as gzipped CSV."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from casewright.operators.frames import union_by_name
from casewright.sources.files import CSV_DIALECT, normalize_text_columns
from casewright.sources.layouts import TABLE_SCHEMAS

EXTRACTS = ("patients", "admissions", "diagnoses", "discharge_notes")
BAD_RECORD = "bad_record"


def get_extract_path(folder: str, name: str) -> str:
    """Return an extract's path, either a file or a folder of files. Gzip is not splittable: one task reads a file."""
    return f"{folder}/{name}.csv.gz"


def read_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an extract using its table's declared types. ``BAD_RECORD`` holds the raw text of malformed records.

    Columns are matched by header name, in any order; undeclared columns are read as strings. All files of an extract
    must have the same header, since values would otherwise be mapped to the wrong columns.
    """
    table_schema = TABLE_SCHEMAS[name]
    declared_types = {field.name: field.dataType for field in table_schema.schema}
    header = spark.read.csv(path, **CSV_DIALECT).columns
    fields = [
        StructField(column, declared_types.get(column.lower(), StringType()))
        for column in [*header, BAD_RECORD]
    ]
    raw_df = spark.read.csv(
        path,
        StructType(fields),
        columnNameOfCorruptRecord=BAD_RECORD,
        enforceSchema=False,
        **CSV_DIALECT,
    )
    return normalize_text_columns(table_schema.conform(raw_df, path))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals for every column of each table: row, null, distinct value and character counts."""
    unpivoted_df = union_by_name(
        df.select([col(column).cast("string") for column in df.columns])
        .unpivot([], df.columns, "column_name", "value")
        .withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    return (
        unpivoted_df.groupBy("table_name", "column_name", "value")
        .agg(count("*").alias("copies"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            expr("sum(if(value is null, copies, 0)) as null_count"),
            count("value").alias("distinct_count"),
            expr("sum(coalesce(length(value), 0) * copies) as total_chars"),
        )
    )
