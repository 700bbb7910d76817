"""Read CSV, TSV, JSON and Parquet datasets and register them as views."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from casewright.functions.json_values import parse_json_object
from casewright.functions.text import empty_as_null, has_text, normalise_line_endings
from casewright.operators.frames import empty_frame
from casewright.sources import storage
from casewright.sources.layouts import TableSchema, SourceError

FILE_FORMATS = ("csv", "tsv", "json", "parquet")
# Minimum size at which a file with few input splits is worth repartitioning.
MIN_REPARTITION_BYTES = 6 * 2**20

# Header row, multiline fields, and quotes escaped by doubling.
CSV_DIALECT = {"header": True, "multiLine": True, "quote": '"', "escape": '"'}

# The same dialect for writing, with Spark's default whitespace trimming disabled.
CSV_WRITE_DIALECT = {
    **CSV_DIALECT,
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def format_of(path: str) -> str:
    """Infer the format from the file extension, ignoring case and any compression suffix. Default to Parquet."""
    suffix_match = re.search(r"\.(csv|tsv|json)(\.gz|\.bz2)?/?$", path.lower())
    return suffix_match[1] if suffix_match else "parquet"


def normalize_text_columns(df: DataFrame) -> DataFrame:
    """Convert empty strings to null and line endings to LF, since not all file formats preserve them."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            name: empty_as_null(normalise_line_endings(df[f"`{name}`"]))
            for name in string_cols
        }
    )


def _is_json_lines(spark: SparkSession, path: str) -> bool:
    """Detect JSON Lines by checking whether the first non-blank line is a complete JSON object."""
    first_line = spark.read.text(path).filter(has_text("value")).limit(1)
    return not first_line.filter(parse_json_object("value").isNotNull()).isEmpty()


def _stringify_type(
    data_type: DataType, excluded_types: tuple[type[DataType], ...] = ()
) -> DataType:
    """Recursively replace primitive types with ``StringType``, except for ``excluded_types``."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _stringify_type(field.dataType, excluded_types))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_stringify_type(data_type.elementType, excluded_types))
    return data_type if isinstance(data_type, excluded_types) else StringType()


def _read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each contain one JSON array or object, returning all primitives as strings.

    When reading a number or boolean as a string, Spark rereads the file for the original text, once per value.
    Integers and booleans are therefore read natively and cast afterwards. Decimals need the original text, or 1.10
    would become 1.1.
    """
    options = {"multiLine": True, "mode": "FAILFAST"}
    inferred_schema = spark.read.json(path, **options).schema
    return spark.read.json(
        path, _stringify_type(inferred_schema, (LongType, BooleanType)), **options
    ).to(_stringify_type(inferred_schema))


def read_file(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read a file or directory without inferring value types: values in text formats remain strings.

    JSON may be one array or object per file, or JSON Lines; malformed JSON raises an error.
    """
    file_format = (file_format or format_of(path)).lower()
    if file_format not in FILE_FORMATS:
        raise SourceError(
            f"Unknown format {file_format!r}; use one of {', '.join(FILE_FORMATS)}."
        )
    if not storage.exists(spark, path):
        raise SourceError(
            f"There is nothing at {path}. Check the path, or first run the job that writes it."
        )
    if file_format == "parquet":
        return spark.read.parquet(path)
    if file_format == "json":
        if _is_json_lines(spark, path):
            return spark.read.json(path, primitivesAsString=True, mode="FAILFAST")
        return _read_json_documents(spark, path)
    return spark.read.csv(
        path, sep="\t" if file_format == "tsv" else ",", **CSV_DIALECT
    )


def repartition_large_file(
    df: DataFrame, path: str, min_bytes: int = MIN_REPARTITION_BYTES
) -> DataFrame:
    """Repartition the DataFrame read from ``path`` if it is a single large file that would leave cores idle.

    Parquet row groups and multiline text files are not splittable. Directory inputs are returned unchanged.
    """
    spark = df.sparkSession
    file_size = storage.get_file_size(spark, path)
    if file_size < min_bytes:
        return df
    num_splits = (
        storage.count_row_groups(spark, path) if format_of(path) == "parquet" else 1
    )
    num_partitions = min(
        spark.sparkContext.defaultParallelism, 4 * file_size // min_bytes
    )
    return df.repartition(num_partitions) if num_partitions > 2 * num_splits else df


def load_dataset(
    spark: SparkSession,
    path: str,
    view: str,
    table_schema: TableSchema,
    file_format: str | None = None,
) -> DataFrame:
    """Load a dataset, conform it to the schema and register a temp view. Every format yields the same rows."""
    raw_df = read_file(spark, path, file_format)
    if not raw_df.columns and raw_df.isEmpty():
        # No schema can be inferred from an empty JSON array.
        raw_df = empty_frame(spark, table_schema.schema)
    dataset = normalize_text_columns(table_schema.conform(raw_df, path))
    dataset.createOrReplaceTempView(view)
    return dataset


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view from the session catalog."""
    if not spark.catalog.tableExists(name):
        raise SourceError(
            f"There is no table or view {name!r}. Register a file under that name with load_dataset."
        )
    return spark.table(name)
