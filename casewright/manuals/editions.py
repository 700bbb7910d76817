"""Discover manual editions (``manuals/<set>/<year>`` directories) and their source files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    regexp_extract,
    row_number,
    struct,
    substring_index,
    when,
)

from casewright.functions import ColumnOrName
from casewright.operators.keyed import first_per_key

_EDITION_PATTERN = r"^(manuals/[^/]+/[0-9]+)/"

# File name patterns for the statute manual under statutes/, in priority order.
STATUTE_FILE_PATTERNS = (r"title18\.html", r".*usc18.*\.htm.*", r".*\.html", r".*\.htm")


def edition_year() -> Column:
    """Extract the year from the ``edition`` column."""
    return substring_index("edition", "/", -1).try_cast("int")


def edition_row_number(*order_by: ColumnOrName) -> Column:
    """Return the 1-based row number within each edition, in the given order."""
    return row_number().over(Window.partitionBy("edition").orderBy(*order_by))


def filter_by_years(files: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter to files in the edition directories for the given years."""
    return files.filter(
        expr("try_cast(split_part(file_path, '/', 3) as int)").isin(*years)
    )


def find_edition_files(files: DataFrame, path_pattern: str = ".+") -> DataFrame:
    """Return files whose edition-relative path matches the pattern, with their ``edition``. Duplicates are kept."""
    path = col("file_path")
    matched_files = files.filter(
        path.startswith("manuals/")
        & path.rlike(rf"(?s){_EDITION_PATTERN}(?:{path_pattern})\z")
    )
    return matched_files.select(
        regexp_extract(path, _EDITION_PATTERN, 1).alias("edition"),
        "file_path",
        "content",
    )


def get_edition_file(files: DataFrame, file_name: str) -> DataFrame:
    """Return ``edition`` and ``content`` for the named file, deduplicated by edition."""
    return (
        find_edition_files(files, re.escape(file_name))
        .select("edition", "content")
        .dropDuplicates(["edition"])
    )


def _statute_file_priority() -> Column:
    """Return the index of the first match in ``STATUTE_FILE_PATTERNS``, or null if the file is not a candidate."""
    file_name = substring_index("file_path", "/", -1)
    ranks = (
        when(file_name.rlike(rf"(?s)^{pattern}\z"), rank)
        for rank, pattern in enumerate(STATUTE_FILE_PATTERNS)
    )
    return when(
        col("file_path").rlike(f"{_EDITION_PATTERN}statutes/"), coalesce(*ranks)
    )


def select_statute_files(files: DataFrame) -> DataFrame:
    """Return ``edition``, ``file_path`` and ``content`` for each edition's highest-priority statute file."""
    candidates = (
        find_edition_files(files, "statutes/.+")
        .withColumn("rank", _statute_file_priority())
        .dropna(subset="rank")
    )
    return first_per_key(candidates, ["edition"], ["rank", "file_path"]).drop("rank")


def editions(files: DataFrame) -> DataFrame:
    """Return one row per edition with its year, file count and selected statute file, without reading file content."""
    path = col("file_path")
    return (
        find_edition_files(files)
        .select("edition", "file_path")
        .distinct()
        .withColumn("rank", _statute_file_priority())
        .groupBy("edition")
        .agg(
            edition_year().alias("source_year"),
            count("*").alias("file_count"),
            F.min(when(col("rank").isNotNull(), struct("rank", path)))[
                "file_path"
            ].alias("statute_path"),
            bool_or(path == concat("edition", lit("/sentencing.docintel.json"))).alias(
                "has_sentencing_export"
            ),
        )
    )
