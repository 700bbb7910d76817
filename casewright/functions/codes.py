"""Column expressions for normalising diagnosis codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, replace, transform, upper

from casewright.functions import ColumnOrName
from casewright.functions.text import trim_whitespace


def to_undotted_code(code: ColumnOrName) -> Column:
    """Convert a code to the dataset storage format: trimmed, uppercase and without dots."""
    return upper(replace(trim_whitespace(code), lit(".")))


def normalise_code(code: ColumnOrName) -> Column:
    """Normalise a code for comparison by uppercasing it and keeping only ASCII letters and digits."""
    return regexp_replace(upper(code), "[^A-Z0-9]+", "")


def normalise_codes(codes: ColumnOrName) -> Column:
    """Normalise an array of codes and drop nulls and empty strings, preserving order and duplicates."""
    return F.filter(
        transform(codes, lambda code: normalise_code(code)), lambda code: code != ""
    )
