"""Import external coding datasets that use the ``coding_cases`` schema and have ``normalize_text_columns`` applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, when

from casewright.clinical.cases import CASE_KEY
from casewright.functions.codes import normalise_codes
from casewright.functions.text import trim_whitespace
from casewright.operators.keyed import first_per_key


def _missing_field() -> Column:
    return when(isnull("input_text"), "text").when(isnull("output_icd_codes"), "labels")


def find_incomplete_rows(dataset: DataFrame) -> DataFrame:
    """Return the case keys of incomplete rows, with the missing field (text or labels) in ``lacks``."""
    return dataset.select(*CASE_KEY, _missing_field().alias("lacks")).dropna(
        subset="lacks"
    )


def build_imported_cases(dataset: DataFrame) -> DataFrame:
    """Build one case per admission, with a trimmed ``case_summary`` and normalised, ordered ``expected_codes``."""
    cases_df = dataset.filter(_missing_field().isNull()).select(
        *CASE_KEY,
        trim_whitespace("input_text").alias("case_summary"),
        normalise_codes("output_icd_codes").alias("expected_codes"),
    )
    return first_per_key(cases_df, ["hadm_id"], cases_df.columns[1:])
