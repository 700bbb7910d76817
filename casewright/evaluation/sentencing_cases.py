"""Load and select the sentencing cases used to run and score the baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    lit,
    nvl2,
    struct,
    to_json,
)

from casewright.evaluation.case_sources import (
    FLAG,
    get_latest_mapped_years,
    filter_by_origin,
    filter_valid_docket_ids,
    with_resolved_year,
)
from casewright.functions import ColumnOrName
from casewright.functions.text import empty_as_null, trim_whitespace
from casewright.manuals.editions import editions
from casewright.operators.keyed import first_per_key, lookup_join
from casewright.operators.numbering import apply_ordered_limit, with_row_number
from casewright.review.release import approved_release, get_latest_per_docket
from casewright.review.store import CURRENT_VERSION, validate_version, version
from casewright.sources.layouts import SourceError
from casewright.sources.tables import Tables

# Required columns for the two supported case table schemas.
STRICT_COLUMNS = (
    "docket_id",
    "case_year",
    "government_sm_doc_id",
    "case_facts_summary",
    "offense_level_total",
)
RELEASE_COLUMNS = ("docket_id", "input", "output")


def _normalise_strict_cases(df: DataFrame) -> DataFrame:
    valid_df = filter_valid_docket_ids(df).dropna(
        subset=["case_facts_summary", "offense_level_total"]
    )
    order_by = [
        asc_nulls_last("government_sm_doc_id"),
        "case_facts_summary",
        "offense_level_total",
    ]
    return first_per_key(valid_df, ["docket_id", "case_year"], order_by).selectExpr(
        "'strict' as shape",
        "docket_id",
        "try_cast(case_year as int) as case_year",
        "string(null) as year_status",
        "case_facts_summary as case_summary",
        "string(offense_level_total) as expected_level",
    )


def _normalise_release_cases(df: DataFrame, lookups: DataFrame) -> DataFrame:
    valid_df = df.selectExpr(
        "string(docket_id) as docket_id", "input", "output"
    ).dropna()
    deduplicated_cases = first_per_key(valid_df, ["docket_id"], ["output", "input"])
    return lookup_join(
        deduplicated_cases, get_latest_mapped_years(lookups), ["docket_id"]
    ).select(
        lit("release").alias("shape"),
        "docket_id",
        "case_year",
        coalesce(empty_as_null("lookup_status"), lit("missing")).alias("year_status"),
        col("input").alias("case_summary"),
        col("output").cast("string").alias("expected_level"),
    )


def normalise_cases(
    df: DataFrame, lookups: DataFrame, year: int | None = None
) -> DataFrame:
    """Convert a case table to a common schema. ``shape`` records the source schema, detected from the columns.

    Released cases get their year from the year map. Given a ``year``, cases of other or unknown years are dropped.
    """
    column_names = {name.lower() for name in df.columns}
    missing_strict_cols = [name for name in STRICT_COLUMNS if name not in column_names]
    missing_release_cols = [
        name for name in RELEASE_COLUMNS if name not in column_names
    ]
    if missing_strict_cols and missing_release_cols:
        raise SourceError(
            f"The case table fits neither layout: as strict cases it lacks {', '.join(missing_strict_cols)};"
            f" as a release it lacks {', '.join(missing_release_cols)}."
        )
    cases = (
        _normalise_release_cases(df, lookups)
        if missing_strict_cols
        else _normalise_strict_cases(df)
    )
    cases = cases.withColumns(
        {name: trim_whitespace(name) for name in ("case_summary", "expected_level")}
    )
    return cases if year is None else cases.filter(col("case_year") == year)


def load_strict_cases(tables: Tables, year: int | None = None) -> DataFrame:
    """Load the strict case table and apply ``normalise_cases``."""
    lookups = tables["docket_lookups"]
    return normalise_cases(filter_by_origin(lookups, "strict"), lookups, year)


def load_all_cases(tables: Tables, year: int | None = None) -> DataFrame:
    """Union the strict case table and the approved release after applying ``normalise_cases`` to each."""
    release = approved_release(tables["review_decisions"], tables["review_dataset"])
    return load_strict_cases(tables, year).unionByName(
        normalise_cases(release, tables["docket_lookups"], year)
    )


def evaluation_order() -> list[ColumnOrName]:
    """Return the sort keys for evaluating cases: year (nulls last), then docket."""
    return [asc_nulls_last("case_year"), "docket_id"]


def with_evaluation_position(cases: DataFrame) -> DataFrame:
    """Add ``position``, a row number partitioned by ``shape``, to the output of ``normalise_cases``."""
    return with_row_number(cases, ["shape"], evaluation_order()).select(
        "shape", "position", *cases.drop("shape").columns
    )


def get_labelled_cases(
    dataset: DataFrame, review_version: int = CURRENT_VERSION
) -> DataFrame:
    """Return each docket's case facts and ``expected_level`` for a review dataset version, regardless of approval."""
    valid_df = filter_valid_docket_ids(dataset.filter(version() == review_version))
    labelled_df = valid_df.dropna(
        subset=["input_case_facts_text", "ground_truth_offense_level"]
    )
    return get_latest_per_docket(labelled_df).selectExpr(
        "docket_id",
        "input_case_facts_text",
        "string(ground_truth_offense_level) as expected_level",
    )


def load_review_cases(
    tables: Tables, review_version: int = CURRENT_VERSION
) -> DataFrame:
    """Enrich ``get_labelled_cases`` output with the case year, that year's manual ``edition`` and prompt context.

    ``prompt_context`` holds only the acceptance flag, which cannot be inferred from the facts and leaks no level.
    """
    labelled_df = get_labelled_cases(
        tables["review_dataset"], validate_version(review_version)
    )
    editions_by_year = (
        editions(tables["source_files"])
        .filter("has_sentencing_export")
        .groupBy(col("source_year").alias("case_year"))
        .agg(F.min("edition").alias("edition"))
    )
    return lookup_join(
        with_resolved_year(labelled_df, tables["docket_lookups"]),
        editions_by_year,
        ["case_year"],
    ).select(
        *labelled_df.columns,
        "case_year",
        "year_status",
        FLAG,
        col("edition").isNotNull().alias("supported_year"),
        nvl2(FLAG, to_json(struct(FLAG)), lit("")).alias("prompt_context"),
        "edition",
    )


def select_cases(
    cases: DataFrame,
    dockets: Sequence[str] = (),
    limit: int | None = None,
    supported_years_only: bool = False,
) -> DataFrame:
    """Filter the output of ``load_review_cases`` and add ``requested_at``, each case's position in ``dockets``.

    Requested dockets must all exist, and override the limit. Unsupported years are dropped before the limit applies.
    """
    requested_ids = list(dict.fromkeys(docket.strip() for docket in dockets))
    if requested_ids:
        cases = cases.filter(col("docket_id").isin(*requested_ids))
        found_ids = {row.docket_id for row in cases.select("docket_id").collect()}
        if missing_ids := [
            docket for docket in requested_ids if docket not in found_ids
        ]:
            raise SourceError(
                f"The review dataset has no case for these dockets: {', '.join(missing_ids)}."
            )
    if supported_years_only:
        cases = cases.filter("supported_year")
    request_position = array_position(
        lit(requested_ids).cast("array<string>"), col("docket_id")
    )
    return apply_ordered_limit(
        cases, ["docket_id"], None if requested_ids else limit
    ).withColumn("requested_at", request_position)


def build_evaluation_records(cases: DataFrame) -> DataFrame:
    """Split the output of ``load_review_cases`` into model ``inputs`` and ground-truth ``expectations`` structs."""
    return cases.select(
        "docket_id",
        struct("input_case_facts_text", "case_year", "edition", "prompt_context").alias(
            "inputs"
        ),
        struct("expected_level").alias("expectations"),
    )
