"""Resolve each docket's year and acceptance-of-responsibility flag from the lookup sources.

``docket_lookups`` is the union of three sources, tagged by ``origin``: the ``strict`` case table, a separate
``acceptance`` classification, and a ``year_map``. Any of them may be absent. They are reduced to one row per key
before joining, and conflicts are flagged rather than resolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, expr, split

from casewright.functions.arrays import empty_array
from casewright.functions.json_values import parse_json_list
from casewright.functions.text import has_text, filter_non_blank, trim_whitespace
from casewright.operators.keyed import first_per_key, salted_lookup_join

FLAG = "acceptance_of_responsibility"

# Aggregate that selects the smallest memo ID and its flag, preferring true on ties; nulls sort last in both.
_FIRST_MEMO = (
    "min_by(struct(memo, flag), struct(memo is null, memo, flag is null, not flag))"
)


def filter_valid_docket_ids(df: DataFrame) -> DataFrame:
    """Keep rows with a non-blank ``docket_id`` and trim it."""
    return df.filter(has_text("docket_id")).withColumn(
        "docket_id", trim_whitespace("docket_id")
    )


def filter_by_origin(lookups: DataFrame, origin: str) -> DataFrame:
    """Return the rows from one lookup source that have a valid ``docket_id``."""
    return filter_valid_docket_ids(lookups.filter(col("origin") == origin))


def get_latest_mapped_years(lookups: DataFrame) -> DataFrame:
    """Return each docket's latest ``case_year`` in the year map, with that row's ``lookup_status``."""
    year_map_df = filter_by_origin(lookups, "year_map").select(
        "docket_id", "case_year", "lookup_status"
    )
    return first_per_key(
        year_map_df, ["docket_id"], [desc("case_year"), desc("lookup_status")]
    )


def case_source(lookups: DataFrame) -> DataFrame:
    """Return the strict cases with ``charges``; a classification for the same docket and year overrides their flag."""
    join_keys = ["docket_id", "case_year"]
    sort_order = [desc(FLAG), asc_nulls_last("lookup_status")]
    classifications = first_per_key(
        filter_by_origin(lookups, "acceptance"), join_keys, sort_order
    ).selectExpr(
        *join_keys,
        f"{FLAG} as classified_flag",
        "lookup_status as classification_status",
    )
    raw_charges = col("charges_or_offense_json")
    charges = filter_non_blank(
        coalesce(
            parse_json_list(raw_charges, "string"),
            split(raw_charges, r"[\n,;|]"),
            empty_array(),
        )
    )
    return salted_lookup_join(
        filter_by_origin(lookups, "strict"), classifications, join_keys
    ).select(
        *join_keys,
        "government_sm_doc_id",
        coalesce("classified_flag", FLAG).alias(FLAG),
        "classification_status",
        charges.alias("charges"),
    )


def _aggregate_evidence_by_year(lookups: DataFrame) -> DataFrame:
    """Aggregate all three sources by docket and year in a single pass.

    ``memo`` and ``flag`` come from the first strict row, with the same flag override as ``case_source``. ``lowest``
    and ``highest`` are the min and max classification flags, which differ if and only if there is a conflict.
    """
    return (
        filter_valid_docket_ids(lookups)
        .selectExpr(
            "docket_id",
            "case_year",
            "origin",
            "government_sm_doc_id as memo",
            f"{FLAG} as flag",
        )
        .groupBy("docket_id", "case_year")
        .agg(
            expr(f"{_FIRST_MEMO} filter (where origin = 'strict') as own"),
            expr("bool_or(origin = 'year_map') as is_mapped"),
            expr("min(flag) filter (where origin = 'acceptance') as lowest"),
            expr("max(flag) filter (where origin = 'acceptance') as highest"),
        )
        .selectExpr(
            "*",
            "own is not null as is_strict",
            "own.memo",
            "coalesce(if(case_year is not null, highest, null), own.flag) as flag",
        )
    )


def _aggregate_evidence_by_docket(lookups: DataFrame) -> DataFrame:
    """Return each docket's latest ``strict`` and ``mapped`` years and its ``first`` memo.

    The min and max classification flags are included for both years and for the docket overall.
    """
    year_struct = "struct(case_year, lowest, highest)"
    return (
        _aggregate_evidence_by_year(lookups)
        .groupBy("docket_id")
        .agg(
            expr("count(case_year) filter (where is_strict) as strict_years"),
            expr(f"max({year_struct}) filter (where is_strict) as strict"),
            expr(
                f"max({year_struct}) filter (where is_mapped and case_year is not null) as mapped"
            ),
            expr(f"{_FIRST_MEMO} filter (where is_strict) as first"),
            expr("struct(min(lowest) as lowest, max(highest) as highest) as of_docket"),
        )
    )


def with_resolved_year(dockets: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add the year and the acceptance flag, each with a status, to a DataFrame with one row per trimmed ``docket_id``.

    The flag comes from the case source, falling back to the classifications for the case's year, then to all of the
    docket's classifications.
    """
    resolved_df = dockets.join(
        _aggregate_evidence_by_docket(lookups), "docket_id", "left"
    ).selectExpr(
        *dockets.columns,
        """case when strict_years = 1 then 'matched' when strict is not null then 'ambiguous'
                when mapped is not null then 'mapped' else 'missing' end as year_status""",
        "case when strict_years = 1 then strict when strict is null then mapped end as of_year",
        "if(strict_years = 1, first, null) as first",
        "of_docket",
    )
    return resolved_df.selectExpr(
        *dockets.columns,
        "year_status",
        "of_year.case_year",
        "first.memo as government_sm_doc_id",
        """case when first.flag is not null then 'case_source'
                when of_year.lowest = of_year.highest then 'acceptance_table_exact_year'
                when of_year.lowest != of_year.highest then 'acceptance_table_exact_year_conflict'
                when of_docket.lowest = of_docket.highest then 'acceptance_table_unique_docket'
                when of_docket.lowest != of_docket.highest then 'acceptance_table_conflict'
                else 'missing' end as acceptance_status""",
        f"""case when first.flag is not null then first.flag
                 when of_year.lowest = of_year.highest then of_year.lowest
                 when of_docket.lowest = of_docket.highest then of_docket.lowest end as {FLAG}""",
    )
