"""Reading published releases back: ``releases/<batch>/approved.csv`` and the year map beside it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    col,
    concat,
    desc,
    explode,
    expr,
    flatten,
    from_json,
    get,
    lit,
    ltrim,
    map_keys,
    nvl2,
    size,
    transform,
    try_element_at,
    when,
)

from casewright.functions.arrays import let, paginate
from casewright.functions.delimited import parse_delimited_records
from casewright.functions.json_values import parse_json_list
from casewright.functions.text import extract_or_null, split_lines
from casewright.operators.frames import union_by_name, with_columns_evaluated_once
from casewright.operators.keyed import first_per_key
from casewright.review.store import CURRENT_VERSION

# Accepted file names and historical column aliases for a batch's two file types, in order of preference.
FILE_NAMES = {
    "release": ("approved.csv",),
    "year_map": ("years.csv", "years.tsv", "years.json"),
}
COLUMN_ALIASES = {
    "release": {
        "docket_id": ("docket_id",),
        "input": ("input", "input_case_facts_text"),
        "output": ("output", "ground_truth_offense_level"),
    },
    "year_map": {
        "docket_id": ("docket_id",),
        "year": ("sentencing_year", "guideline_year", "year"),
    },
}
STATUS_COLUMN_ALIASES = ("year_lookup_status", "lookup_status", "source")
DEFAULT_STATUS = "local_csv"


def _parse_json_records(text: Column) -> Column:
    """Parse a JSON array of objects into records, preceded by a header containing all their keys."""

    def to_records(objects: Column) -> Column:
        def build_rows(header: Column) -> Column:
            records = transform(
                objects, lambda obj: transform(header, lambda key: obj[key])
            )
            return concat(array(header), records)

        return let(
            array_distinct(flatten(transform(objects, lambda obj: map_keys(obj)))),
            build_rows,
        )

    objects = array_compact(from_json(text, "array<map<string, string>>"))
    return when(parse_json_list(text).isNotNull(), let(objects, to_records))


def _read_batch_files(files: DataFrame, file_type: str) -> DataFrame:
    """Parse each batch's preferred readable file of the given type into a lowercase ``header`` and ``records``."""
    name = col("name")
    text = ltrim("content", lit("\N{BYTE ORDER MARK}"))
    candidates = (
        files.filter("startswith(file_path, 'releases/') and content is not null")
        .selectExpr("split(file_path, '/', 3) as parts", "content")
        .selectExpr("parts[1] as batch", "get(parts, 2) as name", "content")
        .filter(name.isin(*FILE_NAMES[file_type]))
    )
    selected_files = first_per_key(
        candidates, ["batch"], [array_position(lit(list(FILE_NAMES[file_type])), name)]
    )
    records = parse_delimited_records(text, ",")
    if file_type == "year_map":
        tsv_branch = when(name.endswith(".tsv"), parse_delimited_records(text, "\t"))
        records = tsv_branch.when(
            name.endswith(".json"), _parse_json_records(text)
        ).otherwise(records)
    return with_columns_evaluated_once(selected_files, lines=records).select(
        "batch",
        expr("transform(get(lines, 0), name -> lower(name)) as header"),
        paginate("lines", 1).alias("records"),
    )


def _place(aliases: tuple[str, ...]) -> Column:
    """Return the 1-based header position of the first matching alias, or null if none match."""
    return get(
        array_remove(array(*(array_position("header", name) for name in aliases)), 0), 0
    ).cast("int")


def _extract_fields(
    files: DataFrame, file_type: str, **extra_aliases: tuple[str, ...]
) -> DataFrame:
    """Return one row per record, with a string column and a ``<field>_place`` position for each known field."""
    aliases = COLUMN_ALIASES[file_type] | extra_aliases
    with_positions = with_columns_evaluated_once(
        _read_batch_files(files, file_type),
        **{f"{name}_place": _place(aliases[name]) for name in aliases},
    )
    records = with_positions.withColumn("record", explode("records"))
    return records.withColumns(
        {name: try_element_at("record", f"{name}_place") for name in aliases}
    )


def _parse_integer(name: str, integer_type: str) -> Column:
    return (
        extract_or_null(name, r"^\s*([+-]?[0-9]+)\s*\z")
        .try_cast(integer_type)
        .alias(name)
    )


def read_released_cases(files: DataFrame) -> DataFrame:
    """Read ``input`` and ``output``, deduplicated by batch and docket."""
    cases = _extract_fields(files, "release").select(
        "batch",
        _parse_integer("docket_id", "bigint"),
        "input",
        _parse_integer("output", "int"),
    )
    return first_per_key(cases.dropna(), ["batch", "docket_id"], ["output", "input"])


def read_released_years(files: DataFrame) -> DataFrame:
    """Read ``guideline_year`` and ``year_lookup_status``, deduplicated by batch and docket."""
    years = _extract_fields(files, "year_map", status=STATUS_COLUMN_ALIASES).select(
        "batch",
        _parse_integer("docket_id", "bigint"),
        _parse_integer("year", "int").alias("guideline_year"),
        nvl2("status_place", "status", lit(DEFAULT_STATUS)).alias("year_lookup_status"),
    )
    valid_years = years.dropna(subset=["docket_id", "guideline_year"])
    return first_per_key(
        valid_years,
        ["batch", "docket_id"],
        [desc("guideline_year"), desc("year_lookup_status")],
    )


def build_review_view(cases: DataFrame, years: DataFrame) -> DataFrame:
    """Map the released cases that have a guideline year to the review dataset's columns."""
    return cases.join(years, ["batch", "docket_id"]).select(
        "batch",
        "docket_id",
        "guideline_year",
        "year_lookup_status",
        col("input").alias("input_case_facts_text"),
        size(split_lines("input")).alias("input_case_fact_count"),
        col("output").alias("ground_truth_offense_level"),
        lit("approved_release").alias("queue_label"),
        lit(CURRENT_VERSION).alias("review_version"),
    )


def batch_faults(files: DataFrame) -> DataFrame:
    """Return each ``fault`` that excludes a batch from the view, with the affected ``file`` (release or year_map)."""
    batches = (
        files.filter("file_path like 'releases/%/%'")
        .selectExpr("split_part(file_path, '/', 2) as batch")
        .distinct()
    )

    def find_faults(file_type: str) -> DataFrame:
        column_faults = [
            when(_place(aliases).isNull(), f"no_column_{name}")
            for name, aliases in COLUMN_ALIASES[file_type].items()
        ]
        faults = nvl2(
            "header", array_compact(array(*column_faults)), lit(["no_readable_file"])
        )
        batch_files = batches.join(_read_batch_files(files, file_type), "batch", "left")
        return batch_files.select(
            "batch", lit(file_type).alias("file"), explode(faults).alias("fault")
        )

    return union_by_name(map(find_faults, FILE_NAMES))


def register_release_views(files: DataFrame) -> dict[str, DataFrame]:
    """Register and return temporary views of the releases, so evaluators can run without a review store.

    ``release_review_dataset`` substitutes for the ``review_dataset`` table and ``release_case_source`` for
    ``docket_lookups``.
    """
    cases = read_released_cases(files)
    years = read_released_years(files)
    approval = {
        "approved": True,
        "review_decision": "approved",
        "docket_support_status": "supported",
    }
    dataset = build_review_view(cases, years).withColumns(
        {name: lit(value) for name, value in approval.items()}
    )
    case_source = dataset.selectExpr(
        "docket_id",
        "'strict' as origin",
        "guideline_year as case_year",
        "input_case_facts_text as case_facts_summary",
        "string(ground_truth_offense_level) as offense_level_total",
    )
    views = {
        "release_cases": cases,
        "release_year_map": years,
        "release_review_dataset": dataset,
        "release_case_source": case_source,
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views
