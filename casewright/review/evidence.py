"""Verify the excerpts quoted in artifacts against their dockets' documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    contains,
    explode,
    lit,
    lower,
    posexplode,
    transform,
)

from casewright.dockets.files import (
    document_id,
    filter_docket_exports,
    with_export_contents,
)
from casewright.functions import ColumnOrName
from casewright.functions.json_values import list_at, text_at
from casewright.functions.text import (
    collapse_whitespace,
    empty_as_null,
    concat_text,
    trim_whitespace,
)
from casewright.operators.keyed import salted_lookup_join
from casewright.plans.lineage import checkpoint_frame
from casewright.review.artifacts import FACTS, STEPS


def _normalize_text(text: ColumnOrName) -> Column:
    return lower(collapse_whitespace(text))


def _extract_quotes(latest_artifacts: DataFrame) -> DataFrame:
    """Return one row per fact (as step 0) or step evidence item, with the document it ``cites`` and its ``excerpt``."""
    step_evidence = transform(
        list_at("artifact", STEPS), lambda step: list_at(step, "$.sentencing_evidence")
    )
    items_by_step = posexplode(
        concat(array(list_at("artifact", FACTS)), step_evidence)
    ).alias("step_number", "items")
    items = latest_artifacts.select(
        "docket_id", "review_version", items_by_step
    ).selectExpr("*", "posexplode(items) as (index, item)")
    return items.select(
        "docket_id",
        "review_version",
        "step_number",
        (col("index") + 1).alias("item_number"),
        trim_whitespace(text_at("item", "$.source_document")).alias("cites"),
        empty_as_null(_normalize_text(text_at("item", "$.evidence_excerpt"))).alias(
            "excerpt"
        ),
    )


def _prepare_documents(files: DataFrame) -> DataFrame:
    """Return one row per readable document, with the ``names`` it can be cited by and its normalized ``text``."""
    citation_names = array(document_id(), concat_text(document_id(), ".pdf"))
    readable_exports = with_export_contents(filter_docket_exports(files)).filter(
        "readable"
    )
    documents = readable_exports.select(
        "docket_id",
        "file_path",
        citation_names.alias("names"),
        _normalize_text("text").alias("text"),
    )
    return documents.dropDuplicates(["file_path"])


def verify_evidence(latest_artifacts: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ``status`` of each quoted excerpt and the minimum ``file_path`` that contains it.

    The status is no_excerpt, found (in a cited document), found_elsewhere, unknown_document or not_found. Case and
    whitespace are normalized. A docket's distinct excerpts are matched to its documents with a salted join, so the
    documents stay distributed across tasks however many a docket has.
    """
    quotes = checkpoint_frame(_extract_quotes(latest_artifacts))
    documents = checkpoint_frame(_prepare_documents(files))
    excerpts = quotes.select("docket_id", "excerpt").dropna().distinct()
    matches = salted_lookup_join(documents, excerpts, ["docket_id"], "inner").filter(
        contains("text", "excerpt")
    )
    # A null name acts as a wildcard for any document in the docket.
    matches = matches.withColumn(
        "cites", explode(array_append("names", lit(None).cast("string")))
    )
    match_paths = checkpoint_frame(
        matches.groupBy("docket_id", "excerpt", "cites").agg(
            F.min("file_path").alias("cited_path")
        )
    )
    fallback_paths = match_paths.filter("cites is null").selectExpr(
        "docket_id", "excerpt", "cited_path as any_path"
    )
    known_names = documents.selectExpr(
        "docket_id", "explode(names) as cites", "true as is_known"
    ).distinct()
    return (
        quotes.join(match_paths, ["docket_id", "excerpt", "cites"], "left")
        .join(fallback_paths, ["docket_id", "excerpt"], "left")
        .join(known_names, ["docket_id", "cites"], "left")
        .selectExpr(
            "docket_id",
            "review_version",
            "step_number",
            "item_number",
            """case when excerpt is null then 'no_excerpt' when cited_path is not null then 'found'
                    when any_path is not null then 'found_elsewhere' when is_known then 'not_found'
                    else 'unknown_document' end as status""",
            "coalesce(cited_path, any_path) as file_path",
        )
    )
