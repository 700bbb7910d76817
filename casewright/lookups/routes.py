"""Multi-hop lookups across the manuals, where each result is the input to the next lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode_outer,
    flatten,
    lit,
    regexp_extract_all,
    substring_index,
    when,
)

from casewright.functions.text import concat_text, or_empty
from casewright.lookups.sentencing import (
    SECTION_IDENTIFIER_FIELDS,
    with_matched_section,
)
from casewright.lookups.statutes import with_statute_matches
from casewright.manuals.sentencing import GUIDELINE_MENTION_PATTERN
from casewright.manuals.sentencing_contents import APPENDIX_TITLE
from casewright.operators.graph import shortest_path_lengths
from casewright.plans.lineage import checkpoint_frame


def cross_reference_closure(sentencing_sections: DataFrame) -> DataFrame:
    """Return all sections reachable from each section through cross-references, with the minimum number of ``hops``."""
    # The last section's text includes the appendix. Strip it so its citations are not attributed to that section.
    section_text = substring_index(
        concat_text("\n", col("text"), "\n"), f"\n{APPENDIX_TITLE}\n", 1
    )
    mentions = array_distinct(
        regexp_extract_all(section_text, lit(GUIDELINE_MENTION_PATTERN), 0)
    )
    sections = checkpoint_frame(
        sentencing_sections.select(
            "edition",
            "position",
            *SECTION_IDENTIFIER_FIELDS,
            mentions.alias("mentions"),
        )
    )
    references = sections.selectExpr(
        "edition", "citation as source", "explode(mentions) as mention"
    )
    resolved = with_matched_section(references, sections, col("mention"), ["citation"])
    edges = resolved.selectExpr("edition", "source", "section.citation as target")
    return shortest_path_lengths(edges, "edition").withColumnsRenamed(
        {"source": "citation", "target": "reached_citation"}
    )


def link_statutes_to_guidelines(
    statute_sections: DataFrame,
    statute_index: DataFrame,
    sentencing_sections: DataFrame,
) -> DataFrame:
    """Join each statute section to its guideline sections through the statute index.

    ``status`` is ``linked``, ``no_entry`` (no match in the index) or ``no_section`` (guideline section not found).
    """
    requests = statute_sections.dropna(subset="citation").selectExpr(
        "edition", "position", "citation as argument"
    )
    guideline = col("guideline")
    heading = col("section.section_heading")
    statute_guidelines = with_statute_matches(
        checkpoint_frame(requests), statute_index
    ).withColumn(
        "guideline",
        explode_outer(array_distinct(flatten("entries.guideline_sections"))),
    )
    return with_matched_section(
        statute_guidelines, sentencing_sections, guideline, ["section_heading"]
    ).select(
        "edition",
        "position",
        or_empty(guideline).alias("guideline_section"),
        col("argument").alias("citation"),
        when(guideline.isNull(), "no_entry")
        .when(heading.isNull(), "no_section")
        .otherwise("linked")
        .alias("status"),
        heading.alias("guideline_heading"),
    )
