"""Queries that compute results for the lookup calls logged in a data directory. ``jobs.answer_lookups`` writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewright.lookups import routes
from casewright.lookups.tools import answer
from casewright.manuals.catalogues import Catalogues
from casewright.sources.layouts import TABLE_SCHEMAS
from casewright.sources.logs import get_distinct_calls
from casewright.sources.tables import Tables


def _answer_logged_calls(spark: SparkSession, data_dir: str, *tools: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return answer(
        tools[0],
        get_distinct_calls(tables["service_calls"], *tools),
        Catalogues(tables["source_files"]),
    )


def term_heading_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paginated main terms from the term index, filtered by letter and prefix."""
    return _answer_logged_calls(spark, data_dir, "list_terms")


def term_subtree_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested main terms with their children and coded descendants."""
    return _answer_logged_calls(spark, data_dir, "open_term")


def code_chapter_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code list's chapters, optionally filtered by code family."""
    return _answer_logged_calls(spark, data_dir, "list_chapters")


def code_group_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested chapters and blocks of the code list."""
    return _answer_logged_calls(spark, data_dir, "open_chapter", "open_block")


def code_entry_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested codes, or suggestions when a code does not exist."""
    return _answer_logged_calls(spark, data_dir, "open_code")


def coding_guideline_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coding guidelines' table of contents entries, filtered by title prefix."""
    return _answer_logged_calls(spark, data_dir, "list_guidelines")


def coding_guideline_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested sections of the coding guidelines."""
    return _answer_logged_calls(spark, data_dir, "open_guideline")


def statute_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested chapters and sections of the statute book."""
    return _answer_logged_calls(spark, data_dir, "open_statute")


def statute_guideline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guideline sections that apply to each requested statute."""
    return _answer_logged_calls(spark, data_dir, "find_statute")


def sentencing_section_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested sections of the sentencing manual."""
    return _answer_logged_calls(spark, data_dir, "open_section")


def sentencing_subheading_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested subheadings from the sentencing manual's table of contents."""
    return _answer_logged_calls(spark, data_dir, "open_subheading")


def citation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guideline section cited in each free-text request, with an excerpt."""
    return _answer_logged_calls(spark, data_dir, "cite")


def guideline_reference_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of cross-references between guideline sections."""
    return routes.cross_reference_closure(
        Catalogues(Tables(spark, data_dir)["source_files"])["sentencing_sections"]
    )


def statute_guideline_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each statute section to its guideline sections, or report which lookup failed."""
    catalogues = Catalogues(Tables(spark, data_dir)["source_files"])
    return routes.link_statutes_to_guidelines(
        *catalogues.all_of("statute_sections", "statute_index", "sentencing_sections")
    )


def _answer_listing_calls(
    spark: SparkSession, data_dir: str, logged_tool: str, tool: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    calls = get_distinct_calls(tables["browse_calls"], logged_tool).to(
        TABLE_SCHEMAS["service_calls"].schema
    )
    return answer(tool, calls, Catalogues(tables["source_files"]))


def statute_chapter_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chapters of the statute book requested by each listing call."""
    return _answer_listing_calls(
        spark, data_dir, "list_statute_chapters", "list_statute_chapters"
    )


def sentencing_contents_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentencing manual's table of contents for each listing call, with lookup ids."""
    return _answer_listing_calls(
        spark, data_dir, "list_sentencing_contents", "list_contents"
    )
