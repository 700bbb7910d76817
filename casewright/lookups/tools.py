"""Registry of lookups, keyed by the tool names that callers and agents use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from casewright.lookups import codes, guidelines, sentencing, statutes, terms
from casewright.manuals.catalogues import Catalogues

Lookup = tuple[Callable[..., DataFrame], tuple[str, ...]]

# Maps each tool name to its handler and the catalogues it reads.
CODING_TOOLS: dict[str, Lookup] = {
    "list_terms": (terms.list_terms, ("term_nodes",)),
    "open_term": (terms.open_term, ("term_nodes",)),
    "list_chapters": (codes.list_chapters, ("code_nodes",)),
    "open_chapter": (codes.open_group, ("code_nodes",)),
    "open_block": (codes.open_group, ("code_nodes",)),
    "open_code": (codes.open_code, ("code_nodes",)),
    "list_guidelines": (guidelines.list_guidelines, ("coding_contents",)),
    "open_guideline": (guidelines.open_guideline, ("coding_slices",)),
}
LEGAL_TOOLS: dict[str, Lookup] = {
    "list_statute_chapters": (statutes.list_statute_chapters, ("statute_chapters",)),
    "open_statute": (statutes.open_statute, ("statute_chapters", "statute_sections")),
    "find_statute": (statutes.find_statute, ("statute_index",)),
    "list_contents": (sentencing.list_contents, ("sentencing_contents",)),
    "open_subheading": (
        sentencing.open_subheading,
        ("sentencing_contents", "sentencing_sections"),
    ),
    "open_section": (sentencing.open_section, ("sentencing_sections",)),
    "cite": (sentencing.cite, ("sentencing_sections",)),
}
TOOLS = CODING_TOOLS | LEGAL_TOOLS

CALL_COLUMNS = ("call_id", "tool", "edition", "argument", "start_index", "max_rows")


def answer(tool: str, calls: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Run a tool's handler on already deduplicated calls and return the results."""
    handler, catalogue_names = TOOLS[tool]
    return handler(calls.select(*CALL_COLUMNS), *catalogues.all_of(*catalogue_names))
