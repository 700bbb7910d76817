"""Parse the alphabetic term index: main terms grouped by letter, their subterms and cross-references."""

from __future__ import annotations

from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    lower,
    struct,
    substring_index,
    upper,
    when,
)

from casewright.functions.chunks import MAX_CHUNK_CHARS
from casewright.functions.text import empty_as_null, concat_text, label, trim_whitespace
from casewright.manuals import xml_trees
from casewright.manuals.chunking import PATH_SEPARATOR, with_chunk_metadata
from casewright.manuals.xml_trees import Node, element_text, flatten_tree
from casewright.operators.graph import resolve_chains
from casewright.operators.keyed import lookup_join
from casewright.plans.lineage import checkpoint_frame

FILE_NAME = "index.xml"
DEFAULT_TITLE = "Term index"

_NODE_SCHEMA = (
    "letter_title: string, title: string, code: string, see: string, see_also: string"
)
_NO_SUCH_TERM = -1


def _parse_node(term: Element, parent: Node) -> Node:
    return {
        "letter_title": parent["letter_title"],
        "title": element_text(term.find("title")),
        "code": element_text(term.find("code")),
        "see": element_text(term.find("see")),
        "see_also": element_text(term.find("seeAlso")),
    }


def _extract_nodes(root: Element) -> list[Node]:
    letters = [
        (letter, {"letter_title": element_text(letter.find("title"))})
        for letter in root.findall("letter")
    ]
    main_terms = [
        (term, fields)
        for letter, fields in letters
        for term in letter.findall("mainTerm")
    ]
    return flatten_tree(
        main_terms, lambda term: term.findall("term"), _parse_node, label="title"
    )


def _parse_trees(files: DataFrame) -> DataFrame:
    return xml_trees.parse_trees(
        files, FILE_NAME, "title", _NODE_SCHEMA, _extract_nodes
    )


def term_nodes(files: DataFrame) -> DataFrame:
    """Return one row per main term (depth 0) or subterm in each edition, with its ``position`` and ``term_path``."""
    return xml_trees.explode_tree_nodes(_parse_trees(files)).withColumns(
        {
            "letter": upper("letter_title"),
            "term_path": concat_ws(PATH_SEPARATOR, "ancestors", "title"),
        }
    )


def find_term_index_errors(files: DataFrame) -> DataFrame:
    """Return the term index files that are unreadable or malformed and therefore produce no nodes."""
    return xml_trees.find_tree_errors(_parse_trees(files), FILE_NAME)


def term_chunks(nodes: DataFrame, max_chars: int = MAX_CHUNK_CHARS) -> DataFrame:
    """Build one search chunk per main term and its subterms, or one per direct subterm if it exceeds ``max_chars``."""
    filled_nodes = nodes.fillna(
        {"document_title": DEFAULT_TITLE, "letter_title": "", "title": ""}
    )
    references = concat_ws(
        ", ",
        *(concat_text(f"{name}=", col(name)) for name in ("code", "see", "see_also")),
    )
    line = trim_whitespace(
        concat_ws(" ", "title", concat_text("(", empty_as_null(references), ")"))
    )
    header_text = format_string(
        "Document: %s\nLetter: %s\nMain term: %s",
        "top.document_title",
        "top.letter_title",
        "top.title",
    )
    header = struct(header_text.alias("whole"), header_text.alias("cut"))
    node_fields = struct("document_title", "letter_title", "title", "code")
    chunks = xml_trees.chunk_subtrees(
        filled_nodes, 0, node_fields, line, line, header, max_chars
    ).select(
        "edition",
        "position",
        "text",
        "top.document_title",
        concat_ws(PATH_SEPARATOR, "top.title", "child.title").alias("chunk_title"),
        concat_ws(PATH_SEPARATOR, "top.letter_title", "top.title", "child.title").alias(
            "semantic_path"
        ),
        coalesce("child.code", "top.code").alias("code"),
        concat_text(col("edition"), f"/{FILE_NAME}").alias("source_path"),
    )
    return with_chunk_metadata(chunks, "index")


def resolve_see_references(nodes: DataFrame) -> DataFrame:
    """Follow each "see" chain to a main term with no "see", reporting ``resolved``, ``dangling`` or ``loop``.

    A reference targets the first main term whose title matches the text before any comma, ignoring case.
    """
    is_main = col("depth") == 0
    has_see = col("see").isNotNull()
    terms = checkpoint_frame(
        nodes.filter(is_main | has_see).select(
            "edition", "position", "depth", "title", "code", "see"
        )
    )
    title_lookup = (
        terms.filter(is_main)
        .groupBy("edition", lower("title").alias("name"))
        .agg(F.min("position").alias("next"))
    )
    references = terms.filter(has_see).withColumn(
        "name", label(substring_index("see", ",", 1))
    )
    edges = lookup_join(references, title_lookup, ["edition", "name"]).select(
        "edition",
        col("position").alias("node"),
        coalesce("next", lit(_NO_SUCH_TERM)).alias("next"),
    )
    targets = terms.select("edition", col("position").alias("end"), "title", "code")
    chain_end = col("end")
    is_resolved = chain_end != _NO_SUCH_TERM
    return lookup_join(
        resolve_chains(edges, "edition"), targets, ["edition", "end"]
    ).select(
        "edition",
        col("node").alias("position"),
        when(is_resolved, "resolved")
        .when(chain_end.isNull(), "loop")
        .otherwise("dangling")
        .alias("status"),
        when(is_resolved, col("hops").cast("int")).alias("hops"),
        when(is_resolved, chain_end).alias("target_position"),
        col("title").alias("target_title"),
        col("code").alias("target_code"),
    )
