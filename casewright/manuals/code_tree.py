"""Parse and chunk the tabular code list: chapters, sections and nested codes."""

from __future__ import annotations

from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    format_string,
    lit,
    size,
    struct,
    transform,
    trim,
    when,
)

from casewright.functions.arrays import empty_array
from casewright.functions.chunks import MAX_CHUNK_CHARS
from casewright.functions.text import concat_text, or_empty
from casewright.manuals import xml_trees
from casewright.manuals.chunking import PATH_SEPARATOR, with_chunk_metadata
from casewright.manuals.xml_trees import Node, element_text, flatten_tree

FILE_NAME = "tabular.xml"
DEFAULT_TITLE = "Code list"
CHAPTER_DEPTH = 0
SECTION_DEPTH = 1
TOP_CODE_DEPTH = 2

# XML tags of instructional notes, in output order.
NOTE_TAGS = (
    "includes",
    "inclusionTerm",
    "excludes1",
    "excludes2",
    "codeFirst",
    "useAdditionalCode",
    "codeAlso",
    "sevenChrNote",
)

_NODE_SCHEMA = (
    "kind: string, code: string, description: string, chapter: string, section: string,"
    " note_groups: array<struct<tag: string, notes: array<string>>>,"
    " ranges: array<struct<id: string, first: string, last: string>>"
)


def _parse_node(element: Element, parent: Node) -> Node:
    kind = element.tag
    description = element_text(element.find("desc"))
    note_groups = [group for group in element if group.tag in NOTE_TAGS]
    return {
        "kind": kind,
        "code": (
            (element.get("id") or None)
            if kind == "section"
            else element_text(element.find("name"))
        ),
        "description": description,
        "chapter": description if kind == "chapter" else parent["chapter"],
        "section": description if kind == "section" else parent.get("section"),
        "note_groups": [
            (group.tag, list(filter(None, map(element_text, group.iter("note")))))
            for group in note_groups
        ],
        "ranges": (
            [ref.attrib for ref in element.findall("sectionIndex/sectionRef")]
            if kind == "chapter"
            else []
        ),
    }


def _get_children(element: Element) -> list[Element]:
    return element.findall("section" if element.tag == "chapter" else "diag")


def _extract_nodes(root: Element) -> list[Node]:
    return flatten_tree(
        [(chapter, {}) for chapter in root.findall("chapter")],
        _get_children,
        _parse_node,
        label="code",
    )


def _parse_trees(files: DataFrame) -> DataFrame:
    return xml_trees.parse_trees(
        files,
        FILE_NAME,
        "introduction/introSection/title",
        _NODE_SCHEMA,
        _extract_nodes,
    )


def code_nodes(files: DataFrame) -> DataFrame:
    """Return one row per chapter, section and code in each edition, with its ``position`` in the file.

    ``notes`` lists the node's own notes ordered by tag, ``ancestors`` its ancestor codes from the chapter down, and
    ``ranges`` the code ranges in a chapter's section index. ``chapter`` and ``section`` hold the descriptions of
    the enclosing chapter and section.
    """

    def prefix_notes_with_tag(group: Column) -> Column:
        return transform(
            group["notes"], lambda note: concat_text(group["tag"], ": ", note)
        )

    def filter_groups_by_tag(tag: Column) -> Column:
        return F.filter("note_groups", lambda group: group["tag"] == tag)

    ordered_groups = flatten(transform(lit(list(NOTE_TAGS)), filter_groups_by_tag))
    notes = when(
        size("note_groups") > 0,
        flatten(transform(ordered_groups, prefix_notes_with_tag)),
    ).otherwise(empty_array())
    return xml_trees.explode_tree_nodes(_parse_trees(files)).withColumn("notes", notes)


def find_code_tree_errors(files: DataFrame) -> DataFrame:
    """Return the code lists that produce no nodes because they are unreadable or malformed."""
    return xml_trees.find_tree_errors(_parse_trees(files), FILE_NAME)


def _render_code(indent: str) -> Column:
    """Render a code's ``caption`` followed by one line per non-empty note group."""

    def format_note_group(group: Column) -> Column:
        return concat_text(
            indent, group["tag"], ": ", array_join(group["notes"], " | ")
        )

    non_empty_groups = F.filter("note_groups", lambda group: size(group["notes"]) > 0)
    return concat_ws(
        "\n", trim("caption"), transform(non_empty_groups, format_note_group)
    )


def code_chunks(nodes: DataFrame, max_chars: int = MAX_CHUNK_CHARS) -> DataFrame:
    """Build one search chunk per top-level code and its subcodes, or one per direct subcode if that is too long."""
    captioned_nodes = nodes.fillna(
        {"document_title": DEFAULT_TITLE, "chapter": "", "section": ""}
    )
    captioned_nodes = captioned_nodes.withColumn(
        "caption", concat_text(or_empty("code"), " ", or_empty("description"))
    )
    node = struct("document_title", "chapter", "section", "code", "caption")
    context = format_string(
        "Document: %s\nChapter: %s\nSection: %s",
        "top.document_title",
        "top.chapter",
        "top.section",
    )
    header = struct(
        context.alias("whole"),
        concat_text(context, "\nParent code: ", col("top.caption")).alias("cut"),
    )
    chunks = xml_trees.chunk_subtrees(
        captioned_nodes,
        TOP_CODE_DEPTH,
        node,
        _render_code(""),
        _render_code(" "),
        header,
        max_chars,
    )
    is_split = col("child").isNotNull()
    path_parts = [
        "top.chapter",
        "top.section",
        or_empty("top.code"),
        when(is_split, or_empty("child.code")),
    ]
    annotated_chunks = chunks.select(
        "edition",
        "position",
        "text",
        "top.document_title",
        concat_ws(PATH_SEPARATOR, trim("top.caption"), trim("child.caption")).alias(
            "chunk_title"
        ),
        concat_ws(PATH_SEPARATOR, *path_parts).alias("semantic_path"),
        coalesce("child", "top")["code"].alias("code"),
        concat_text(col("edition"), f"/{FILE_NAME}").alias("source_path"),
    )
    return with_chunk_metadata(annotated_chunks, "tabular")
