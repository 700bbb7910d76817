"""Flatten arbitrarily nested XML, which no Spark schema can describe, into rows and render its subtrees as text."""

import re
from collections.abc import Callable, Iterable
from typing import Any
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    get,
    inline,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from casewright.functions.arrays import collect_ordered, paginate
from casewright.functions.text import (
    WHITESPACE_RULES,
    WHITE_SPACE,
    normalise_whitespace,
)
from casewright.manuals.editions import get_edition_file
from casewright.operators.frames import with_columns_evaluated_once
from casewright.session import use_small_batches

_NEEDS_CLEANUP_PATTERN = re.compile(
    "|".join(pattern for pattern, _ in WHITESPACE_RULES)
)
_BASE_NODE_SCHEMA = "lineage: array<int>, ancestors: array<string>, children: array<struct<label: string, child_count: int>>"

Node = dict[str, Any]


def element_text(element: Element | None) -> str | None:
    """Return an element's text, including inline elements, with whitespace normalised, or None if it has none."""
    if element is None:
        return None
    if len(element):
        text = " ".join(
            filter(
                None, (fragment.strip(WHITE_SPACE) for fragment in element.itertext())
            )
        )
    else:
        text = (element.text or "").strip(WHITE_SPACE)
    if _NEEDS_CLEANUP_PATTERN.search(text):
        for pattern, replacement in WHITESPACE_RULES:
            text = re.sub(pattern, replacement, text)
    return text or None


def flatten_tree(
    roots: Iterable[tuple[Element, Node]],
    get_children: Callable[[Element], list[Element]],
    extract_fields: Callable[[Element, Node], Node],
    label: str,
) -> list[Node]:
    """Flatten ``roots`` and their descendants into a list of nodes in document order, with hierarchy metadata.

    ``extract_fields`` builds a node's fields from its element and its parent's fields. Each root is paired with the
    fields to use in place of a parent's. ``label`` is the field that identifies a node in the ``ancestors`` and
    ``children`` of other nodes.
    """
    nodes: list[Node] = []
    stack = [
        (element, {**fields, "lineage": [], "children": []}, [])
        for element, fields in roots
    ][::-1]
    while stack:
        element, parent, ancestors = stack.pop()
        node, child_elements = extract_fields(element, parent), get_children(element)
        nodes.append(node)
        node.update(
            lineage=[*parent["lineage"], len(nodes)], ancestors=ancestors, children=[]
        )
        parent["children"].append((node[label], len(child_elements)))
        stack += [
            (child, node, [*ancestors, node[label]])
            for child in reversed(child_elements)
        ]
    return nodes


def parse_trees(
    files_df: DataFrame,
    file_name: str,
    title_path: str,
    node_schema: str,
    extract_nodes: Callable[[Element], list[Node]],
) -> DataFrame:
    """Parse each edition's XML file ``file_name`` into a ``tree`` with ``title`` and ``nodes``, or a parse ``error``."""
    use_small_batches(files_df.sparkSession)
    tree_type = StructType.fromDDL(
        f"title string, nodes array<struct<{_BASE_NODE_SCHEMA}, {node_schema}>>, error string"
    )
    arrow_type = to_arrow_type(tree_type)

    def parse_document(content: str | None) -> dict[str, Any]:
        try:
            root = ElementTree.fromstring(content or "")
        except (ElementTree.ParseError, ValueError) as error:
            return {"error": str(error)}
        return {
            "title": element_text(root.find(title_path)),
            "nodes": extract_nodes(root),
        }

    def parse(contents: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([parse_document(content.as_py())], arrow_type)
                for content in contents
            ]
        )

    # Marked nondeterministic only so that filtering on the result cannot make Spark parse a file twice.
    parse_udf = arrow_udf(parse, tree_type).asNondeterministic()
    return get_edition_file(files_df, file_name).select(
        "edition", parse_udf("content").alias("tree")
    )


def explode_tree_nodes(trees_df: DataFrame) -> DataFrame:
    """Explode ``parse_trees`` output to one row per node. ``lineage`` lists the positions from the root to the node."""
    return trees_df.selectExpr(
        "edition", "tree.title as document_title", "inline(tree.nodes)"
    ).selectExpr(
        "*",
        "element_at(lineage, -1) as position",
        "try_element_at(lineage, -2) as parent_position",
        "size(lineage) - 1 as depth",
        "size(children) as child_count",
    )


def find_tree_errors(trees_df: DataFrame, file_name: str) -> DataFrame:
    """Return the ``edition``, ``path`` and ``fault`` of each file that ``parse_trees`` failed to parse."""
    return trees_df.where(col("tree.error").isNotNull()).select(
        "edition",
        concat_ws("/", "edition", lit(file_name)).alias("path"),
        lit("malformed_xml").alias("fault"),
    )


def chunk_subtrees(
    nodes_df: DataFrame,
    root_depth: int,
    node: Column,
    lead_text: Column,
    line_text: Column,
    header: Column,
    max_chars: int,
) -> DataFrame:
    """Render each subtree at ``root_depth`` as one chunk, or as one chunk per child if it exceeds ``max_chars``.

    A node renders as ``lead_text`` when it starts a chunk and as ``line_text`` otherwise. Output rows contain
    ``position``, ``text``, and the ``node`` values of the subtree root (``top``) and, for split subtrees only, of the
    ``child``. ``header`` is evaluated against ``top`` and is a struct of the headers for an unsplit (``whole``) and a
    split (``cut``) subtree.
    """
    lead_struct = struct("position", node.alias("node"), lead_text.alias("lead"))
    subtrees_df = (
        nodes_df.where(col("depth") >= root_depth)
        .groupBy("edition", col("lineage")[root_depth].alias("start"))
        .agg(
            collect_ordered(
                lead_struct, "position", where=col("depth") <= root_depth + 1
            ).alias("openers"),
            collect_ordered(line_text, "position").alias("lines"),
        )
        .selectExpr(
            "*",
            "openers[0].node as top",
            "slice(openers, 2, size(openers)) as branches",
        )
    )

    def chunk(first_node: Column, end_position: Column | None, is_cut: bool) -> Column:
        # A subtree's nodes have consecutive positions, so it maps to a contiguous slice of the top node's lines.
        position = first_node["position"]
        body = paginate(
            "lines",
            position - col("start") + 1,
            None if end_position is None else end_position - position - 1,
        )
        text = normalise_whitespace(
            concat_ws(
                "\n",
                header["cut" if is_cut else "whole"],
                lit(""),
                first_node["lead"],
                body,
            )
        )
        child = when(lit(is_cut), first_node["node"])
        return struct(
            position.alias("position"), text.alias("text"), child.alias("child")
        )

    def build_branch_chunk(branch: Column, index: Column) -> Column:
        return chunk(branch, get("branches", index + 1)["position"], is_cut=True)

    rendered_df = with_columns_evaluated_once(
        subtrees_df, whole=chunk(col("openers")[0], None, is_cut=False)
    )
    should_split = (length("whole.text") > max_chars) & (size("branches") > 0)
    chunks = when(should_split, transform("branches", build_branch_chunk)).otherwise(
        array("whole")
    )
    return rendered_df.select("edition", "top", inline(chunks))
