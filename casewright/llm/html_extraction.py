"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Articles have many characters per tag and few of them in links; menus have the opposite. Every DOM node is scored by
this link-adjusted density, and the container with the highest sum of child densities is the main content node. The
minimum density on the path from that node to the body is the page's threshold, and every region that meets it is kept.

Density cannot distinguish an article from other prose, such as reader comments. Known boilerplate therefore counts
towards the densities, but is excluded from the density sums and is never selected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from casewright.llm.html_furniture import furniture
from casewright.llm.html_tree import BLOCK_TAGS, CONTAINER_TAGS, Node, parse
from casewright.llm.tasks import slice_texts_by_bytes

# Within the main content, these elements are dropped if they are mostly links and do not exceed the density threshold.
_LIST_CONTAINER_TAGS = ("div", "section", "ol", "ul")


def compute_composite_densities(counts: np.ndarray) -> np.ndarray:
    """Compute each node's density from its row of (chars, link chars, tags, link tags) counts. Row 0 is the body."""
    chars, link_chars, tags, link_tags = counts.T
    unlinked, linked, tags, link_tags = np.maximum(
        [chars - link_chars, link_chars, tags, link_tags], 1
    )
    base = np.log(
        chars / unlinked * link_chars
        + linked[0] / max(chars[0], 1) * np.maximum(chars, 1)
        + math.e
    )
    return (
        chars
        / tags
        * np.log(np.maximum(chars / linked * tags / link_tags, 1))
        / np.log(base)
    )


def _path_to_body(nodes: list[Node], index: int) -> list[int]:
    path = [index]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


class _PageDensities:
    """Per-node scores for a page: ``density``, ``sums`` of child densities and the ``densest`` node of each subtree."""

    def __init__(self, html: str):
        nodes = self.nodes = parse(html)
        counts = np.array(
            [
                (node.chars, node.link_chars, node.tags, node.link_tags)
                for node in nodes
            ],
            float,
        )
        self.density = compute_composite_densities(counts).tolist()
        self.furniture = furniture(nodes)
        self.sums = [0.0] * len(nodes)
        self.densest = list(range(len(nodes)))
        # Only containers of block elements are candidates; otherwise a long paragraph would outscore its own article.
        containers = {
            node.parent
            for node in nodes
            if node.tag in BLOCK_TAGS and nodes[node.parent].tag in CONTAINER_TAGS
        }
        for index in range(len(nodes) - 1, -1, -1):
            parent = nodes[index].parent
            if self.sums[index] >= self.sums[self.densest[index]]:
                self.densest[index] = index
            if index and parent in containers and not self.furniture[index]:
                self.sums[parent] += self.density[index]
            if (
                self.densest[parent] == parent
                or self.sums[self.densest[index]] >= self.sums[self.densest[parent]]
            ):
                self.densest[parent] = self.densest[index]

    def heart(self) -> int:
        """Return the index of the main content node, which has the highest density sum.

        If that node only wraps a container holding most of its text, return the best node in that container instead.
        """
        best = self.densest[0]
        children = (
            (index, node)
            for index, node in enumerate(self.nodes)
            if index and node.parent == best
        )
        sizes = {
            i: node.chars - node.link_chars
            for i, node in children
            if node.chars and not self.furniture[i]
        }
        if not sizes or any(
            self.nodes[index].tag not in CONTAINER_TAGS for index in sizes
        ):
            return best
        largest = max(sizes, key=sizes.get)
        is_wrapper = (
            2 * sizes[largest] > sum(sizes.values())
            and self.sums[self.densest[largest]]
        )
        return self.densest[largest] if is_wrapper else best

    def selection(self) -> list[Node]:
        """Return the text nodes of the main content."""
        nodes, main_index = self.nodes, self.heart()
        path = _path_to_body(nodes, main_index)
        threshold = min(self.density[index] for index in path)
        # Expand the top-scoring section to its enclosing article element, whose short parts are content too.
        roots = {
            next((index for index in path if nodes[index].tag == "article"), main_index)
        }
        dense = [True] * len(nodes)
        selected = [False] * len(nodes)
        for index, node in enumerate(nodes):
            dense[index] = dense[node.parent] and self.density[index] >= threshold
            if dense[index]:
                roots.add(self.densest[index])
            is_menu = (
                node.tag in _LIST_CONTAINER_TAGS
                and 2 * node.link_chars > node.chars
                and self.density[index] <= threshold
            )
            selected[index] = (
                index in roots or (selected[node.parent] and not is_menu)
            ) and not self.furniture[index]
        # Keep whole lines, including links and short words that fall below the threshold on their own.
        lines = {
            node.block
            for node, is_selected in zip(nodes, selected)
            if is_selected and node.text and node.chars
        }
        return [
            node
            for node, is_boilerplate in zip(nodes, self.furniture)
            if node.text and node.block in lines and not is_boilerplate
        ]


def extract_page_text(html: str) -> str:
    """Extract a page's main text, with one block per line in document order and whitespace collapsed."""
    text_nodes = _PageDensities(html).selection()
    # If most of the selected text is marked up as an article, discard the surrounding prose.
    article_nodes = [node for node in text_nodes if node.in_article]
    if 2 * sum(node.chars for node in article_nodes) > sum(
        node.chars for node in text_nodes
    ):
        text_nodes = article_nodes
    blocks = (
        "".join(node.text for node in block).split()
        for _, block in groupby(text_nodes, lambda node: node.block)
    )
    return "\n".join(" ".join(words) for words in blocks if words)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` extracted from ``html`` and its length in code points as ``n_chars``, without a shuffle.

    All rows are kept, including duplicates, and existing columns with those names are overwritten. Null, empty or
    boilerplate-only HTML yields an empty string. Pages are parsed in full, regardless of length or nesting depth.
    """

    @arrow_udf("string")
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch):
                yield pa.array(
                    [
                        extract_page_text(html or "")
                        for html in batch[chunk].to_pylist()
                    ],
                    pa.string(),
                )

    return pages.withColumn("text", extract_text_udf("html")).withColumn(
        "n_chars", length("text").cast("bigint")
    )
