"""Parse HTML into a flat list of DOM nodes in document order, so deeply nested pages need no recursion."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from html.parser import HTMLParser
from types import MappingProxyType

# HTML elements grouped by layout role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre table ul".split())
CONTAINER_TAGS = frozenset(
    "article aside body center details div fieldset footer form header main nav section td".split()
)
_OTHER_BLOCK_TAGS = frozenset(
    "address br caption dd dt figcaption hr li summary tbody tfoot th thead tr".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | _OTHER_BLOCK_TAGS
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate long character references to avoid Python's int conversion limit. Nine digits already exceed Unicode's range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{10})0*([0-9]{1,9})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element, or a text node if ``tag`` is empty. Text nodes with the same ``block`` number render inline together.

    The counts cover the visible part of the subtree, and ``first_text`` is the index of its first non-blank text node.
    """

    tag: str
    parent: int
    in_link: bool = False
    in_article: bool = False
    unseen: bool = False
    attributes: Mapping[str, str] = MappingProxyType({})
    text: str = ""
    block: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    first_text: int = 0


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", 0)]
        self._open = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block = 0

    def _depth(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str] = ()) -> None:
        depth = self._depth(tags)
        if depth > self._depth(boundary_tags):
            while len(self._open) > depth:
                self._depths[self.nodes[self._open.pop()].tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and tag != "br":
            self._close(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        parent = self.nodes[self._open[-1]]
        attributes = {name: value or "" for name, value in attrs}
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        self._block += tag in BLOCK_TAGS
        self.nodes.append(
            Node(
                tag,
                self._open[-1],
                in_link=parent.in_link or (tag == "a" and "href" in attributes),
                in_article=parent.in_article or tag == "article",
                unseen=parent.unseen or tag in IGNORED_TAGS or hidden,
                attributes=attributes,
            )
        )
        if tag not in VOID:
            self._depths[tag].append(len(self._open))
            self._open.append(len(self.nodes) - 1)

    def handle_endtag(self, tag: str) -> None:
        self._block += tag in BLOCK_TAGS
        self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,))

    def handle_data(self, data: str) -> None:
        parent = self.nodes[self._open[-1]]
        if not parent.unseen:
            self.nodes.append(
                Node(
                    "",
                    self._open[-1],
                    parent.in_link,
                    parent.in_article,
                    text=data,
                    block=self._block,
                )
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)


def parse(html: str) -> list[Node]:
    """Parse possibly malformed HTML into nodes. The body comes first, and parents precede their children."""
    builder = _TreeBuilder()
    builder.feed(
        _LONG_CHAR_REFERENCE.sub(
            r"&#\1", html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        )
    )
    builder.close()
    nodes = builder.nodes
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        parent = nodes[nodes[index].parent]
        if node.text:
            node.chars, node.first_text = len(" ".join(node.text.split())), index
            node.link_chars = node.chars * node.in_link
        if not node.unseen:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + bool(node.tag)
            parent.link_tags += node.link_tags + (node.tag == "a")
            parent.first_text = node.first_text if node.chars else parent.first_text
    return nodes
