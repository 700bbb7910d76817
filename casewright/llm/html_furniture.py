"""Detect page boilerplate regardless of its text density: labelled elements, notices and reader comments."""

from __future__ import annotations

import re
from collections import Counter

from casewright.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, Node

# Tags, ARIA roles, and words in class names or ids that label an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe widget""".split()
)
# Class names with these words describe a wrapper's state or topic, as in "has-sidebar", and are not boilerplate labels.
_STATE_WORDS = frozenset("category closed has no open tag with without".split())
# Words that commonly accompany a boilerplate label, as in "share-buttons". A name containing any other word, as in
# "market-share", may describe a topic instead.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box btn button buttons container content entry form global icons
    inline inner item items left link links list main page panel post posts primary right section site slot stories text
    thread tools top unit user wrap wrapper""".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Tags that can start a comment's byline (author and date), and the maximum byline length.
_BYLINE_TAGS = frozenset("a b cite div em i small span strong time".split())
_MAX_BYLINE_CHARS = 60
# Matches the start of a cookie or copyright notice.
_NOTICE = re.compile(
    r"\s*((we|(this|our) (web)?site) uses? cookies\b|(copyright\s*)?©)", re.IGNORECASE
)


def _tokenise_name(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}


def _has_boilerplate_label(
    nodes: list[Node], node: Node, in_content: bool, has_paragraph: bool
) -> bool:
    def is_topic(words: set[str]) -> bool:
        """Return whether a class or id names the topic of prose in the content, or prose whose heading repeats it."""
        first_text = nodes[node.first_text]
        is_prose = 2 * node.link_chars < node.chars and (
            has_paragraph or node.chars > _MAX_BYLINE_CHARS
        )
        matches_heading = nodes[
            first_text.parent
        ].tag in HEADING_TAGS and words <= _tokenise_name(first_text.text)
        return (
            is_prose
            and (in_content or matches_heading)
            and bool(words - _BOILERPLATE_WORDS - _LAYOUT_WORDS)
        )

    labels = {node.tag} & _BOILERPLATE_TAGS | {
        node.attributes.get("role")
    } & _BOILERPLATE_ROLES
    for words in map(
        _tokenise_name,
        f"{node.attributes.get('class', '')} {node.attributes.get('id', '')}".split(),
    ):
        if (
            node.tag not in HEADING_TAGS
            and words.isdisjoint(_STATE_WORDS)
            and not is_topic(words)
        ):
            labels |= words & _BOILERPLATE_WORDS
    # A header inside an article contains its title, so it is not boilerplate.
    return bool(labels - {"header"} if node.in_article else labels)


def _find_nodes_containing_tag(nodes: list[Node], tag: str) -> set[int]:
    """Return the indices of elements with the given tag and their ancestors. The root is always included."""
    visited = {0}
    for index in (index for index, node in enumerate(nodes) if node.tag == tag):
        while index not in visited:
            visited.add(index)
            index = nodes[index].parent
    return visited


def _find_comment_nodes(nodes: list[Node]) -> set[int]:
    """Return the indices of reader comments and of containers that hold only comments and headings.

    A comment is a ``div`` that has a byline followed by more text, and a sibling with the same structure.
    """
    block_chars = Counter()
    for node in nodes:
        block_chars[node.block] += node.chars * bool(node.text)
    signatures = {}
    for index, node in enumerate(nodes):
        if node.tag == "div" and node.chars:
            first_text = nodes[node.first_text]
            text_parent = nodes[first_text.parent]
            is_byline = (
                text_parent.tag in _BYLINE_TAGS
                and nodes[text_parent.parent].tag not in HEADING_TAGS
            )
            if is_byline and block_chars[first_text.block] < min(
                node.chars, _MAX_BYLINE_CHARS
            ):
                signatures[index] = (
                    node.parent,
                    node.tag,
                    text_parent.tag,
                    node.first_text - index,
                )
    counts = Counter(signatures.values())
    comments = {
        index for index, signature in signatures.items() if counts[signature] > 1
    }
    others = (
        node
        for index, node in enumerate(nodes)
        if index not in comments and node.tag not in HEADING_TAGS
    )
    return comments | (
        {nodes[index].parent for index in comments}
        - {node.parent for node in others if node.chars}
    )


def _compute_content_mask(nodes: list[Node]) -> list[bool]:
    """Return a mask that is true for ``article`` and ``main`` elements and their descendants."""
    mask = [False] * len(nodes)
    for index, node in enumerate(nodes):
        mask[index] = mask[node.parent] or node.tag in ("article", "main")
    return mask


def _is_notice(nodes: list[Node], node: Node) -> bool:
    """Return whether the node is a container with only a cookie or copyright notice and under half the page's text."""
    first_text = nodes[node.first_text]
    is_standalone = (
        node.tag in CONTAINER_TAGS
        and first_text.chars == node.chars
        and 2 * node.chars < nodes[0].chars
    )
    return is_standalone and bool(_NOTICE.match(first_text.text))


def furniture(nodes: list[Node]) -> list[bool]:
    """Return a mask that is true for boilerplate nodes and their descendants.

    Boilerplate labels are ignored on wrappers: any node containing the ``main`` element, a form containing an article
    or title, and a ``div`` or ``article`` containing the title and most of the page's text.
    """
    mains, articles, titles, paragraphs = (
        _find_nodes_containing_tag(nodes, tag) for tag in ("main", "article", "h1", "p")
    )

    def is_wrapper(index: int, node: Node) -> bool:
        if index in mains or (
            node.tag == "form" and (index in articles or index in titles)
        ):
            return True
        has_most_text = 2 * (node.chars - node.link_chars) > nodes[0].chars
        return node.tag in ("div", "article") and index in titles and has_most_text

    comments = _find_comment_nodes(nodes) - titles - mains
    in_content = _compute_content_mask(nodes)
    mask = [False] * len(nodes)
    for index, node in enumerate(nodes):
        is_labelled = bool(node.tag) and _has_boilerplate_label(
            nodes, node, in_content[node.parent], index in paragraphs
        )
        is_boilerplate = index in comments or (
            is_labelled and not is_wrapper(index, node)
        )
        mask[index] = (
            mask[node.parent]
            or is_boilerplate
            or (not in_content[index] and _is_notice(nodes, node))
        )
    return mask
