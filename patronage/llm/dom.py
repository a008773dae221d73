"""Parse HTML into a simplified DOM tree of block elements and significant inline elements, with text runs as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tags whose content is not rendered as page text.
_INVISIBLE_TAGS = frozenset(
    "script style title noscript template svg iframe object select textarea button".split()
)
# Block-level tags. As in browsers, all other tags, including unknown ones, are inline.
_BLOCKS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table"
    " tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Void elements and document-level wrappers.
_SKIPPED_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head body".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}
# Keywords in tags, roles, classes and ids that indicate article content or boilerplate.
_ARTICLE_KEYWORDS = frozenset(
    "article articlebody main content post entry story".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner topbar footer contentinfo"
    " aside sidebar complementary widget share notice cookie cookies alert dialog modal popup copyright ad ads advert"
    " adverts advertisement sponsor sponsored promo form login signup subscribe newsletter comment comments reply"
    " replies".split()
)
# Ambiguous keywords that can indicate either boilerplate or an article section, such as "related-work".
_TOPIC_KEYWORDS = frozenset(
    "discussion related recommended search sharing social consent".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe an element without identifying its role.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:has|with|without|no|show|hide|is|tag|category)[-_]\S+"
)
_NAME_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
_TRUNCATED_MARKUP = re.compile("<[A-Za-z!/?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Node:
    """An element, or a text run if ``tag`` is empty. Character counts include descendants.

    ``furniture`` flags likely boilerplate, and ``topical`` means the matched keyword may only describe the topic. For
    a text run, ``block`` is the index of its block and ``spaced`` is its text with the original whitespace.
    """

    parent: int
    depth: int
    tag: str
    article: bool = False
    furniture: bool = False
    topical: bool = False
    classes: str = ""
    text: str = ""
    spaced: str = ""
    block: int = 0
    chars: int = 0
    link_chars: int = 0

    @property
    def prose(self) -> int:
        """The number of characters outside links."""
        return self.chars - self.link_chars


def _classify_element(tag: str, attributes: dict) -> dict:
    """Classify an element by its tag and attributes. Heading ids are ignored: they are anchors derived from the text."""
    name_attrs = (
        ("class", "role", "itemprop")
        if tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    names = " ".join(attributes.get(name) or "" for name in name_attrs)
    tokens = {
        *tag.split("-"),
        *map(str.lower, _NAME_TOKEN.findall(_MODIFIER_CLASS.sub("", names))),
    }
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    is_boilerplate = bool(is_hidden or tokens & _BOILERPLATE_KEYWORDS)
    is_topical = not is_boilerplate and bool(tokens & _TOPIC_KEYWORDS)
    return {
        "article": bool(tokens & _ARTICLE_KEYWORDS),
        "furniture": is_boilerplate or is_topical,
        "topical": is_topical,
        "classes": attributes.get("class") or "",
    }


class _OpenElement(NamedTuple):
    """An entry on the open-element stack. ``node`` receives its text, and ``block`` is the stack index of its block."""

    tag: str
    node: int
    block: int
    hidden: bool


class _TreeBuilder(HTMLParser):
    """Build nodes in document order, so parents precede their children. Tolerates unclosed and unmatched tags."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node(0, 0, "body")]
        self._open = [_OpenElement("body", 0, 0, False)]
        self._places = defaultdict(list)
        self._run = []
        self._link_chars = 0
        self._blocks = 0
        self._in_link, self._after_break = False, False

    def _add(self, tag: str, **fields) -> int:
        parent = self._open[-1].node
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, tag, **fields))
        return len(self.nodes) - 1

    def _end_run(self):
        raw_text = "".join(self._run)
        if text := " ".join(raw_text.split()):
            link_chars = min(self._link_chars, len(text))
            self._add(
                "",
                text=text,
                spaced=raw_text,
                block=self._blocks,
                chars=len(text),
                link_chars=link_chars,
            )
        self._run, self._link_chars = [" "] * raw_text.isspace(), 0

    def end_block(self):
        self._end_run()
        self._blocks += 1

    def _push(self, element: _OpenElement):
        self._places[element.tag].append(len(self._open))
        self._open.append(element)

    def _close_from(self, index: int):
        """Close the element at this stack index and all elements still open inside it."""
        if self._open[-1].block >= index:
            self.end_block()
            self._in_link = False
        elif self._open[-1].node != self._open[index - 1].node:
            self._end_run()
        while len(self._open) > index:
            self._places[self._open.pop().tag].pop()

    def handle_starttag(self, tag, attrs):
        parent = self._open[-1]
        if tag in _SKIPPED_TAGS or (parent.hidden and tag in ("br", "hr")):
            return
        if parent.hidden or tag in _INVISIBLE_TAGS:
            self._push(_OpenElement(tag, parent.node, parent.block, True))
        elif tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True
        else:
            self._open_element(tag, dict(attrs))

    def _open_element(self, tag: str, attributes: dict):
        classification = _classify_element(tag, attributes)
        if tag in _BLOCKS:
            self.end_block()
            while self._open[self._open[-1].block].tag in (
                "p",
                *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
            ):
                self._close_from(self._open[-1].block)
            self._push(
                _OpenElement(
                    tag, self._add(tag, **classification), len(self._open), False
                )
            )
        elif classification["furniture"] or tag == "code":
            self._end_run()
            self._push(
                _OpenElement(
                    tag, self._add(tag, **classification), self._open[-1].block, False
                )
            )
        else:
            self._push(
                _OpenElement(tag, self._open[-1].node, self._open[-1].block, False)
            )
        self._in_link |= tag == "a" and "href" in attributes

    def handle_endtag(self, tag):
        self._in_link &= tag != "a"
        if self._places[tag]:
            index = self._places[tag][-1]
            is_formatting = self._open[index][1:] == self._open[index - 1][1:]
            # A formatting end tag, as in "<b><p>one</b> two", does not close blocks opened inside the element.
            if not (is_formatting and self._open[-1].block > index):
                self._close_from(index)

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        if not self._open[-1].hidden:
            self._run.append(data)
            self._link_chars += self._in_link * len(data)
            self._after_break &= data.isspace()


def parse(html: str) -> list[Node]:
    """Parse a page into nodes, decoding character references and collapsing whitespace in the text."""
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", html))
    if not _TRUNCATED_MARKUP.match(builder.rawdata):
        builder.close()
    builder.end_block()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        nodes[node.parent].chars += node.chars
        nodes[node.parent].link_chars += node.link_chars
    _refine_boilerplate_flags(nodes)
    return nodes


def _propagate_to_ancestors(nodes: list[Node], flags: list[bool]) -> list[bool]:
    """Return whether each node is flagged or has a flagged descendant."""
    flags = list(flags)
    for index in range(len(nodes) - 1, 0, -1):
        flags[nodes[index].parent] |= flags[index]
    return flags


def propagate_to_descendants(nodes: list[Node], flags: list[bool]) -> list[bool]:
    """Return whether each node is flagged or has a flagged ancestor."""
    flags = list(flags)
    for index, node in enumerate(nodes):
        flags[index] |= flags[node.parent]
    return flags


def _refine_boilerplate_flags(nodes: list[Node]) -> None:
    """Flag link lists as boilerplate, and unflag wrappers that contain the headline and most of the non-link text.

    Within an article's own header, only the children that do not contain the headline are boilerplate.
    """
    contains_h1_or_main = _propagate_to_ancestors(
        nodes, [node.tag in ("h1", "main") for node in nodes]
    )
    in_article = propagate_to_descendants(
        nodes, [node.tag in ("article", "main") for node in nodes]
    )
    article_headers = set()
    for index, node in enumerate(nodes):
        if not contains_h1_or_main[index]:
            is_menu = node.tag in ("ul", "ol") and node.link_chars > 0.9 * node.chars
            node.furniture |= is_menu or node.parent in article_headers
        elif (
            in_article[index]
            and node.tag != "h1"
            and "header" in node.tag + node.classes
            and node.furniture
        ):
            node.furniture = False
            article_headers.add(index)
        elif node.tag not in ("header", "nav", "aside", "footer", "h1"):
            node.furniture &= 2 * node.prose <= nodes[0].prose
