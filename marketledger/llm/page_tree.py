"""Parse an HTML page into a tree of text blocks, tolerating malformed markup as browsers do."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that mark a page's main content.
LANDMARKS = frozenset(["article", "h1", "main"])

# Elements that delimit text blocks.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)

# Void elements have no end tag; implied elements exist even when their tags are omitted.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())

# Elements excluded from text extraction.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template "
    "textarea title video".split()
)

# Tags, ARIA roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)

# Class/id tokens that only describe layout. Any other token may refer to the article's topic.
_CONTAINER_WORDS = frozenset(
    "area articles bar block bottom box buttons container content form item items left links list "
    "main panel post posts right section site slot stories text top wrap wrapper".split()
)

# Maps each start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *HEADINGS], HEADINGS),
}

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """The text between two block boundaries and its link character count."""

    text: str
    linked: int


@dataclass(slots=True, eq=False)
class Node:
    """A block element with ``children``, or merged sibling leaves that contain only ``blocks``.

    ``label`` is the tag and its first class. ``furniture`` flags definite boilerplate and
    ``suspect`` flags possible boilerplate. :meth:`summarise` sets ``size`` and ``landmarks`` to
    the subtree's character count and landmark tags.
    """

    tag: str
    label: str
    furniture: bool = False
    suspect: bool = False
    children: list[Node] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    size: int = 0
    landmarks: frozenset[str] = frozenset()

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order, skipping boilerplate subtrees."""
        stack = [self]
        while stack:
            node = stack.pop()
            if not node.furniture:
                yield node
                stack += reversed(node.children)

    def summarise(self) -> None:
        """Compute ``size`` and ``landmarks`` bottom-up, excluding boilerplate."""
        for node in reversed(list(self.walk())):
            node.size = sum(len(block.text) for block in node.blocks)
            node.landmarks = LANDMARKS & {node.tag}
            for child in node.children:
                if not child.furniture:
                    node.size += child.size
                    node.landmarks |= child.landmarks

    def adopt(self, child: Node) -> None:
        """Append a child, or merge it into the last child if both are leaves of the same kind."""
        last_child = self.children[-1] if self.children else None
        if (
            last_child
            and last_child.blocks
            and child.blocks
            and last_child._kind() == child._kind()
        ):
            last_child.blocks += child.blocks
        else:
            self.children.append(child)

    def _kind(self) -> tuple:
        return self.label, self.furniture, self.suspect


def parse_page(html: str) -> Node:
    """Parse HTML into a block tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.finish()


class _OpenElement(NamedTuple):
    tag: str
    node: Node | None
    unread: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._nodes = [Node("body", "body")]
        self._open = [_OpenElement("body", None, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def finish(self) -> Node:
        self.close()
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        return self._nodes[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        if tag in _BLOCK_TAGS and not self._in_unread_element():
            self._end_block()
            while (
                current_tag := self._nodes[-1].tag
            ) == "p" or current_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._pop()

        attributes = {name: value or "" for name, value in attrs}
        node = None
        skip_text = self._open[-1].unread or tag in _SKIPPED_TAGS
        if tag not in _BLOCK_TAGS:
            skip_text = skip_text or _is_hidden(attributes)
        elif not skip_text:
            node = self._new_node(tag, attributes)
            self._nodes.append(node)
        self._open.append(_OpenElement(tag, node, skip_text))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._in_unread_element():
            self._end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat "<![" as a comment, as browsers do; the base implementation may raise an error.
        return self.parse_bogus_comment(i, report)

    def _in_unread_element(self) -> bool:
        return self._open[-1].unread and any(map(self._open_tags.get, _SKIPPED_TAGS))

    def _new_node(self, tag: str, attributes: dict[str, str]) -> Node:
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        role = attributes.get("role")
        in_content = self._open_tags["article"] + self._open_tags["main"] > 0
        is_page_header = tag == "header" and not in_content
        is_boilerplate = (
            is_page_header or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        )
        is_boilerplate |= _is_hidden(attributes)
        has_boilerplate_name = tag not in HEADINGS and any(
            _is_boilerplate_name(name, in_content) for name in names
        )
        # Strip digits from the label because they tend to vary between pages.
        name = "-".join(_NAME_TOKEN_PATTERN.findall("".join(names[:1])))
        label = f"{tag}.{name}" if name else tag
        return Node(
            "main" if role == "main" else tag,
            label,
            is_boilerplate,
            has_boilerplate_name or tag == "form",
        )

    def _pop(self) -> str:
        tag, node, _ = self._open[-1]
        if node:
            self._end_block()
            self._nodes.pop()
            if [child.tag for child in node.children] == ["text"]:
                node.blocks, node.children = node.children[0].blocks, []
            if node.blocks or node.children:
                self._nodes[-1].adopt(node)
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = Block(text, min(self._linked, len(text)))
                self._nodes[-1].adopt(Node("text", "text", blocks=[block]))
            self._pieces, self._linked = [], 0


def _is_boilerplate_name(name: str, in_content: bool) -> bool:
    """Return whether a class name or id indicates boilerplate.

    Inside the main content, "related-posts" is boilerplate but "related-work" is article text.
    """
    tokens = set(map(str.lower, _NAME_TOKEN_PATTERN.findall(name)))
    has_topic_tokens = in_content and tokens - _BOILERPLATE_WORDS - _CONTAINER_WORDS
    return not (tokens.isdisjoint(_BOILERPLATE_WORDS) or has_topic_tokens)


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return "hidden" in attributes or "display:none" in style
