"""Main content extraction by wrapper induction over pages from one site.

Each page's tree is aligned with the wrapper using simple tree matching, and unmatched nodes are
added to the wrapper. Each wrapper *slot* thus records the nodes that pages have at that position.
Text that is constant within a slot belongs to the template. Menus, ads and comments also vary, so
the content is located by finding the subtree with the most variation. All varying slots are kept
within the content *container*, the lowest common ancestor of the headline and body.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from marketledger.llm.page_tree import HEADINGS, LANDMARKS, Node
from marketledger.llm.tree_matching import Alignment, match_trees

# Tags that contain article text, and tags used only for layout.
_PROSE_TAGS = HEADINGS | {
    "blockquote",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "td",
    "text",
    "th",
}
_LAYOUT_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)

# Text is constant if it appears in at least this fraction of a slot's pages. Articles can share a
# sentence by chance, so prose needs more pages before it is classified as template text.
_CONSTANT_THRESHOLD = 0.8
_MIN_PAGES, _MIN_PAGES_IN_PROSE = 2, 4

# Pages with the same headline and at least this much text overlap are versions of one article.
_VERSION_THRESHOLD = 0.8

_DOMINANCE_THRESHOLD = 0.6
_MENU_LINK_DENSITY = 0.8


@dataclass(eq=False)
class LayoutSlot:
    """A position in a site's layout and the page nodes aligned with it.

    ``constants`` holds the text blocks shared by nearly all of those nodes, and ``constant`` is
    their character count. ``varying`` counts non-constant, non-link characters in the subtree.
    """

    label: str
    children: list[LayoutSlot] = field(default_factory=list)
    nodes: list[Node] = field(default_factory=list)
    constants: frozenset[str] = frozenset()
    constant: int = 0
    varying: int = 0

    def measure(self) -> None:
        """Count constant and varying characters. Child slots must be measured first."""
        page_counts = Counter(
            text for node in self.nodes for text in {b.text for b in node.blocks}
        )
        min_count = max(_MIN_PAGES, _CONSTANT_THRESHOLD * len(self.nodes))
        self.constants = frozenset(
            text for text, n in page_counts.items() if n >= min_count
        )
        if content_nodes := [node for node in self.nodes if not node.furniture]:
            self.varying = sum(child.varying for child in self.children)
            for text, link_chars in (
                block for node in content_nodes for block in node.blocks
            ):
                if text in self.constants:
                    self.constant += len(text)
                else:
                    self.varying += len(text) - link_chars


def extract_page_texts(pages: Sequence[Node]) -> list[str]:
    """Extract the main text of each page, with blocks separated by newlines."""
    wrapper = Wrapper(pages)
    return ["\n".join(wrapper.content(page)) for page in pages]


class Wrapper:
    """A shared layout template induced from a set of pages."""

    def __init__(self, pages: Sequence[Node]) -> None:
        self._root = LayoutSlot("body")
        self._slot_of: dict[Node, LayoutSlot] = {}
        self._articles: dict[tuple[str, ...], list[set[str]]] = {}
        for page in pages:
            _resolve_boilerplate_candidates(page)
            self._merge(
                page, match_trees(self._root, page)[1], self._is_new_article(page)
            )

        slots = [self._root]
        for slot in slots:
            slots += slot.children
        for slot in reversed(slots):
            slot.measure()

    def content(self, page: Node) -> Iterator[str]:
        """Yield the main content blocks of a page that was used to build this wrapper."""
        nodes = [
            node
            for part in self._content_parts(page)
            for node in part.walk()
            if node.blocks
        ]
        slots = {self._slot_of[node] for node in nodes}
        constant_prose_chars = sum(
            slot.constant for slot in slots if slot.label in _PROSE_TAGS
        )
        # If the content is mostly constant prose, the pages are revisions of the same article.
        are_revisions = constant_prose_chars > 2 * sum(slot.varying for slot in slots)
        for node in nodes:
            slot = self._slot_of[node]
            has_low_support = len(slot.nodes) < _MIN_PAGES_IN_PROSE or are_revisions
            template = (
                () if node.label in _PROSE_TAGS and has_low_support else slot.constants
            )
            if not _is_menu(node):
                yield from (
                    block.text for block in node.blocks if block.text not in template
                )

    def _is_new_article(self, page: Node) -> bool:
        """Record the article and return True unless it is a near-duplicate of an earlier one.

        Near-duplicates must not count as evidence that their text belongs to the template.
        """
        texts = {block.text for node in page.walk() for block in node.blocks}
        headlines = tuple(
            b.text for node in page.walk() if node.tag == "h1" for b in node.blocks
        )
        min_overlap = sum(map(len, texts)) * (_VERSION_THRESHOLD if headlines else 1)
        seen_articles = self._articles.setdefault(headlines, [])
        if any(sum(map(len, texts & other)) >= min_overlap for other in seen_articles):
            return False
        seen_articles.append(texts)
        return True

    def _merge(self, page: Node, alignment: Alignment, include_in_stats: bool) -> None:
        queue = [(self._root, page, alignment)]
        for slot, node, pairs in queue:
            self._slot_of[node] = slot
            if include_in_stats:
                slot.nodes.append(node)
            matches = {i: (j, child_alignment) for i, j, child_alignment in pairs}
            merged, next_index = [], 0
            for i, child in enumerate(node.children):
                j, child_alignment = matches.get(i, (None, []))
                if j is None:
                    merged.append(LayoutSlot(child.label))
                else:
                    merged += slot.children[next_index : j + 1]
                    next_index = j + 1
                queue.append((merged[-1], child, child_alignment))
            slot.children = merged + slot.children[next_index:]

    def _content_parts(self, node: Node) -> list[Node]:
        """Descend to the content container and return it, or the children that hold the content."""
        is_inside_main = False
        while node.tag != "article":
            is_inside_main |= node.tag == "main"
            children = [child for child in node.children if not child.furniture]
            main_child = self._main_child(children)
            if main_child is None:
                break
            if not main_child.landmarks:
                has_prose = any(
                    c.tag not in _LAYOUT_TAGS and self._weight(c) for c in children
                )
                if is_inside_main or has_prose:
                    break
                # Among layout-only siblings, the content spans from the headline to the body.
                end = children.index(main_child) + 1
                if headline_indices := [
                    i for i in range(end) if self._is_titled(children[i])
                ]:
                    return children[headline_indices[-1] : end]
            node = main_child
        return [node]

    def _main_child(self, children: Sequence[Node]) -> Node | None:
        """Return the child that contains the article body, or None if no single child does.

        Selects by weight, falling back to semantic tags if no slot dominates, the dominant slot
        has too few pages to measure variation, or only the tagged child has a varying headline.
        """
        dominant = self._dominant_child(children)
        tagged = self._declared_child(children)
        if dominant is None or tagged is None:
            return dominant or tagged
        has_low_support = len(self._slot_of[dominant].nodes) < _MIN_PAGES
        lacks_headline = self._is_titled(tagged) and not self._is_titled(dominant)
        return tagged if has_low_support or lacks_headline else dominant

    def _declared_child(self, children: Sequence[Node]) -> Node | None:
        for tag in ("main", "article"):
            tagged = [child for child in children if tag in child.landmarks]
            titled = [child for child in children if self._is_titled(child)]
            tagged = [child for child in tagged if child in titled] or tagged
            other_nodes = (
                node for child in titled if child not in tagged for node in child.walk()
            )
            if len(tagged) == 1 and (
                tag == "main" or all(node.tag != "p" for node in other_nodes)
            ):
                return tagged[0]
        return None

    def _dominant_child(self, children: Sequence[Node]) -> Node | None:
        weights = {
            c: self._weight(c) * (3 if "h1" in c.landmarks else 1) for c in children
        }
        best = max(children, key=weights.get, default=None)
        if best is None or best.tag not in _LAYOUT_TAGS:
            return None
        for other in children:
            is_continuation = other.label == best.label and other.label not in (
                "div",
                "td",
                "tr",
            )
            if (
                other is not best
                and weights[other]
                and (is_continuation or other.label == "p")
            ):
                return None
        return (
            best
            if weights[best] > _DOMINANCE_THRESHOLD * sum(weights.values())
            else None
        )

    def _is_titled(self, node: Node) -> bool:
        return "h1" in node.landmarks and self._weight(node) > 0

    def _weight(self, node: Node) -> float:
        slot = self._slot_of[node]
        return slot.varying / max(len(slot.nodes), 1)


def _resolve_boilerplate_candidates(page: Node) -> None:
    """Mark candidates as boilerplate unless they wrap the content, e.g. ``class="has-sidebar"``.

    A candidate wraps the content if it contains ``<main>``, the headline and most of the text, the
    page's only landmarks, or all of the page's text.
    """
    page.summarise()
    content_nodes, candidates = [page], []
    for node in content_nodes:
        for child in node.children:
            if not child.furniture:
                (candidates if child.suspect else content_nodes).append(child)
    has_content = any(node.tag in LANDMARKS for node in content_nodes)

    for node in page.walk() if candidates else ():
        for child in node.children:
            if child.suspect and not child.furniture:
                has_article = "h1" in child.landmarks and 2 * child.size > page.size
                is_fallback = not has_content and (
                    child.landmarks or child.size == page.size
                )
                child.furniture = not (
                    "main" in child.landmarks or has_article or is_fallback
                )
        has_content |= node.tag in LANDMARKS
    page.summarise()


def _is_menu(node: Node) -> bool:
    link_chars = sum(block.linked for block in node.blocks)
    return node.tag in ("div", "li") and link_chars > _MENU_LINK_DENSITY * node.size
