"""Simple tree matching (Yang, 1991), exact for trees of any depth and width.

A tree is any object with a ``label`` and a list of ``children``.
"""

from __future__ import annotations

from collections.abc import Generator, Sequence
from typing import Protocol

# Initial band width around the diagonal, which keeps matching linear for long child lists.
_FIRST_BAND = 32


class Tree(Protocol):
    """A labelled tree node with ordered child subtrees."""

    label: str
    children: Sequence[Tree]


# Entries are (child index in the second tree, child index in the first, their child alignment).
Alignment = list[tuple[int, int, "Alignment"]]
Matching = tuple[int, Alignment]

# A trampoline step that yields child pairs and receives their matchings, avoiding recursion.
_Step = Generator[tuple[Tree, Tree], Matching, Matching]


def match_trees(first: Tree, second: Tree) -> Matching:
    """Return the size and child alignment of the maximum top-down, order-preserving matching."""
    if first.label != second.label:
        return 0, []
    stack = [_match_children(first.children, second.children)]
    result = None
    while stack:
        try:
            first_child, second_child = stack[-1].send(result)
        except StopIteration as stop:
            stack.pop()
            result = stop.value
        else:
            stack.append(_match_children(first_child.children, second_child.children))
            result = None
    return result


def _match_children(firsts: Sequence[Tree], seconds: Sequence[Tree]) -> _Step:
    """Match two child lists, widening the band until no pair outside it can improve the result."""
    band = _FIRST_BAND
    while True:
        size, pairs = yield from _match_in_band(firsts, seconds, band)
        if band >= max(len(firsts), len(seconds)) or any(
            size >= _upper_bound_outside_band(band, *sides)
            for sides in [(seconds, firsts), (firsts, seconds)]
        ):
            return size + 1, pairs
        band *= 4


def _match_in_band(firsts: Sequence[Tree], seconds: Sequence[Tree], band: int) -> _Step:
    # dp[j] is the best matching of the processed seconds with firsts[:j], as (size, linked list).
    dp: list[tuple[int, tuple | None]] = [(0, None)]
    for i, second in enumerate(seconds[: len(firsts) + band]):
        low = max(i - band, 0)
        high = min(i + band + 1, len(firsts))
        dp += [dp[-1]] * (high + 1 - len(dp))
        diagonal = dp[low]
        for j, first in enumerate(firsts[low:high], low):
            above = dp[j + 1]
            best = above if above[0] > dp[j][0] else dp[j]
            if first.label == second.label:
                both_have_children = first.children and second.children
                size, child_alignment = (
                    (yield first, second) if both_have_children else (1, [])
                )
                if diagonal[0] + size > best[0]:
                    best = diagonal[0] + size, ((i, j, child_alignment), diagonal[1])
            diagonal, dp[j + 1] = above, best

    size, link = dp[-1]
    pairs = []
    while link:
        pair, link = link
        pairs.append(pair)
    return size, pairs[::-1]


def _upper_bound_outside_band(
    band: int, trees: Sequence[Tree], other_trees: Sequence[Tree]
) -> int:
    """Return an upper bound on the nodes matched in ``trees`` if any pair is outside the band."""
    min_unmatched = max(band + 1 - max(len(other_trees) - len(trees), 0), 0)
    return sum(sorted(map(_count_nodes, trees))[min_unmatched:])


def _count_nodes(tree: Tree) -> int:
    nodes = [tree]
    for node in nodes:
        nodes += node.children
    return len(nodes)
