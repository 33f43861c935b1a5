"""A compressed prefix tree over sets whose members follow one global order, and its Jaccard search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


class Node:
    """A run of members shared by every set below it; ``ends`` are the sets that stop here."""

    __slots__ = ("run", "depth", "ends", "children", "shortest", "longest")

    def __init__(self, run: np.ndarray, depth: int):
        self.run, self.depth = run, depth
        self.ends: list[int] = []
        self.children: list[Node] = []
        self.shortest, self.longest = np.inf, 0


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning of two arrays."""
    size = min(len(a), len(b))
    differ = a[:size] != b[:size]
    first = int(differ.argmax()) if size else 0
    return first if size and differ[first] else size


def build_tree(sets: Sequence[np.ndarray]) -> Node:
    """Insert the sets in lexicographic order, so that each new set shares a path with the one before it."""
    root = Node(np.zeros(0, dtype=np.uint64), 0)
    path, before = [root], root.run
    for index in sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes()):
        members = sets[index]
        common = _shared(before, members)
        while path[-1].depth - len(path[-1].run) >= common and len(path) > 1:
            path.pop()
        node = path[-1]
        if node.depth > common:
            start = node.depth - len(node.run)
            rest = Node(node.run[common - start:], node.depth)
            rest.ends, rest.children, rest.shortest, rest.longest = (node.ends, node.children, node.shortest,
                                                                     node.longest)
            node.run, node.depth, node.ends, node.children = node.run[:common - start], common, [], [rest]
        if len(members) > common:
            node = Node(members[common:], len(members))
            path[-1].children.append(node)
            path.append(node)
        node.ends.append(index)
        for above in path:
            above.shortest = min(above.shortest, len(members))
            above.longest = max(above.longest, len(members))
        before = members
    return root


def search_tree(root: Node, probe: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """(set index, intersection size) of the sets with ``100 * intersection >= percent * union`` with the probe.

    The overlap counted along a path is shared by all sets below it. A subtree is left out when even matching
    every remaining member, of the probe or of the longest set below, cannot reach the overlap that the
    shortest set below needs.
    """
    stack = [(root, 0, 0)]
    while stack:
        node, overlap, seen = stack.pop()
        if len(node.run):
            spots = np.searchsorted(probe[seen:], node.run)
            inside = spots < len(probe) - seen
            overlap += int((probe[seen:][spots[inside]] == node.run[inside]).sum())
            seen += int(np.searchsorted(probe[seen:], node.run[-1], side="right"))
        best = overlap + min(len(probe) - seen, node.longest - node.depth)
        if (100 + percent) * best < percent * (len(probe) + node.shortest):
            continue
        for index in node.ends:
            if (100 + percent) * overlap >= percent * (len(probe) + node.depth):
                yield index, overlap
        stack.extend((child, overlap, seen) for child in node.children)
