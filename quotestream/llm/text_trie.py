"""A compressed radix trie of whole texts that knows the smallest id of each."""

from __future__ import annotations


class Node:
    """The end of a run of bytes that no other text leaves; ``least`` is set where a text ends."""

    __slots__ = ("label", "children", "least")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.least: int | None = None


def shared_length(a: bytes, at: int, b: bytes) -> int:
    """How many bytes ``a`` from ``at`` on and ``b`` have in common, found by doubling and halving steps."""
    done, step = 0, 8
    while step:
        if b[done : done + step] == a[at + done : at + done + step] and done + step <= min(len(b), len(a) - at):
            done += step
            step *= 2
        else:
            step //= 2
    return done


class TextTrie:
    def __init__(self) -> None:
        self.root = Node(b"")

    def add(self, text: bytes, number: int) -> Node:
        """Insert a text with its id; returns the node at which it ends."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
            elif not text.startswith(child.label, at):
                same = shared_length(text, at, child.label)
                upper = node.children[text[at]] = Node(child.label[:same])
                upper.children[child.label[same]] = child
                child.label = child.label[same:]
                child = upper
            node, at = child, at + len(child.label)
        if node.least is None or number < node.least:
            node.least = number
        return node
