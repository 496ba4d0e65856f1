"""Edit histories that share their beginnings, with quick comparison of any two.

A path is a linked list from its last edit back to the first one. Each node also
links to the nodes 2, 4, 8, ... edits before it and holds a hash of the whole
path, so the first difference of two paths is found in logarithmic steps. Equal
hashes are checked against the edits themselves. Paths that nothing refers to any
more are freed.
"""

from __future__ import annotations

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Path:
    __slots__ = ("letter", "length", "hash", "back")

    def __init__(self, before: Path | None = None, letter: str = ""):
        self.letter = letter
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * _BASE + ord(letter)) % _PRIME if before else 0
        back = [before] if before else []
        while back and len(back[-1].back) >= len(back):
            back.append(back[-1].back[len(back) - 1])
        self.back = back

    def first(self, length: int) -> Path:
        """The path as it was after ``length`` edits."""
        node = self
        while node.length > length:
            node = node.back[min(len(node.back), (node.length - length).bit_length()) - 1]
        return node

    def letters(self) -> str:
        found, node = [], self
        while node.length:
            found.append(node.letter)
            node = node.back[0]
        return "".join(reversed(found))


def same_edits(a: Path, b: Path) -> bool:
    """Whether two paths of one length are equal, letter by letter, down to where they are one."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.back[0], b.back[0]
    return True


def comes_first(a: Path, b: Path) -> bool:
    """Whether the edits of ``a`` stand before those of ``b`` in the order of their letters."""
    length = min(a.length, b.length)
    x, y = a.first(length), b.first(length)
    if x.hash == y.hash:
        if same_edits(x, y):
            return a.length < b.length
        return a.letters() < b.letters()
    for step in reversed(range(len(x.back))):
        if step < len(x.back) and x.back[step].hash != y.back[step].hash:
            x, y = x.back[step], y.back[step]
    if same_edits(x.back[0], y.back[0]):
        return x.letter < y.letter
    return a.letters() < b.letters()
