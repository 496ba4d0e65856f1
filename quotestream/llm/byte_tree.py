"""Context-tree weighting of byte runs: the arithmetic for a part of the tree.

A byte is eight binary decisions. A node of the tree is a context of some length
together with the bits of the next byte that are settled so far. It holds how
often the next bit was 0 and 1. Its weighted probability is the even mix of its own
Krichevsky-Trofimov estimate and the product of those of its longer contexts.

A run is a context of ``DEPTH`` bytes, the nearest first, and the byte that
followed, as one unsigned 64-bit number. Sorted runs keep all runs of a node side
by side, so nodes are ranges. The parts below contexts of ``NEAR`` bytes can be
worked out apart from each other; :func:`upper_nodes` joins them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from quotestream.llm.words import pieces

DEPTH = 7
#: Contexts of this length and more lie in one part of the tree.
NEAR = 3


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series eight steps on."""
    product = np.ones_like(x)
    for step in range(8):
        product = product * (x + step)
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(product)


# Most nodes are rare: their gamma values are looked up.
_SMALL = 1 << 12
_HALF, _WHOLE = log_gamma(np.arange(_SMALL) + 0.5), log_gamma(np.arange(_SMALL) + 1.0)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log probability of a sequence with these counts."""
    both = zeros + ones
    rare = np.minimum(both, _SMALL - 1).astype(np.int64)
    found = _HALF[np.minimum(zeros, rare).astype(np.int64)] + _HALF[np.minimum(ones, rare).astype(np.int64)] - _WHOLE[rare]
    often = np.flatnonzero(both >= _SMALL)
    found[often] = log_gamma(zeros[often] + 0.5) + log_gamma(ones[often] + 0.5) - log_gamma(both[often] + 1.0)
    return found - np.log(np.pi)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the counts of each."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


def near_ranges(runs: np.ndarray, limit: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Cut sorted runs between contexts of NEAR bytes, to ranges of about ``limit`` runs or one such context."""
    near = runs >> (8 * (DEPTH + 1 - NEAR))
    at = np.append(np.flatnonzero(np.append(True, near[1:] != near[:-1])), len(runs))
    return ((int(at[i]), int(at[j])) for i, j in pieces(at, limit))


def _shorter(runs: np.ndarray) -> np.ndarray:
    """Drop the farthest byte of each context; works on nodes too."""
    return (runs >> 16 << 8) | (runs & 255)


def _lengths(runs: np.ndarray, counts: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """For contexts of DEPTH to NEAR bytes: runs, counts, and the place of each run among the next shorter ones."""
    found = {}
    for length in range(DEPTH, NEAR, -1):
        short = _shorter(runs)
        order = np.argsort(short)
        short = short[order]
        new = np.append(True, short[1:] != short[:-1])
        place = np.empty(len(runs), np.int64)
        place[order] = np.cumsum(new) - 1
        found[length] = runs, counts, place
        first = np.flatnonzero(new)
        runs, counts = short[first], np.add.reduceat(counts[order], first)
    found[NEAR] = runs, counts, None
    return found


class _Nodes:
    """The nodes of one context length that have ``bits`` bits of the next byte settled."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, bits: int):
        settled = runs >> (8 - bits)
        new = np.append(True, settled[1:] != settled[:-1])
        self.first, self.of = np.flatnonzero(new), np.cumsum(new) - 1
        both = np.add.reduceat(counts, self.first)
        self.ones = np.add.reduceat(counts * ((runs >> (7 - bits)) & 1).astype(np.int64), self.first)
        self.zeros = both - self.ones


def _mixed(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of the weighted probability of nodes, and the share of their own estimate in it."""
    own = log_estimate(zeros, ones)
    weighted = np.logaddexp(own, longer) - np.log(2)
    return weighted, np.exp(own - np.log(2) - weighted)


def _weighed(lengths: dict, bits: int) -> tuple[dict[int, tuple[_Nodes, np.ndarray, np.ndarray | None]], np.ndarray]:
    """By length: nodes, the share of their own estimate, and the node above each; and what the shortest ones weigh."""
    nodes = {n: _Nodes(runs, counts, bits) for n, (runs, counts, _) in lengths.items()}
    weighted = log_estimate(nodes[DEPTH].zeros, nodes[DEPTH].ones)
    share, found = np.ones(len(weighted)), {}
    for length in range(DEPTH, NEAR, -1):
        above = nodes[length - 1].of[lengths[length][2][nodes[length].first]]
        found[length] = nodes[length], share, above
        shorter = nodes[length - 1]
        weighted, share = _mixed(shorter.zeros, shorter.ones, np.bincount(above, weighted, len(shorter.first)))
    found[NEAR] = nodes[NEAR], share, None
    return found, weighted


def _names(runs: np.ndarray, bits: int) -> np.ndarray:
    """Context and settled bits of a run's node as one number; a leading 1 tells how many bits."""
    runs = runs.astype(np.int64)
    return (runs >> 8 << 8) | (1 << bits) | ((runs & 255) >> (8 - bits))


def top_nodes(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """What the tree above needs of sorted runs: nodes with contexts of NEAR - 1 bytes.

    Returns their names, zeros, ones, and the log of the product of their longer contexts' weighted probabilities.
    """
    lengths, found = _lengths(runs, counts), []
    for bits in range(8):
        nodes, weighted = _weighed(lengths, bits)
        top = nodes[NEAR][0]
        found.append((_shorter(_names(lengths[NEAR][0][top.first], bits)), top.zeros, top.ones, weighted))
    names, *values = (np.concatenate(x) for x in zip(*found, strict=True))
    distinct = summed(names, np.ones(len(names), np.int64))[0]
    place = np.searchsorted(distinct, names)
    return distinct, *(np.bincount(place, x, len(distinct)) for x in values)


def upper_nodes(names: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, ...]:
    """For the whole tree's nodes with contexts of NEAR - 1 bytes: names, chance of a 1 so far, and what is left to longer ones.

    The chance so far comes from these and all shorter contexts, each by its share.
    """
    order = np.argsort(names)
    names, zeros, ones, longer = (x[order] for x in (names, zeros, ones, longer))
    way, distinct = [], names
    for length in range(NEAR - 1, -1, -1):
        weighted, share = _mixed(zeros, ones, longer)
        own = (ones + 0.5) / (zeros + ones + 1.0)
        short = _shorter(distinct) if length else distinct
        above = summed(short, np.ones(len(short), np.int64))[0]
        place = np.searchsorted(above, short)
        way.append((share, own, place))
        zeros, ones, longer = (np.bincount(place, x, len(above)) for x in (zeros, ones, weighted))
        distinct = above
    chance, left = np.zeros(len(distinct)), np.ones(len(distinct))
    for share, own, place in reversed(way):
        chance = chance[place] + left[place] * share * own
        left = left[place] * (1 - share)
    return names, chance, left


def log_chances(runs: np.ndarray, counts: np.ndarray, upper: tuple[np.ndarray, ...]) -> np.ndarray:
    """The log10 chance of each sorted run's last byte after its context, mixed from all context lengths."""
    lengths, (names, upper_chance, upper_left) = _lengths(runs, counts), upper
    total = np.zeros(len(runs))
    for bits in range(8):
        nodes, _ = _weighed(lengths, bits)
        above = np.searchsorted(names, _shorter(_names(lengths[NEAR][0][nodes[NEAR][0].first], bits)))
        chance, left = upper_chance, upper_left
        for length in range(NEAR, DEPTH + 1):
            node, share, parent = nodes[length]
            above = above if parent is None else parent
            own = (node.ones + 0.5) / (node.zeros + node.ones + 1.0)
            chance = chance[above] + left[above] * share * own
            left = left[above] * (1 - share)
        one = chance[nodes[DEPTH][0].of]
        total += np.log10(np.where((runs >> (7 - bits)) & 1 == 1, one, 1 - one))
    return total
