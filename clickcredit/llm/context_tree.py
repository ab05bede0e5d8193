"""Context-tree weighting over bytes.

A byte is coded as eight yes/no decisions. For each decision, and for each run of
up to ``depth`` bytes before it (its context), the counts of both answers give a
Krichevsky-Trofimov estimate. The model doesn't pick one context length: in every
node it weighs "stop here" against "look one byte further back" by how well each
would have predicted the training text, and mixes their predictions accordingly.

Runs that share their nearest context bytes form a branch. Branches depend on each
other only through the nodes above them, so a large tree can be built in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x > 0 (Stirling's series, shifted up by six)."""
    shift = np.ones_like(x)
    for k in range(6):
        shift *= x + k
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


def _mask(depth: int) -> np.uint64:
    return np.uint64((1 << (8 * (depth + 1))) - 1)


def _steps(grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The eight decisions of each gram's last byte: the node (context and leading bits) and the answer."""
    context, byte = grams & ~np.uint64(0xFF), grams & np.uint64(0xFF)
    for j in range(8):
        yield context | np.uint64(1 << j) | byte >> np.uint64(8 - j), (byte >> np.uint64(7 - j) & np.uint64(1)).astype(bool)


@dataclass(frozen=True)
class ContextTree:
    """Per depth the sorted nodes, and for each the chance of a yes as ``fixed + open * (chance one byte further back)``."""

    depth: int
    nodes: list[np.ndarray]
    fixed: list[np.ndarray]
    open: list[np.ndarray]

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log10 of the chance of each gram's last byte after the bytes before it."""
        total = np.zeros(len(grams))
        for node, yes in _steps(grams):
            chance = np.full(len(grams), 0.5)
            known = np.ones(len(grams), bool)
            for d in range(self.depth + 1):
                if not len(self.nodes[d]):
                    break
                key = node & _mask(d)
                at = np.minimum(np.searchsorted(self.nodes[d], key), len(self.nodes[d]) - 1)
                known &= self.nodes[d][at] == key
                # A context never seen leaves one half for what lies further back.
                chance = np.where(known, self.fixed[d][at] + 0.5 * self.open[d][at], chance)
            total += np.log10(np.where(yes, chance, 1 - chance))
        return total


def _counted(grams: np.ndarray, counts: np.ndarray, depths: range) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """Per depth the sorted nodes and how often each answered no and yes."""
    nodes, zeros, ones = [], [], []
    for d in depths:
        short, where = np.unique(grams & _mask(d), return_inverse=True)
        weight = np.bincount(where, counts, len(short)) if len(short) else np.zeros(0)
        found = []
        for step, yes in _steps(short):  # no two steps share a node
            keys, where = np.unique(step, return_inverse=True)
            found.append((keys, np.bincount(where, weight * ~yes, len(keys)), np.bincount(where, weight * yes, len(keys))))
        keys, no, yes = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.argsort(keys)
        nodes.append(keys[order])
        zeros.append(no[order])
        ones.append(yes[order])
    return nodes, zeros, ones


def _weighed(nodes, zeros, ones, depths: range, further: np.ndarray | None) -> tuple[list[np.ndarray], np.ndarray]:
    """From the longest contexts up: the weight of stopping in each node, and how likely the first depth's make their answers."""
    stop = [np.ones(len(keys)) for keys in nodes]
    own = np.zeros(0)
    for k in range(len(nodes) - 1, -1, -1):
        own = _log_gamma(zeros[k] + 0.5) + _log_gamma(ones[k] + 0.5) - _log_gamma(zeros[k] + ones[k] + 1) - np.log(np.pi)
        if further is not None:
            both = np.logaddexp(own, further) - np.log(2)
            stop[k], own = np.exp(own - np.log(2) - both), both
        if k:
            further = np.bincount(np.searchsorted(nodes[k - 1], nodes[k] & _mask(depths[k - 1])), own, len(nodes[k - 1]))
    return stop, own


def branch_logs(grams: np.ndarray, counts: np.ndarray, first: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For whole branches of ``first`` context bytes: the nodes right above them, and how likely the branches make their answers.

    Logs of several branches below one node add up.
    """
    depths = range(first, depth + 1)
    nodes, zeros, ones = _counted(grams, counts, depths)
    _, own = _weighed(nodes, zeros, ones, depths, None)
    above, where = np.unique(nodes[0] & _mask(first - 1), return_inverse=True)
    return above, np.bincount(where, own, len(above))


def build(
    grams: np.ndarray, counts: np.ndarray, depth: int, upper: ContextTree | None = None, further: np.ndarray | None = None
) -> ContextTree:
    """The tree of a text whose distinct runs of ``depth + 1`` bytes (the last byte lowest) have these counts.

    With ``upper``, the tree's upper part, only what lies below is built, from whole
    branches. ``further`` has the :func:`branch_logs` of the deepest nodes, in order,
    if branches go on below them.
    """
    depths = range(upper.depth + 1 if upper else 0, depth + 1)
    nodes, zeros, ones = _counted(grams, counts, depths)
    stop, _ = _weighed(nodes, zeros, ones, depths, further)
    tree = ContextTree(depth, *(list(part) for part in ((upper.nodes, upper.fixed, upper.open) if upper else ((), (), ()))))
    for k, d in enumerate(depths):
        yes = (ones[k] + 0.5) / (zeros[k] + ones[k] + 1)
        before, left = 0.0, 1.0
        if d:
            parents = np.searchsorted(tree.nodes[-1], nodes[k] & _mask(d - 1))
            before, left = tree.fixed[-1][parents], tree.open[-1][parents]
        tree.nodes.append(nodes[k])
        tree.fixed.append(before + left * stop[k] * yes)
        tree.open.append(left * (1 - stop[k]))
    return tree
