"""Similarity join of token sets with a prefix tree.

Sets are written in one global order, the most common token first, and stored
in a tree whose nodes hold runs of tokens, so sets with a common beginning
share nodes. A search for one set goes down the tree level by level, adds up
the overlap for all sets below a node at once, and leaves out each subtree
whose remaining length can't bring the overlap up to what a link needs.
"""

from __future__ import annotations

import numpy as np

#: Tokens in a node.
RUN = 16


class PrefixTree:
    """Sets of token ranks, given as ascending arrays."""

    def __init__(self, sets: list[np.ndarray], ranks: int):
        self.pad = ranks  # stands for no token
        sizes = np.array([len(s) for s in sets], np.int64)
        self.levels = []
        parents = np.zeros(len(sets), np.int64)
        alive = np.flatnonzero(sizes > 0)
        depth = 0
        while len(alive):
            runs = np.full((len(alive), RUN), ranks, np.int64)
            for row, i in enumerate(alive):
                part = sets[i][depth:depth + RUN]
                runs[row, :len(part)] = part
            keyed = np.column_stack([parents[alive], runs])
            nodes, node_of = np.unique(keyed, axis=0, return_inverse=True)
            node_of = node_of.ravel()
            least, most = np.full(len(nodes), 1 << 60), np.zeros(len(nodes), np.int64)
            np.minimum.at(least, node_of, sizes[alive])
            np.maximum.at(most, node_of, sizes[alive])
            ended = sizes[alive] <= depth + RUN
            last = np.where(nodes[:, 1:] < ranks, nodes[:, 1:], -1).max(axis=1)
            self.levels.append((nodes[:, 0], nodes[:, 1:], least, most - depth - RUN, last, alive[ended], node_of[ended]))
            parents[alive] = node_of
            alive = alive[~ended]
            depth += RUN
        self.sizes = sizes

    def linked(self, probe: np.ndarray, percent: int) -> np.ndarray:
        """Indices of the stored sets with 100 * intersection >= percent * union."""
        own = np.zeros(self.pad + 1, bool)
        own[probe] = True
        passed = np.append(np.cumsum(own[:-1]), 0)  # tokens of the probe up to each rank
        n, found = len(probe), []
        overlap, open_ = np.zeros(1, np.int64), np.ones(1, bool)
        for parent, runs, least, left, last, ended, at in self.levels:
            here = np.flatnonzero(open_[parent])
            if not len(here):
                break
            total = np.zeros(len(parent), np.int64)
            total[here] = overlap[parent[here]] + own[runs[here]].sum(axis=1)
            reached = np.zeros(len(parent), bool)
            reached[here] = True
            stop = ended[reached[at]]
            shared = total[at[reached[at]]]
            found.append(stop[100 * shared >= percent * (n + self.sizes[stop] - shared)])
            most = total[here] + np.minimum(np.maximum(left[here], 0), n - passed[last[here]])
            open_ = np.zeros(len(parent), bool)
            open_[here] = most * (100 + percent) >= percent * (n + least[here])
            overlap = total
        return np.concatenate(found) if found else np.empty(0, np.int64)


def ranked(sets: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """The sets with each token replaced by its rank in the order, and the number of ranks."""
    lengths = [len(s) for s in sets]
    tokens, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(tokens), np.int64)
    rank[np.lexsort((tokens, -counts))] = np.arange(len(tokens))
    return [np.sort(s) for s in np.split(rank[inverse], np.cumsum(lengths)[:-1])], len(tokens)


def link_groups(stored: list[np.ndarray], probes: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """For each probe, the stored sets it links with."""
    all_sets, ranks = ranked(stored + probes)
    tree = PrefixTree(all_sets[:len(stored)], ranks)
    return [tree.linked(p, percent) for p in all_sets[len(stored):]]
