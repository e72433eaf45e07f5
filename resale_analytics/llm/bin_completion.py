"""Bin completion: a branch-and-bound search for a packing with the fewest bins.

Items are given as counts by length, so the search takes the same time for a
thousand items as for a billion. Each step looks at the largest item left and
lists fillings of the room beside it, leaving out fillings that another one
dominates. Branches whose waste can't beat the best packing so far are cut.
Best-fit packing gives the first solution, and completes each open branch.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import islice

#: A group of bins with equal contents: lengths in the bin, and number of such bins.
Group = tuple[tuple[int, ...], int]


def pack_lengths(counts: dict[int, int], capacity: int, steps: int = 4000, width: int = 3) -> list[Group]:
    """Groups of bins that together hold all items.

    ``counts`` maps lengths from 1 to ``capacity`` to how many items have them.
    ``steps`` bounds the search and ``width`` the fillings tried at each step;
    when the search ends early, the best packing found so far is returned, so
    every item always has a place.
    """
    counts = {length: n for length, n in counts.items() if n > 0}
    total = sum(length * n for length, n in counts.items())
    least = -(-total // capacity)
    best = best_fit(counts, capacity)
    most = sum(n for _, n in best)
    open_nodes: list[tuple[dict[int, int], list[Group], int, int]] = [(counts, [], 0, total)]
    while open_nodes and most > least and steps > 0:
        left, done, used, size = open_nodes.pop()
        steps -= 1
        if used + -(-size // capacity) >= most:
            continue  # the waste so far already costs a bin too many
        if not left:
            best, most = done, used
            continue
        if steps % 64 == 0:
            rest = best_fit(left, capacity)
            if used + sum(n for _, n in rest) < most:
                best, most = done + rest, used + sum(n for _, n in rest)
        largest = max(left)
        nodes = []
        for filling in fillings(capacity - largest, _without(left, (largest,), 1), width):
            contents = (largest, *filling)
            times = min(left[length] // contents.count(length) for length in set(contents))
            rest = _without(left, contents, times)
            nodes.append((rest, [*done, (contents, times)], used + times, size - times * sum(contents)))
        open_nodes += reversed(nodes)
    return best


def _without(counts: dict[int, int], lengths: tuple[int, ...], times: int) -> dict[int, int]:
    left = dict(counts)
    for length in lengths:
        left[length] -= times
        if not left[length]:
            del left[length]
    return left


def fillings(room: int, counts: dict[int, int], width: int) -> list[tuple[int, ...]]:
    """Up to ``width`` undominated fillings of ``room``, those with the least waste first."""
    fitting = sorted((length for length in counts if length <= room), reverse=True)
    if not fitting:
        return [()]
    found: list[tuple[int, tuple[int, ...]]] = []
    perfect = 0
    for first in fitting:
        rest, chosen = room - first, (first,)
        # The item or pair that fills the rest exactly, else the largest items that fit.
        exact = next((a for a in _upto(fitting, rest)
                      if (a == rest or rest - a in counts) and _has(counts, chosen, a, rest - a)), None)
        if exact is not None:
            chosen, rest = (first, exact, rest - exact) if rest > exact else (first, exact), 0
        while rest:
            fit = next((a for a in _upto(fitting, rest) if counts[a] > chosen.count(a)), None)
            if fit is None:
                break
            chosen += (fit,)
            rest -= fit
        found.append((rest, chosen))
        perfect += rest == 0
        if perfect >= width or len(found) >= 64:
            break
    unique = dict.fromkeys(tuple(sorted(c, reverse=True)) for _, c in sorted(found, key=lambda x: x[0]))
    undominated = (c for c in unique if not any(other != c and dominates(other, c) for other in unique))
    return list(islice(undominated, width))


def dominates(filling: tuple[int, ...], other: tuple[int, ...]) -> bool:
    """Whether each item of ``filling`` can stand for some items of ``other``, and together for all.

    ``other`` is then never needed: swapping its items for those leaves a packing as good.
    """
    if sum(other) > sum(filling):
        return False
    rooms = list(filling)
    for length in other:  # longest first
        at = next((i for i, room in enumerate(rooms) if room >= length), None)
        if at is None:
            return False
        rooms[at] -= length
    return True


def _upto(descending: list[int], most: int):
    return (a for a in descending[bisect_left(descending, -most, key=lambda a: -a):])


def _has(counts: dict[int, int], chosen: tuple[int, ...], a: int, b: int) -> bool:
    need = [*chosen, a, *([b] if b else [])]
    return all(counts.get(x, 0) >= need.count(x) for x in need[len(chosen):])


def best_fit(counts: dict[int, int], capacity: int) -> list[Group]:
    """Best-fit decreasing: each item goes to the fullest bin that has room for it.

    Bins with equal contents move together, so items of one length are placed in bulk.
    """
    rooms: list[int] = []
    bins: dict[int, list[Group]] = {}

    def put(contents: tuple[int, ...], times: int, room: int) -> None:
        if room not in bins:
            bins[room] = []
            insort(rooms, room)
        bins[room].append((contents, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, left)
                put((length,) * each, left // each, capacity - each * length)
                left -= left // each * each
                continue
            room = rooms[at]
            contents, times = bins[room].pop()
            if not bins[room]:
                del bins[room], rooms[at]
            each = min(room // length, left)
            moved = min(times, left // each)
            if moved < times:
                put(contents, times - moved, room)
            put(contents + (length,) * each, moved, room - each * length)
            left -= moved * each
    return [group for groups in bins.values() for group in groups]
