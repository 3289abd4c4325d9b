"""Bin completion on a histogram of lengths.

The search sees how many items of each length there are, not the items, so its
size depends on the capacity alone. A filling is applied as often as its items
last, which covers millions of bins in one step.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

#: A filling of one bin: (length, how many) pairs, and how many bins get it.
Filling = tuple[list[tuple[int, int]], int]


class _Items:
    """Remaining lengths in ascending order with their counts."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {k: n for k, n in counts.items() if n > 0}
        self.lengths = sorted(self.counts)
        self.total = sum(k * n for k, n in self.counts.items())

    def change(self, filling: Filling, sign: int) -> None:
        for length, n in filling[0]:
            left = self.counts.get(length, 0) + sign * n * filling[1]
            at = bisect_left(self.lengths, length)
            if left and length not in self.counts:
                self.lengths.insert(at, length)
            elif not left:
                del self.lengths[at]
            self.counts.pop(length, None)
            if left:
                self.counts[length] = left
            self.total += sign * length * n * filling[1]


def _best_fit(items: _Items, chosen: list[tuple[int, int]], room: int) -> tuple[list[tuple[int, int]], int]:
    """Fill ``room`` after ``chosen``, taking the longest item that fits each time; return it with the waste."""
    filling = list(chosen)
    below = filling[-1][0]
    while room:
        at = bisect_right(items.lengths, min(room, below)) - 1
        if at >= 0 and items.lengths[at] == below:
            at -= 1
        if at < 0:
            break
        below = items.lengths[at]
        n = min(items.counts[below], room // below)
        filling.append((below, n))
        room -= below * n
    return filling, room


def _dominated(items: _Items, filling: list[tuple[int, int]], waste: int) -> bool:
    """Whether one longer item could take the place of one or two items beside the longest."""
    own = [length for length, n in filling for _ in range(min(n, 2))][1:]
    used = dict(filling)
    sums = [(x, x + 1) for x in own] + [(x + y,) * 2 for i, x in enumerate(own) for y in own[i + 1 :]]
    for size, least in sums:
        at = bisect_right(items.lengths, size + waste) - 1
        if at >= 0 and (u := items.lengths[at]) >= least and items.counts[u] > used.get(u, 0):
            return True
    return False


def _fillings(items: _Items, capacity: int, width: int):
    """Undominated fillings around the longest item: those without waste as found, then by waste."""
    longest = items.lengths[-1]
    most = min(items.counts[longest], capacity // longest)
    room = capacity - longest * most
    if not room:
        yield [(longest, most)]
        return
    wasteful, seen = [], 0
    for n in range(most, 0, -1):
        room = capacity - longest * n
        at = bisect_right(items.lengths, room) - 1
        if at < 0 or items.lengths[0] > room:
            yield [(longest, n)]
            return
        for second in reversed(items.lengths[: at + 1]):
            if second == longest:
                continue
            filling, waste = _best_fit(items, [(longest, n), (second, 1)], room - second)
            seen += 1
            if not waste:
                yield filling
            elif not _dominated(items, filling, waste):
                wasteful.append((waste, len(wasteful), filling))
            if seen >= width:
                break
        if seen >= width:
            break
    if not wasteful:
        wasteful.append((0, 0, _best_fit(items, [(longest, most)], capacity - longest * most)[0]))
    for _, _, filling in sorted(wasteful):
        yield filling


def least_bins(counts: dict[int, int], capacity: int) -> int:
    """A lower bound on the bins needed: by volume, and by items that can't share a bin."""
    lengths = sorted(counts)
    best = -(-sum(k * n for k, n in counts.items()) // capacity)
    for small in [0] + [k for k in lengths if 2 * k <= capacity]:
        alone = sum(counts[k] for k in lengths if k > capacity - small)
        half = [k for k in lengths if capacity < 2 * k and k <= capacity - small]
        free = sum((capacity - k) * counts[k] for k in half)
        rest = sum(k * counts[k] for k in lengths if small <= k and 2 * k <= capacity)
        best = max(best, alone + sum(counts[k] for k in half) + max(0, -(-(rest - free) // capacity)))
    return best


def pack_lengths(counts: dict[int, int], capacity: int, nodes: int = 20_000, width: int = 64) -> list[Filling]:
    """Pack all items into few bins of ``capacity``; return fillings and how many bins get each.

    Branch and bound: at each node the longest item left is given its undominated
    fillings, tried in order of waste; a branch ends when its bins and the volume
    left can't beat the best packing so far. The first packing is best fit. The
    search stops at the lower bound or after ``nodes`` nodes with the best packing
    found, which holds every item in either case; ``width`` fillings a node are tried.
    """
    if any(k < 1 or k > capacity for k in counts):
        raise ValueError("lengths must lie between 1 and the capacity")
    items, best, best_bins = _Items(counts), [], 0
    while items.lengths:
        longest = items.lengths[-1]
        n = min(items.counts[longest], capacity // longest)
        filling, _ = _best_fit(items, [(longest, n)], capacity - longest * n)
        step = (filling, min(items.counts[k] // m for k, m in filling))
        items.change(step, -1)
        best.append(step)
        best_bins += step[1]
    bound = least_bins(counts, capacity) if counts else 0
    if best_bins == bound:
        return best

    items = _Items(counts)
    path: list[Filling] = []
    open_nodes = [_fillings(items, capacity, width)]
    bins = 0
    while open_nodes and nodes and best_bins > bound:
        filling = next(open_nodes[-1], None)
        if filling is None:
            open_nodes.pop()
            if path:
                items.change(path[-1], 1)
                bins -= path.pop()[1]
            continue
        nodes -= 1
        step = (filling, min(items.counts[k] // m for k, m in filling))
        if bins + step[1] + -(-(items.total - step[1] * sum(k * m for k, m in filling)) // capacity) >= best_bins:
            continue
        items.change(step, -1)
        path.append(step)
        bins += step[1]
        if items.lengths:
            open_nodes.append(_fillings(items, capacity, width))
        else:
            best, best_bins = list(path), bins
            items.change(path[-1], 1)
            bins -= path.pop()[1]
    return best
