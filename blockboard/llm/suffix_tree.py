"""Suffix trees of number sequences, and common extensions of two places in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of ``symbols``, numbers from 1 on, built by Ukkonen's algorithm.

    Node 0 is the root.  Edges are kept in one dictionary by node and first symbol;
    an end mark, 0, makes every suffix a leaf.  Leaves appear in the order of the
    suffixes' starts.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        text = [*symbols.tolist(), 0]
        self.size = size = len(text)
        self.width = width = int(symbols.max(initial=0)) + 1
        self.edges: dict[int, int] = {}
        self.start, self.end = [0], [0]
        edges, start, end, link = self.edges, self.start, self.end, [0]
        node = place = length = waiting = 0
        for now, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    place = now
                key = node * width + text[place]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    start.append(now)
                    end.append(size)
                    link.append(0)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    first = start[child]
                    span = end[child] - first
                    if length >= span:
                        place += span
                        length -= span
                        node = child
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    fork = len(start)
                    start += [first, now]
                    end += [first + length, size]
                    link += [0, 0]
                    start[child] = first + length
                    edges[key] = fork
                    edges[fork * width + text[first + length]] = child
                    edges[fork * width + symbol] = fork + 1
                    if unlinked:
                        link[unlinked] = fork
                    unlinked = fork
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    place = now - waiting + 1

    def tour(self) -> tuple[np.ndarray, np.ndarray]:
        """Suffix starts in the order of an Euler tour, and the depth of each one's meeting with the last.

        Children come by rising first symbol, the end mark first, so suffixes are in
        their order too.  Of the tour's depths only the least between two neighbouring
        leaves matters for common ancestors, so no others are kept.
        """
        keys = np.fromiter(self.edges, np.int64, len(self.edges))
        order = np.argsort(keys)
        # a stack returns the last child first, so children are laid out from last to first
        below = np.fromiter(self.edges.values(), np.int64, len(keys))[order][::-1].tolist()
        counts = np.bincount(keys // self.width, minlength=len(self.start))
        high = (len(keys) - np.cumsum(counts) + counts).tolist()
        low = (len(keys) - np.cumsum(counts)).tolist()
        spans = (np.array(self.end) - np.array(self.start)).tolist()
        depths, meetings = [], []
        stack, above, meeting = below[low[0] : high[0]], [0] * counts[0], 0
        while stack:
            node, depth = stack.pop(), above.pop()
            if depth < meeting:
                meeting = depth
            depth += spans[node]
            first, last = low[node], high[node]
            if first == last:
                depths.append(depth)
                meetings.append(meeting)
                meeting = self.size
            else:
                stack += below[first:last]
                above += [depth] * (last - first)
        return self.size - np.array(depths, np.int64), np.array(meetings, np.int64)


class Extensions:
    """How far two suffixes of a sequence agree, by the lowest common ancestor of their leaves."""

    def __init__(self, tree: SuffixTree) -> None:
        order, meetings = tree.tour()
        self.rank = np.empty(tree.size, np.int64)
        self.rank[order] = np.arange(tree.size)
        self.least = [meetings.astype(np.int32)]
        while (step := 1 << (len(self.least) - 1)) * 2 <= tree.size:
            last = self.least[-1]
            self.least.append(np.minimum(last[:-step], last[step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal symbols from each place in ``a`` and the other one in ``b`` on."""
        x, y = self.rank[a], self.rank[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return out
