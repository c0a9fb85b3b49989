"""Suffix ranks by the difference-cover method, and the windows they show to repeat.

Two thirds of all suffixes, those at places that 3 does not divide, are sorted by
their first three characters and named.  The names form a shorter text that is
ranked the same way; the other suffixes are then merged in by one character and
the rank behind it.  Ranks need only tell prefixes of a given depth apart, so the
recursion ends as soon as its names cover that depth.
"""

from __future__ import annotations

import numpy as np

#: Characters ranked at once at most; three names of this range fill a 64-bit key.
MOST = 1 << 20
_BITS = np.uint64(21)
#: Bytes taken together as one character.
_WIDE = 8


def _names(keys: np.ndarray) -> np.ndarray:
    """Names from 1 in the order of ``keys``, equal for equal ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    names = np.empty(len(keys), np.uint64)
    names[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return names


def _smaller(keys: np.ndarray, than: np.ndarray) -> np.ndarray:
    """How many ``keys`` are smaller than each of ``than``; both are read in order, which is faster."""
    order = np.argsort(than)
    out = np.empty(len(than), np.uint64)
    out[order] = np.searchsorted(np.sort(keys), than[order])
    return out


def ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of all suffixes that order them by their first ``depth`` characters at least.

    ``text`` holds numbers from 1 to ``MOST``; a suffix that ends counts as followed
    by zeros.
    """
    size = len(text)
    if size < 3:
        return _names((text << _BITS) + np.append(text[1:], np.zeros(1, np.uint64))[:size]) if size else text
    padded = np.concatenate([text, np.zeros(4, np.uint64)])
    first, second = np.arange(1, size + 1, 3), np.arange(2, size + 1, 3)  # may hold the empty suffix
    sampled = np.concatenate([first, second])
    names = _names(((padded[sampled] << _BITS | padded[sampled + 1]) << _BITS) | padded[sampled + 2])
    if depth > 3 and names.max() < len(names):
        # a name of its own parts the two halves
        joined = np.concatenate([names[: len(first)] + np.uint64(1), [np.uint64(1)], names[len(first) :] + np.uint64(1)])
        below = ranks(joined, -(-depth // 3))
        names = _names(np.delete(below, len(first)))
    rank = np.zeros(size + 4, np.uint64)
    rank[sampled] = names
    rank[size:] = 0

    rest = np.arange(0, size, 3)
    first, second = first[first < size], second[second < size]
    by_one = lambda at: padded[at] << _BITS | rank[at + 1]
    by_two = lambda at: (padded[at] << _BITS | padded[at + 1]) << _BITS | rank[at + 2]
    place = np.empty(size, np.uint64)
    kept = np.concatenate([first, second])
    place[kept] = _smaller(rank[kept], rank[kept])
    place[first] += _smaller(by_one(rest), by_one(first))
    place[second] += _smaller(by_two(rest), by_two(second))
    place[rest] = _smaller(by_one(rest), by_one(rest)) + _smaller(by_one(first), by_one(rest)) + _smaller(by_two(second), by_two(rest))
    return place + np.uint64(1)


def repeated(text: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """For each of ``starts``, whether its ``span`` bytes of ``text`` start at another one too.

    ``span`` is a multiple of 8 and fits into ``text`` behind every start.
    """
    if len(starts) < 2:
        return np.zeros(len(starts), bool)
    bytes_ = np.concatenate([text, np.zeros(_WIDE, np.uint8)])
    wide = np.zeros(len(text), np.uint64)
    for k in range(_WIDE):
        wide = wide << np.uint64(8) | bytes_[k : k + len(text)]
    wide = _names(wide)
    # every eighth wide character follows on the one before, so eight texts hold all suffixes
    phases = [wide[k::_WIDE] for k in range(_WIDE)]
    place = np.empty(len(text), np.int64)
    begin = 0
    for k, phase in enumerate(phases):
        place[k::_WIDE] = np.arange(begin, begin + len(phase))
        begin += len(phase)
    order = starts[np.argsort(ranks(np.concatenate(phases), span // _WIDE)[place[starts]])]
    pairs = np.arange(len(order) - 1)
    for offset in range(0, span, _WIDE):
        pairs = pairs[wide[order[pairs] + offset] == wide[order[pairs + 1] + offset]]
    again = np.zeros(len(text), bool)
    again[order[pairs]] = again[order[pairs + 1]] = True
    return again[starts]
