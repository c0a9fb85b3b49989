"""Cutting texts into units at places that their content alone decides.

Every window of ``SPAN`` bytes picks the part of ``GRAM`` bytes with the smallest
hash in it.  Equal windows pick the same part at the same place, wherever they
are.  A unit holds the neighbouring windows of a text that pick the same part, its
anchor.  So a window can only be repeated in units with an equal anchor.
"""

from __future__ import annotations

import numpy as np

#: Bytes of a window, and of the parts it picks from.
SPAN, GRAM = 200, 64
#: Window starts handled at once, in very long texts.
_MOST = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Tables:
    """Powers of the hash's base and of its inverse, grown to the longest text so far."""

    size = 0
    up = down = np.empty(0, np.uint64)

    @classmethod
    def upto(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > cls.size:
            cls.size = max(2 * cls.size, size, 1 << 16)
            cls.up, cls.down = _powers(_BASE, cls.size), _powers(_INVERSE, cls.size)
        return cls.up, cls.down


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from minima of blocks read both ways."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def units(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, first window start and number of windows of each unit.

    Texts shorter than a window have none.  A unit's content runs from its first
    window's start to its last window's end; the hash also covers the anchor's place.
    """
    parts = []
    for first in range(0, max(len(text) - SPAN + 1, 0), _MOST):
        data = np.frombuffer(text, np.uint8)[first : first + _MOST + SPAN - 1]
        up, down = _Tables.upto(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
        places = len(data) - GRAM + 1
        grams = _mixed((sums[GRAM:] - sums[:places]) * down[:places])
        keys = (grams & ~_PLACE) | np.arange(places, dtype=np.uint64)
        picked = (_smallest(keys, SPAN - GRAM + 1) & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.diff(picked, prepend=-1))
        counts = np.diff(starts, append=len(picked))
        anchors = picked[starts]
        contents = (sums[starts + counts + SPAN - 1] - sums[starts]) * down[starts]
        contents = _mixed(contents + _mixed((anchors - starts + (counts << 16)).astype(np.uint64)))
        parts.append((grams[anchors].view(np.int64), contents.view(np.int64), starts + first, counts))
    if not parts:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(x) for x in zip(*parts))
