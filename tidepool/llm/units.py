"""Texts as sequences of 64-bit unit codes (words or bytes), and content-defined segments.

A segment is a run of neighbouring windows that share their *anchor*, the window's unit
group with the smallest hash.  The anchor depends only on a window's own units, so equal
windows, wherever they stand, lie in segments with equal anchors: grouping segments by
anchor brings every pair of equal windows together while most text stays where it is.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LEFT, RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
BASE = 0xD6E8FEB86659FD93
# Windows handled per numpy pass, small enough for the arrays to stay in cache.
BLOCK = 1 << 16


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * LEFT)
GAP = np.zeros(256, bool)
GAP[[0x20, *range(0x09, 0x0E)]] = True


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the words ``[^\\x20\\x09-\\x0D]+`` and each text's word bounds."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(GAP[data], out=inside[:-1])
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    begin = inside.copy()
    begin[1:] &= ~inside[:-1] | first[1:]
    last = inside[:-1] & (~inside[1:] | first[1:])
    starts, ends = np.flatnonzero(begin), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


@lru_cache(2)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64, ``size`` of each or more."""
    return _power_table(max(1 << 19, 1 << (size - 1).bit_length()))


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word, from prefix sums of a polynomial over its bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
    # Shift every word to a common power, so that its place in the buffer has no effect.
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * LEFT + b * RIGHT
    return x ^ (x >> np.uint64(32))


def _doubled(codes: np.ndarray, longest: int) -> dict[int, np.ndarray]:
    """Hashes of all groups of 1, 2, 4, ... units."""
    levels, size = {1: codes}, 1
    while size * 2 <= longest:
        levels[size * 2] = _joined(levels[size][:-size], levels[size][size:])
        size *= 2
    return levels


def _groups(levels: dict[int, np.ndarray], size: int) -> np.ndarray:
    """Hashes of all groups of ``size`` units, from two overlapping groups of a power of two."""
    half = 1 << (size.bit_length() - 1)
    x = levels[half]
    return x if half == size else _joined(x[:len(x) - size + half], x[size - half:])


def _window_hash(groups: np.ndarray, at: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Hash of the windows that start at ``at``, from the unit groups that cover them."""
    x = groups[at]
    for offset in [*range(anchor, window - anchor, anchor), window - anchor]:
        x = _joined(x, groups[at + offset])
    return x


def run_codes(codes: np.ndarray, at: np.ndarray, size: int, seed: np.uint64) -> np.ndarray:
    """Hashes of the runs of ``size`` units that start at ``at``."""
    x = np.full(len(at), seed, np.uint64)
    for offset in range(size):
        x = mixed(_joined(x, codes[at + offset]))
    return x


def segments(codes: np.ndarray, bounds: np.ndarray, window: int, anchor: int) -> dict[str, np.ndarray]:
    """Segments of the texts whose units are ``codes[bounds[i]:bounds[i + 1]]``.

    Returns ``row`` (text), ``start`` (unit in the text), ``n`` (windows), and the hashes
    ``anchor`` and ``content``.  Every window of a text lies in exactly one segment.
    """
    found = []
    reach = window - anchor + 1
    for base in range(0, max(0, len(codes) - window + 1), BLOCK):
        part = codes[base:base + BLOCK + window - 1]
        count = len(part) - window + 1
        groups = _groups(_doubled(part, anchor), anchor)
        low = np.uint64((1 << 18) - 1)
        least = (groups * LEFT & ~low) | np.arange(len(groups), dtype=np.uint64)
        span = 1
        while span * 2 <= reach:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < reach:
            least = np.minimum(least[:len(least) - reach + span], least[reach - span:])
        whole = np.ones(count, bool)
        for edge in bounds[np.searchsorted(bounds, base, "right"):np.searchsorted(bounds, base + len(part))]:
            whole[max(0, edge - base - window + 1):edge - base] = False
        at = np.flatnonzero(whole)
        if not len(at):
            continue
        place = (least[at] & low).astype(np.int64)
        head = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        n = np.diff(np.r_[head, len(at)])
        first = at[head]
        content = _joined(*(_window_hash(groups, x, window, anchor) for x in (first, first + n - 1)))
        found.append((first + base, n, groups[place[head]], mixed(content + n.astype(np.uint64))))
    if not found:
        none = np.zeros(0, np.int64)
        return {"row": none, "start": none, "n": none, "anchor": none, "content": none}
    first, n, anchors, content = (np.concatenate(x) for x in zip(*found))
    row = np.searchsorted(bounds, first, "right") - 1
    return {"row": row, "start": first - bounds[row], "n": n, "anchor": anchors.view(np.int64),
            "content": content.view(np.int64)}
