"""Suffix order of one byte string by two-stage sorting, and the strings that repeat in it.

Only suffixes that are smaller than their successor are sorted by comparison.
One scan through the order, first byte by first byte, then places every other
suffix: it stands in its first byte's bucket in the order of its successor.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: bytes, wanted: np.ndarray, depth: int) -> list[int]:
    """The positions set in the mask ``wanted``, sorted by the suffix that starts there.

    Suffixes that agree in their first ``depth`` bytes may come in any order, but
    stand together. Positions between a wanted one and the next suffix smaller
    than its successor may be listed too.
    """
    n = len(text)
    if not n:
        return []
    codes = np.frombuffer(text, np.uint8)
    # A suffix is smaller than its successor if the first byte unlike its own is larger; the last one never is.
    change = np.flatnonzero(codes[1:] != codes[:-1])
    following = np.searchsorted(change, np.arange(n))
    rises = np.append(codes[change + 1] > codes[change], False)
    small = rises[following]
    next_small = np.append(np.where(small, np.arange(n), n), n)
    next_small = np.minimum.accumulate(next_small[::-1])[::-1]

    chosen = np.flatnonzero(wanted)
    cover = np.zeros(n + 2, np.int64)
    np.add.at(cover, chosen, 1)
    np.add.at(cover, next_small[chosen] + 1, -1)
    needed = np.cumsum(cover)[:n] > 0
    induced = (needed & ~small).tobytes()

    direct = sorted(np.flatnonzero(needed & small).tolist(), key=lambda p: text[p : p + depth])
    larger: list[list[int]] = [[] for _ in range(256)]
    smaller: list[list[int]] = [[] for _ in range(256)]
    for p in direct:
        smaller[text[p]].append(p)
    if induced[n - 1]:
        larger[text[n - 1]].append(n - 1)
    order = []
    for first in range(256):
        for bucket in (larger[first], smaller[first]):
            for p in bucket:  # the first bucket grows while it is scanned
                if p and induced[p - 1]:
                    larger[text[p - 1]].append(p - 1)
            order += bucket
    return order


def repeated_starts(segments: list[bytes], copies: list[int], width: int) -> list[np.ndarray]:
    """For each segment, a mask of the starts whose ``width`` bytes also start elsewhere in ``segments``.

    ``copies`` says how often each segment stands for the same bytes; all
    starts of one that stands for several are repeated.
    """
    text, repeated = b"".join(segments), np.zeros(sum(map(len, segments)) + 1, bool)
    starts, at = np.zeros(len(text), bool), 0
    for segment, n in zip(segments, copies):
        starts[at : at + max(len(segment) - width + 1, 0)] = True
        if n > 1:
            repeated[at : at + max(len(segment) - width + 1, 0)] = True
        at += len(segment)
    order = np.array(suffix_order(text, starts, width), np.int64)
    order = order[starts[order]].tolist()
    # Neighbours in the order whose common prefix reaches the width.
    before, here = -1, b""
    for p in order:
        there = text[p : p + width]
        if there == here:
            repeated[p] = repeated[before] = True
        before, here = p, there
    ends = np.cumsum([len(s) for s in segments])
    return [repeated[e - len(s) : e - len(s) + max(len(s) - width + 1, 0)] for s, e in zip(segments, ends)]
