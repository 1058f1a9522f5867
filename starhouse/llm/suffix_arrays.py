"""Suffix arrays and common prefixes of a byte string, in numpy."""

from __future__ import annotations

import numpy as np

_BITS = np.uint64(21)
_LOW = np.uint64((1 << 21) - 1)
#: The longest byte string that one suffix array takes.
MOST_BYTES = (1 << 21) - 8
_FIRST = 5


def _windows(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes from each position on as one big-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(size, np.uint8)])
    out = np.zeros(len(data), np.uint64)
    for k in range(size):
        out = (out << np.uint64(8)) | padded[k : k + len(data)]
    return out


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` in the order of the bytes that follow, at least ``depth`` of them.

    Larsson-Sadakane refinement: suffixes are sorted by their first bytes, then
    each group of equal ones by the ranks of the suffixes that start where their
    compared part ends, which doubles that part. Groups of one are left alone.
    Rank, next rank and position fit into one integer, so each round is one sort
    of integers.
    """
    n = len(data)
    if n > MOST_BYTES:
        raise ValueError(f"a suffix array takes at most {MOST_BYTES} bytes, not {n}")
    keys = np.sort((_windows(data, _FIRST) << _BITS) | np.arange(n, dtype=np.uint64))
    order = (keys & _LOW).astype(np.int64)
    slots = np.arange(n)
    parts = keys >> _BITS
    # Of two suffixes that look alike for lack of bytes, the shorter comes first.
    rank = np.concatenate([np.zeros(n, np.int64), np.arange(_FIRST - 1, -1, -1)])
    done = _FIRST
    while True:
        new = np.ones(len(parts), bool)
        new[1:] = parts[1:] != parts[:-1]
        heads = np.maximum.accumulate(np.where(new, slots, 0))
        rank[order[slots]] = heads + _FIRST
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots, heads = slots[tied], heads[tied]
        if done >= depth or not len(slots):
            return order
        at = order[slots]
        following = rank[np.minimum(at + done, n + _FIRST - 1)]
        keys = (heads.astype(np.uint64) << (_BITS + _BITS)) | (following.astype(np.uint64) << _BITS) | at.astype(np.uint64)
        keys.sort()
        order[slots] = (keys & _LOW).astype(np.int64)
        parts = keys >> _BITS
        done *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, cap: int) -> np.ndarray:
    """For each place in ``order``, how many bytes its suffix shares with the one before, up to ``cap``.

    Kasai's bound: a suffix shares with its predecessor at least one byte less
    than the suffix one position earlier does. Positions are taken from coarse to
    fine, so that each level is one array operation that starts from the bound. The
    bound needs the order of the bytes past the shared ones, which is unknown where the
    shared part was cut at ``cap``; counting starts anew there.
    """
    n = len(data)
    words = np.concatenate([_windows(data, 8), np.zeros(cap + 8, np.uint64)])
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)

    def extend(at: np.ndarray, known: np.ndarray) -> None:
        other, live = before[at], np.flatnonzero(before[at] >= 0)
        while len(live):
            a, b = at[live] + known[live], other[live] + known[live]
            apart = words[a] ^ words[b]
            same = apart == 0
            ends = live[~same]
            for k in range(1, 8):
                known[ends] += apart[~same] < np.uint64(1 << (8 * (8 - k)))
            live = live[same]
            known[live] += 8
            live = live[known[live] < cap]
        # Zeros stand after the end, which is no byte that two suffixes can share.
        shared[at] = np.minimum(np.minimum(known, cap), n - np.maximum(at, other))

    step = 128
    extend(np.arange(0, n, step), np.zeros(-(-n // step), np.int64))
    while step > 1:
        half = step // 2
        at = np.arange(half, n, step)
        earlier = shared[at - half]
        extend(at, np.where(earlier < cap, np.maximum(earlier - half, 0), 0))
        step = half
    shared[order[:1]] = 0
    return shared[order]
