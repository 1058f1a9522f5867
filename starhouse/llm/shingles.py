"""Hashed word shingles and MinHash values of many texts at a time, in numpy."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 20
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 2 * _CHUNK)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _powers[:] = [np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, inverse)]
    return _powers[0][:n], _powers[1][:n]


def _chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        batch.append(data)
        size += len(data) + 1
        if size >= _CHUNK:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


@dataclass
class Words:
    """The words of some texts, one after another."""

    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: the byte after each word
    hashes: np.ndarray
    lines: np.ndarray  #: number of each word's line
    offsets: np.ndarray  #: first byte of each text, and the end
    texts: np.ndarray  #: first word of each text, and the end

    def windows(self, words: int = WORDS) -> np.ndarray:
        """The hash of each ``words`` words in a row: their hashes, each times a multiplier of its place."""
        places = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
        found = np.zeros(max(0, len(self.hashes) - words + 1), np.uint64)
        for k in range(words):
            found += self.hashes[k : k + len(found)] * places[k]
        return mix(found)


def hashed_words(texts: Iterable[str | None]) -> Iterator[Words]:
    """The words of all texts in order, those of about a megabyte at a time.

    Words are runs of characters other than space, tab and line breaks, with A-Z lower-cased.
    """
    for batch in _chunks(texts):
        data = np.frombuffer(b"\n".join(batch) + b"\n", np.uint8)
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        gap = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(np.diff(gap, prepend=True))
        starts, ends = edges[0::2], edges[1::2]
        up, down = _weights(len(data))
        sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up)
        first = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        word = mix((sums[ends - 1] - first) * down[starts] + (ends - starts).astype(np.uint64))
        offsets = np.concatenate([[0], np.cumsum([len(x) + 1 for x in batch])])
        lines = np.searchsorted(np.flatnonzero(data == 10), starts)
        yield Words(starts, ends, word, lines, offsets, np.searchsorted(starts, offsets))


def shingle_sets(texts: Iterable[str | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its shingles of ``words`` words.

    A text with fewer words has its whole sequence as one shingle; a text without words,
    or null, has none.
    """
    places = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for found in hashed_words(texts):
        word, windows = found.hashes, found.windows(words)
        for a, b in zip(found.texts[:-1], found.texts[1:], strict=True):
            if b - a >= words:
                yield np.unique(windows[a : b - words + 1])
            elif b > a:
                yield mix(np.array([(word[a:b] * places[: b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield np.empty(0, np.uint64)


def multipliers(n: int, seed: int) -> np.ndarray:
    """``n`` odd 32-bit multipliers, each of which reorders hashes in its own way."""
    return (mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def min_hashes(shingles: np.ndarray, by: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of a set under each multiplier."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(by), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, (by[:, None] * low[None, at : at + 4096]).min(axis=1), out=least)
    return least


def band_keys(hashes: np.ndarray, width: int, tag: int) -> np.ndarray:
    """One 64-bit key for each run of ``width`` hashes; ``tag`` and the place tell bands apart.

    ``hashes`` are those of one set, or a row for each of several.
    """
    bands = hashes.reshape(*hashes.shape[:-1], -1, width).astype(np.uint64)
    keys = mix(np.arange(bands.shape[-2], dtype=np.uint64) + np.uint64(tag << 32))
    for k in range(width):
        keys = mix(keys ^ bands[..., k])
    return keys.view(np.int64)


def set_id(shingles: np.ndarray) -> bytes:
    """A 128-bit digest of a whole set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
