"""Byte-level BPE: texts to token ids and back.

Most words of a text are tokens as a whole. A minimal perfect hash over the
vocabulary finds those with one look at one slot. The others are merged from their
bytes: the bytes form a linked list, and a heap yields the neighbouring pair with
the lowest rank, so long words cost little more than their length.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.storage import table

#: How the rank files' vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MASK = (1 << 64) - 1


class PerfectHash:
    """A slot of its own for each of n keys among n slots.

    Keys are dealt to buckets. Each bucket, the fullest first, gets the first number
    that sends its keys to free slots; a bucket of one key is sent to a free slot directly.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 4)
        self.moves = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.size
        members: list[list[bytes]] = [[] for _ in self.moves]
        for key in keys:
            members[xxhash.xxh3_64_intdigest(key) % self.buckets].append(key)
        order = sorted(range(self.buckets), key=lambda x: -len(members[x]))
        for at, bucket in enumerate(order):
            if len(members[bucket]) < 2:
                break
            prints = [xxhash.xxh3_64_intdigest(key) for key in members[bucket]]
            move = 0
            while True:
                slots = {self._slot(x, move) for x in prints}
                if len(slots) == len(prints) and all(self.keys[x] is None for x in slots):
                    break
                move += 1
            self.moves[bucket] = move
            for key, x in zip(members[bucket], prints, strict=True):
                self.keys[self._slot(x, move)] = key
        free = iter([x for x, key in enumerate(self.keys) if key is None])
        for bucket in order:
            if len(members[bucket]) == 1:
                slot = next(free)
                self.moves[bucket] = -slot - 1
                self.keys[slot] = members[bucket][0]

    def _slot(self, x: int, move: int) -> int:
        return (((x ^ (move * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9 & _MASK) >> 32) % self.size

    def find(self, key: bytes) -> int:
        """The slot of ``key``, or -1 if it is none of the keys."""
        x = xxhash.xxh3_64_intdigest(key)
        move = self.moves[x % self.buckets]
        slot = -move - 1 if move < 0 else self._slot(x, move)
        return slot if self.keys[slot] == key else -1


class Codec:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.whole = PerfectHash(list(self.ranks))
        self.slots = [self.ranks[key] for key in self.whole.keys]

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one part of a split text."""
        slot = self.whole.find(word)
        return [self.slots[slot]] if slot >= 0 else self._merged(word)

    def _merged(self, word: bytes) -> list[int]:
        n, rank_of = len(word), self.ranks.get
        after, before = list(range(1, n + 2)), list(range(-1, n))
        # The rank of the pair that starts at each place, -1 where none does.
        pairs = [rank_of(word[k : k + 2], -1) for k in range(n)]
        pairs[n - 1 :] = [-1]
        heap = [rank * n + k for k, rank in enumerate(pairs) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), n)
            if pairs[left] != rank:
                continue  # one of the two has been merged since
            right = after[left]
            after[left] = end = after[right]
            pairs[right] = pairs[left] = -1
            if end < n:
                before[end] = left
                pairs[left] = rank = rank_of(word[left : after[end]], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank * n + left)
            if left:
                start = before[left]
                pairs[start] = rank = rank_of(word[start:end], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank * n + start)
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[word[at : after[at]]])
            at = after[at]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Seen(dict):
    """Encoded words, as 32-bit integers."""

    most = 500_000

    def __init__(self, codec: Codec):
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.codec.encode_word(word.encode())).tobytes()
        if len(word) < 100:
            self[word] = ids
        return ids


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id and ``ids``, for each row of ``docs``. A null text has none."""
    codec = _codec(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = regex.compile(PATTERN), _Seen(codec.value)
        for batch in batches:
            found = []
            for text in batch.column(1):
                if len(seen) > seen.most:
                    seen.clear()
                found.append(b"".join(map(seen.__getitem__, split.findall(text.as_py() or ""))))
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=[id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decode(encoded: DataFrame, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to the output of ``encode``."""
    codec = _codec(encoded, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [codec.value.decode(ids.values.to_pylist()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[id_col, "ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, decoded binary")


def _codec(df: DataFrame, rank_file: str):
    with open(rank_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(Codec(file.read()))


def encode_documents(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decode(encode(table(spark, location, "documents"), file), file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
