"""Repeated passages against a count of every byte string, with passages far above the length."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa

from starhouse.llm.repeated_passages import _repeats, remove_repeated_passages
from starhouse.llm.suffix_arrays import common_prefixes, suffix_array
from starhouse.llm.storage import table

_RNG = np.random.default_rng(11)


def _text(size: int) -> bytes:
    return bytes(_RNG.integers(97, 101, size).astype(np.uint8))


def _judge(texts: list[bytes], length: int) -> list[tuple]:
    """Bytes removed, runs and digest of the rest for each text, by counting all strings."""
    counts = Counter(hash(t[k : k + length]) for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, np.int64)
        for k in range(len(t) - length + 1):
            if counts[hash(t[k : k + length])] > 1:
                gone[k] += 1
                gone[k + length if k + length < len(t) else len(t)] -= 1
        gone = np.cumsum(gone)[: len(t)] > 0
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        out.append((len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return out


def test_common_prefixes_beyond_the_cap():
    shared = _text(900)
    data = b"\x00".join([_text(300) + shared, shared[100:] + _text(200), _text(50) + shared[:700], shared])
    for cap in (60, 200):
        order = suffix_array(np.frombuffer(data, np.uint8), cap)
        got = common_prefixes(np.frombuffer(data, np.uint8), order, cap)
        for place in range(1, len(order)):
            a, b = data[order[place - 1] :][:cap], data[order[place] :][:cap]
            same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert got[place] == same


def test_merged_shards_find_what_one_finds():
    shared = _text(700)
    passages = [_text(100) + shared, shared[50:] + _text(90), _text(400), shared[300:] + _text(10), _text(450)]
    rows = pa.RecordBatch.from_arrays(
        [pa.array([7] * 5), pa.array(range(5)), pa.array(range(5)), pa.array(passages, pa.binary()), pa.array([1, 1, 1, 1, 2])],
        names=["anchor", "p1", "p2", "passage", "n"],
    )
    spans = {}
    for shard_bytes in (1, 800, 1 << 20):
        found = [x for batch in _repeats(200, shard_bytes)(iter([rows])) for x in batch.to_pylist()]
        spans[shard_bytes] = sorted((x["p1"], x["start"], x["stop"]) for x in found)
    assert spans[1] == spans[800] == spans[1 << 20] == [(0, 150, 800), (1, 0, 650), (3, 0, 400), (4, 0, 450)]


def test_documents_equal_a_count_of_all_strings(spark, small):
    rows = table(spark, small, "documents").select("doc_id", "text").collect()
    want = _judge([(r.text or "").encode() for r in rows], 200)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_passages(spark, small).collect()}
    assert got == {r.doc_id: x for r, x in zip(rows, want, strict=True)}
