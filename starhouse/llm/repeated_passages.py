"""Removal of byte strings that occur more than once, by suffix arrays.

A string of ``length`` bytes is repeated if it also starts anywhere else, in the
same text or another. Suffix arrays of parts of a corpus that are cut without
regard to content would have to be merged each with each. So shards are cut by
content: each start of a string belongs to the anchor, the 32 bytes with the
smallest hash within the string, which is the same wherever the string occurs.
Starts whose anchor occurs once cannot be repeated. The others go, with the
passage they start in, to the shard of their anchor. There a suffix array
(Larsson-Sadakane refinement) and Kasai's common prefixes show which starts
share ``length`` bytes. An anchor with more passages than one shard can hold is
spread over several suffix arrays, merged by binary search.

Texts with the same content are one text to these steps, and passages with the
same content one passage, so groups of copies do not grow a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starhouse.llm.shingles import mix
from starhouse.llm.storage import saved, table
from starhouse.llm.suffix_arrays import common_prefixes, suffix_array

LENGTH = 200
_ANCHOR = 32
_BATCH = 1 << 20
#: Starts in one passage at most; longer runs are cut.
_RUN = 1 << 16
#: Bytes of passages in one suffix array, beyond the last passage.
_SHARD = 3 << 18


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """Find every byte covered by a string of ``length`` bytes that occurs again.

    Returns one row per row of ``docs``: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` (of the bytes that are
    left, concatenated). All strings are judged on the input. A null text counts as empty. Texts shorter than ``length`` bytes
    lose nothing. Rows may repeat ids or have none; each row counts as an
    occurrence of its text.
    """
    rows = _rows(docs, id_col, text_col)
    copied, changed = _judged(rows, length)
    facts = rows.select("id", "t1", "t2", F.length("text").alias("n_bytes"), F.sha2("text", 256).alias("sha"))
    gone, empty = F.col("copies").isNotNull(), F.lit(b"")
    return (
        facts.join(copied, ["t1", "t2"], "left")
        .join(changed, ["t1", "t2"], "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n_bytes").cast("long").alias("n_bytes"),
            F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
            F.when(gone, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(gone, F.sha2(empty, 256)).otherwise(F.coalesce(F.sha2("kept", 256), "sha")).alias("kept_sha256"),
        )
    )


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """The rows of ``docs`` with all their columns, repeated strings cut out of the text.

    Characters that are cut in the middle go as a whole. Texts that lose nothing,
    null ones too, stay as they are.
    """
    copied, changed = _judged(_rows(docs, id_col, text_col), length)
    copied = copied.select("t1", "t2", F.lit("").alias("text"))
    changed = changed.select("t1", "t2", "kept")
    data = docs[text_col].cast("binary")
    t1, t2 = F.xxhash64(data), F.xxhash64(F.lit(1), data)
    # Columns are named through their tables, since a caller may have any names.
    joined = docs.join(copied, (t1 == copied["t1"]) & (t2 == copied["t2"]), "left").join(
        changed, (t1 == changed["t1"]) & (t2 == changed["t2"]), "left"
    )
    text = F.coalesce(copied["text"], _readable(changed["kept"]), docs[text_col])
    return joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns))


@F.pandas_udf(StringType())
def _readable(data: pd.Series) -> pd.Series:
    return data.map(lambda x: None if x is None else bytes(x).decode("utf-8", "ignore"))


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and texts as bytes, with two fingerprints that name each text."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", "text", F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2")
    )


def _judged(rows: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Texts that occur as a whole again, which lose everything, and what others lose."""
    text = ["t1", "t2"]
    copied = saved(
        rows.where(F.length("text") >= length)
        .groupBy(*text)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
        .where("copies > 1"),
        "passages-copied",
    )
    spans, suspects = _spans(rows, copied, length)
    parts = suspects.select(*text, "text").join(spans, text)
    changed = parts.join(copied, text, "left_anti").mapInArrow(_without_spans, _CHANGED)
    return copied.select(*text, "copies"), saved(changed, "passages-changed")


_CHANGED = "t1 long, t2 long, n_removed long, n_spans long, kept binary"


def _spans(rows: DataFrame, copied: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of repeated bytes by text, and the texts that share an anchor with another place.

    Of rows with equal texts only those with the smallest id take part: the
    others add nothing to what their text shares with other texts.
    """
    text = ["t1", "t2"]
    anchors = saved(
        rows.where(F.length("text") >= length)
        .select(*text, "id", "text")
        .mapInArrow(_anchors(length), f"t1 long, t2 long, id {rows.schema['id'].dataType.simpleString()}, anchor array<long>, start array<int>, stop array<int>")
        .withColumn("row", F.monotonically_increasing_id()),
        "passages-anchors",
    )
    single = anchors.join(copied, text, "left").where("copies is null or id <=> first")
    each = single.select("row", F.explode(F.arrays_zip("anchor", "start", "stop")).alias("a")).select("row", "a.*")
    shared = each.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    runs = (
        each.join(saved(shared, "passages-shared"), "anchor")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "stop", "anchor")).alias("runs"))
        .join(anchors.select("row", "t1", "t2", "id"), "row")
        .groupBy(*text, "id")  # rows that repeat an id and a text, and parts of very long texts
        .agg(F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"))
        .select(F.col("t1").alias("r1"), F.col("t2").alias("r2"), F.col("id").alias("run_id"), "runs")
    )
    same = (F.col("t1") == F.col("r1")) & (F.col("t2") == F.col("r2")) & F.col("id").eqNullSafe(F.col("run_id"))
    suspects = saved(rows.join(runs, same).select(*text, "text", "runs"), "passages-suspects")
    passages = saved(
        suspects.mapInArrow(_cut(length), "t1 long, t2 long, start int, anchor long, passage binary")
        .withColumn("p1", F.xxhash64("anchor", "passage"))
        .withColumn("p2", F.xxhash64(F.lit(1), "anchor", "passage")),
        "passages-cut",
    )
    repeated = saved(
        passages.groupBy("anchor", "p1", "p2", "passage")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_repeats(length), "p1 long, p2 long, start int, stop int"),
        "passages-repeated",
    )
    spans = (
        passages.select(*text, F.col("start").alias("at"), "p1", "p2")
        .join(repeated, ["p1", "p2"])
        .groupBy(*text)
        .agg(F.collect_set(F.struct((F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("stop")).alias("stop"))).alias("spans"))
    )
    return spans, suspects


def _pieces(text: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Parts of a text that overlap so that each string of ``length`` bytes is whole in one."""
    for at in range(0, max(1, len(text) - length + 1), _BATCH):
        yield at, text[at : at + _BATCH + length - 1]


def anchor_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts with the same anchor in each text.

    Returns ``anchor, start, stop`` of all runs and, for each text, where its runs begin.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(x) for x in texts], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    hashes = mix(np.arange(1, 257, dtype=np.uint64))[data]
    step, factor = 1, 0x9E3779B97F4A7C15
    while step < _ANCHOR:
        hashes = hashes[:-step] + np.uint64(factor) * hashes[step:]
        step, factor = 2 * step, factor * factor % (1 << 64)
    hashes = mix(hashes)
    low = np.uint64((1 << 24) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    size, window = 1, length - _ANCHOR + 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if window > size:
        least = np.minimum(least[: size - window], least[window - size :])
    place = (least & low).astype(np.int64)
    anchor = hashes[place].view(np.int64)
    marks = np.zeros(len(data) + 1, np.int64)
    long_enough = sizes >= length
    np.add.at(marks, offsets[:-1][long_enough], 1)
    np.add.at(marks, (offsets[1:] - length + 1)[long_enough], -1)
    new = np.zeros(len(anchor), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    new[offsets[:-1][long_enough]] = True
    starts = np.flatnonzero(np.cumsum(marks[: len(anchor)]) > 0)
    new = new[starts]
    # In text that repeats itself one anchor follows the next with the same hash. Such
    # a run is cut once, which shows that its anchor occurs twice.
    moved = np.zeros(len(starts), bool)
    moved[1:] = np.diff(place[starts]) != 0
    moves = np.cumsum(moved & ~new)
    heads = np.maximum.accumulate(np.where(new, np.arange(len(starts)), 0))
    new |= moved & (moves - moves[heads] == 1) if len(starts) else new
    new[::_RUN] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    begin, end = starts[first], starts[last] + 1
    bounds = np.searchsorted(begin, offsets)
    base = np.repeat(offsets[:-1], np.diff(bounds))
    return anchor[begin], begin - base, end - base, bounds


def _anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, at, size = [], [], [], 0
            for row, value in enumerate(batch.column(3)):
                for offset, piece in _pieces(value.as_py(), length):
                    rows.append(row)
                    texts.append(piece)
                    at.append(offset)
                    size += len(piece)
                    if size >= _BATCH:
                        yield listed(batch, rows, texts, at)
                        rows, texts, at, size = [], [], [], 0
            if rows:
                yield listed(batch, rows, texts, at)

    def listed(batch: pa.RecordBatch, rows: list[int], texts: list[bytes], at: list[int]) -> pa.RecordBatch:
        anchor, start, stop, bounds = anchor_runs(texts, length)
        base = np.repeat(np.array(at), np.diff(bounds))
        lists = [
            pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(x))
            for x in (anchor, (start + base).astype(np.int32), (stop + base).astype(np.int32))
        ]
        keys = batch.select([0, 1, 2]).take(pa.array(rows))
        return pa.RecordBatch.from_arrays([*keys.columns, *lists], names=["t1", "t2", "id", "anchor", "start", "stop"])

    return find


def _cut(length: int):
    """Cut out the passage of each run: all its strings, from the first start to the last end."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, runs = batch.column(2)[row].as_py(), batch.column(3)[row].values
                start, stop = (runs.field(k).to_numpy() for k in (0, 1))
                passages = [text[a : b + length - 1] for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
                keys = batch.select([0, 1]).take(pa.array(np.full(len(runs), row)))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, runs.field(0), runs.field(2), pa.array(passages, pa.binary())],
                    names=["t1", "t2", "start", "anchor", "passage"],
                )

    return cut


class _Shard:
    """Passages with their suffixes in order and a mark on each start of a repeated string."""

    def __init__(self, rows: list[tuple[int, int, bytes, int]], length: int):
        self.keys = [row[:2] for row in rows]
        self.length = length
        sizes = np.array([len(row[2]) for row in rows], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.data = np.frombuffer(b"".join(row[2] for row in rows), np.uint8)
        owner = np.repeat(np.arange(len(rows)), sizes)
        whole = np.arange(len(self.data)) <= (self.offsets[1:] - length)[owner]
        order = suffix_array(self.data, length)
        group = np.cumsum(common_prefixes(self.data, order, length) < length)
        inside = whole[order]
        self.starts, group = order[inside], group[inside]
        times = np.array([row[3] for row in rows], np.int64)[owner[self.starts]]
        self.repeated = np.bincount(group, weights=times)[group] > 1

    def strings(self) -> np.ndarray:
        """The strings in order; a last byte keeps numpy from dropping zeros at the end."""
        windows = np.lib.stride_tricks.sliding_window_view(self.data, self.length)[self.starts]
        closed = np.concatenate([windows, np.ones((len(windows), 1), np.uint8)], axis=1)
        return np.ascontiguousarray(closed).view(f"S{self.length + 1}").reshape(-1)

    def merge(self, other: _Shard) -> None:
        """Mark the strings that occur in both shards, found by binary search."""
        mine, theirs = self.strings(), other.strings()
        for a, b, marks in ((mine, theirs, self.repeated), (theirs, mine, other.repeated)):
            place = np.minimum(np.searchsorted(b, a), len(b) - 1)
            marks |= b[place] == a

    def spans(self) -> pa.RecordBatch:
        """The bytes that repeated strings cover, as runs of starts in each passage."""
        at = np.sort(self.starts[self.repeated])
        owner = np.searchsorted(self.offsets, at, side="right") - 1
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(owner) > 0)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1 if len(at) else first
        owner, keys = owner[first], np.array(self.keys, np.int64).reshape(-1, 2)
        base = self.offsets[owner]
        columns = [keys[owner, 0], keys[owner, 1], (at[first] - base).astype(np.int32), (at[last] - base + self.length).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["p1", "p2", "start", "stop"])


def _repeats(length: int, shard_bytes: int = _SHARD):
    """Find repeated strings among passages that come sorted by anchor.

    A shard ends between two anchors. Only an anchor with more passages than a
    shard holds has several, which are merged before they are left.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, anchor, parts = [], 0, None, []
        for batch in batches:
            for next_anchor, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if next_anchor != anchor and parts:
                    yield from closed(parts, rows)
                    rows, size, parts = [], 0, []
                elif size >= shard_bytes:
                    if next_anchor != anchor:
                        yield _Shard(rows, length).spans()
                    else:
                        parts.append(merged(parts, rows))
                    rows, size = [], 0
                anchor = next_anchor
                rows.append(row)
                size += len(row[2])
        yield from closed(parts, rows)

    def merged(parts: list[_Shard], rows: list) -> _Shard:
        shard = _Shard(rows, length)
        for part in parts:
            shard.merge(part)
        return shard

    def closed(parts: list[_Shard], rows: list) -> Iterator[pa.RecordBatch]:
        for part in [*parts, *([merged(parts, rows)] if rows else [])]:
            yield part.spans()

    return find


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for t1, t2, text, spans in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            kept, end, removed, runs = [], 0, 0, 0
            for start, stop in sorted((x["start"], x["stop"]) for x in spans):
                if start > end or not runs:
                    kept.append(text[end:start])
                    runs += 1
                    removed += stop - start
                else:
                    removed += max(0, stop - end)
                end = max(end, stop)
            kept.append(text[end:])
            out.append({"t1": t1, "t2": t2, "n_removed": removed, "n_spans": runs, "kept": b"".join(kept)})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("t1", pa.int64()), ("t2", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur again anywhere."""
    return repeated_passages(table(spark, location, "documents"))
