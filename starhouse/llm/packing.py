"""Best-fit packing of tokenized documents into sequences of a fixed length.

Pieces are packed longest first, each into the smallest gap that takes it. Pieces
of one length are interchangeable and so are gaps of one size, so both are kept
sorted as runs: how many pieces have each length, how many sequences have each
gap. A sweep takes the runs of pieces in falling length, finds for each the
successor among the gaps, and lets the pieces' ranks say which gap each one gets;
then the gaps are updated and the next sweep begins. The runs number no more than
there are lengths, whatever the number of documents. Spark counts the lengths,
ranks the pieces and looks up the place of each.
"""

from __future__ import annotations

import bisect
import os
import re
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.storage import saved, table

CAPACITY = 2048
#: Pieces of one length are ranked in this many parts.
_PARTS = 64


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best fit needs.

    A document is its token ids and ``end_id``; longer ones are cut into pieces of
    ``capacity`` tokens, of which the last may be shorter. Returns one row per
    piece: the id, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32``, ``ids`` (little-endian unsigned 32-bit integers, unless
    ``with_ids`` is false), ``sequence_id`` and ``offset`` (its place in the sequence,
    without gaps). A null text counts as empty, so it is one piece with ``end_id`` alone. Rows may repeat
    ids or have none; each is packed.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        config = docs.sparkSession.sparkContext.broadcast(file.read())
    ids = ", ids binary" if with_ids else ""
    pieces = saved(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            _cut(config, capacity, end_id, with_ids),
            f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length int, ids_crc32 long{ids}",
        ),
        "packing-pieces",
    )
    return place(pieces, capacity).withColumnRenamed("id", id_col)


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``."""
    order = ["id", "piece", "ids_crc32"]
    parted = pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(_PARTS)).cast("int"))
    counts = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).collect()  # capacity * _PARTS rows at most
    lengths, before = defaultdict(int), []
    for row in sorted(counts):
        before.append((row.length, row.part, lengths[row.length]))
        lengths[row.length] += row.n
    spark = pieces.sparkSession
    firsts = spark.createDataFrame(before, "length int, part int, before long")
    plan = spark.createDataFrame(best_fit(lengths, capacity), "length int, low long, high long, sequence long, each int, used int")
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1
    # Both tables are bounded by the number of lengths, not by that of the pieces.
    ranked = parted.withColumn("rank", rank).join(F.broadcast(firsts), ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before")).drop("before", "part")
    rule = F.broadcast(plan.withColumnRenamed("length", "of"))
    within = F.col("rank") - F.col("low")
    return ranked.join(
        rule, (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    ).select(
        *pieces.columns,
        (F.col("sequence") + F.floor(within / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("used") + within % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )


def best_fit(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place runs of equal pieces into runs of equal gaps, longest pieces first.

    ``lengths`` says how many pieces have each length. A row ``length, low, high,
    sequence, each, used`` of the result puts the pieces of that length with rank
    ``low`` to ``high - 1`` into sequences from ``sequence`` on, ``each`` of them into
    one, after the ``used`` tokens that are there.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences, as first and number
    sizes: list[int] = []
    plan, opened = [], 0

    def add(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                gaps[size] = []
                bisect.insort(sizes, size)
            gaps[size].append((first, number))

    for length in sorted(lengths, reverse=True):
        rank, total = 0, lengths[length]
        while rank < total:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-(total - rank) // (capacity // length))
                add(capacity, opened, number)
                opened += number
                continue
            size = sizes[at]
            first, number = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            each = size // length
            taken = min(number, -(-(total - rank) // each))
            placed = min(total - rank, taken * each)
            plan.append((length, rank, rank + placed, first, each, capacity - size))
            last = placed - (taken - 1) * each
            add(size - each * length, first, taken - 1)
            add(size - last * length, first + taken - 1, 1)
            add(size, first + taken, number - taken)
            rank += placed
    return plan


#: Characters for which the tokenizer's steps are done here: Latin letters, signs and common white space.
_PLAIN = [*range(0x09, 0x0E), *range(0x20, 0x7F), *range(0xA1, 0x130), *range(0x131, 0x180), *range(0x2010, 0x2028)]


def _class(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in _PLAIN if unicodedata.category(chr(c)).startswith(kind))


class WordEncoder:
    """Token ids of a word-level BPE tokenizer, with the words it has seen kept.

    The tokenizer lower-cases a text, splits it into words, digits and runs of
    signs, and encodes each alone. Texts of plain Latin characters are split here
    and only new words are given to it; all other texts it encodes whole.
    """

    _most = 500_000

    def __init__(self, config: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(config)
        self._tokenizer.encode_special_tokens = True
        self._other = re.compile("[^" + "".join(re.escape(chr(c)) for c in _PLAIN) + "]")
        letter, digit = _class("L"), _class("N")
        self._words = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{digit}]|[^\s{letter}{digit}]+")
        self._seen = _Seen(self._encode_word)
        self._model = self._tokenizer.model
        # The vocabulary writes each byte as a character: printable ones as they are, the rest from 256 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [x for x in range(256) if x not in shown]
        self._shown = {x: 256 + k for k, x in enumerate(hidden)}

    def _encode_word(self, word: str) -> bytes:
        written = word.encode().decode("latin-1").translate(self._shown)
        return b"".join(x.id.to_bytes(4, "little") for x in self._model.tokenize(written))

    def _encode(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join(x.to_bytes(4, "little") for x in ids)

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self._other.search(text):
            return self._encode(text)
        if len(self._seen) > self._most:
            self._seen.clear()
        return b"".join(map(self._seen.__getitem__, self._words.findall(text.lower())))


class _Seen(dict):
    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self._encode(word)
        return ids


def _cut(config, capacity: int, end_id: int, with_ids: bool):
    schema = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64()] + [pa.binary()] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, width = WordEncoder(config.value), end_id.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows, values = [], [[] for _ in kinds]
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append(row)
                    for column, value in zip(values, (piece, at // 4, len(part) // 4, zlib.crc32(part), part), strict=False):
                        column.append(value)
            columns = [pa.array(x, kind) for x, kind in zip(values, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], names=schema)

    return cut


def pack_documents(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; ``tokenizers`` is the folder of tokenizer files."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(table(spark, location, "documents"), file, with_ids=False)
