"""SentencePiece merge vocabularies: texts to token ids and back.

A text is merged from its characters: an agenda yields the neighbouring pair of
symbols whose union has the best score, the leftmost first among equals, until no
pair forms a piece. Two characters that no piece holds side by side are never merged
over, so a text falls into words that are merged each by itself and remembered.
Every word is compared with the sentencepiece library in the Arrow batch in which a
task first merges it. Characters without a piece become the pieces of their bytes.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starhouse.llm.storage import table

_SPACE = "▁"
#: Words that a task remembers before it starts anew.
_MOST_WORDS = 500_000
#: Words above this number of characters are not remembered.
_LONG_WORD = 100
#: Words up to this number of characters have a list for an agenda.
_SHORT_WORD = 64
#: The place of a pair that forms no piece.
_NEVER = 1 << 30


class PieceCodec:
    """Encodes and decodes with one model file's vocabulary.

    The vocabulary must be of the merge type, have a piece for every byte and keep
    repeated spaces; others are refused.
    """

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        spelled = [i for i in every if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        names = {i: library.id_to_piece(i) for i in spelled}
        self.ids = {name: i for i, name in names.items()}
        self.bytes = {int(library.id_to_piece(i)[1:-1], 16): i for i in every if library.is_byte(i)}
        if len(self.bytes) < 256 or library.normalize("a  b") != "▁a▁▁b":
            raise ValueError("the vocabulary must have a piece for each byte and keep repeated spaces")
        # Equal scores have equal places, so that the leftmost of their pairs goes first.
        scores = sorted({library.get_score(i) for i in spelled}, reverse=True)
        place = {score: k for k, score in enumerate(scores)}
        self.order = {name: place[library.get_score(i)] for i, name in names.items()}
        self.split, joined = _word_pattern(names.values())
        # A character that never merges keeps a checked word apart from the space before a text.
        self.mark = next(c for c in map(chr, range(0x21, 0x3000)) if c not in joined and library.normalize(c) == _SPACE + c)
        self.mark_size = len(library.encode(self.mark))
        self.seen: dict[str, bytes] = _Words(self)
        self.unchecked: list[tuple[str, list[int]]] = []
        spellings = [b""] * len(every)
        for i, name in names.items():
            spellings[i] = name.replace(_SPACE, " ").encode()
        for byte, i in self.bytes.items():
            spellings[i] = bytes([byte])
        self.spellings = pa.array(spellings, pa.large_binary())
        self.spaced = np.array([names.get(i, "").startswith(_SPACE) for i in every])
        self.plain = np.array([i in names for i in every])
        self.special = np.array([library.is_unknown(i) for i in every])

    def merge(self, word: str) -> list[int]:
        """Ids of one part of a text, merged pair by pair in the order of the scores."""
        parts = self._merged(word) if len(word) <= _SHORT_WORD else self._merged_by_heap(word)
        out = []
        for part in parts:
            found = self.ids.get(part)
            if found is None:
                out += [self.bytes[x] for x in part.encode()]
            else:
                out.append(found)
        return out

    def _merged(self, word: str) -> list[str]:
        """The agenda of a short word is a list that is searched for its best pair."""
        parts, place = list(word), self.order.get
        agenda = [place(a + b, _NEVER) for a, b in pairwise(word)]
        while agenda and (best := min(agenda)) < _NEVER:
            k = agenda.index(best)
            merged = parts[k] = parts[k] + parts.pop(k + 1)
            del agenda[k]
            if k:
                agenda[k - 1] = place(parts[k - 1] + merged, _NEVER)
            if k < len(agenda):
                agenda[k] = place(merged + parts[k + 1], _NEVER)
        return parts

    def _merged_by_heap(self, word: str) -> list[str]:
        """For long words a heap holds the agenda and a linked list the symbols."""
        n, order = len(word), self.order
        parts = list(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(place, k, 2) for k in range(n - 1) if (place := order.get(word[k : k + 2])) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, size = heapq.heappop(agenda)
            right = after[left]
            if not parts[left] or right >= n or len(parts[left]) + len(parts[right]) != size:
                continue  # one of the two has been merged since
            parts[left] += parts[right]
            parts[right] = ""
            after[left] = following = after[right]
            if following < n:
                before[following] = left
            for a in (before[left], left):
                if a >= 0 and after[a] < n:
                    pair = parts[a] + parts[after[a]]
                    if (place := order.get(pair)) is not None:
                        heapq.heappush(agenda, (place, a, len(pair)))
        return [part for part in parts if part]

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        return b"".join(map(self.seen.__getitem__, self.split.findall(self.library.normalize(text))))

    def check(self) -> None:
        """Compare the words merged since the last call with the library."""
        words = [self.mark + word.replace(_SPACE, " ") for word, _ in self.unchecked]
        for (word, ids), found in zip(self.unchecked, self.library.encode(words, num_threads=1), strict=True):
            if found[self.mark_size :] != ids:
                raise ValueError(f"the sentencepiece library encodes {word[:100]!r} otherwise; is it a merge-type vocabulary?")
        self.unchecked.clear()
        if len(self.seen) > _MOST_WORDS:
            self.seen.clear()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of ids stand for; a null list gives a null text.

        All pieces of a batch are laid end to end in one step. The library decodes the
        few lists that start with no ordinary piece, hold the unknown id or give bytes
        that are no text.
        """
        flat = ids.flatten()
        numbers = flat.to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]).astype(np.int64)
        spelled = self.spellings.take(flat)
        data = spelled.buffers()[2] or pa.py_buffer(b"")
        ends = np.frombuffer(spelled.buffers()[1], np.int64)[: len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
        start, stop = ends[bounds[:-1]], ends[bounds[1:]]
        some = np.flatnonzero(np.diff(bounds))
        first = numbers[bounds[some]]
        start = start.copy()
        start[some] += self.spaced[first]  # the space that encoding puts before a text
        odd = set(some[~self.plain[first]].tolist())
        odd |= set((np.searchsorted(bounds, np.flatnonzero(self.special[numbers]), side="right") - 1).tolist())
        raw, texts = data.to_pybytes(), []
        for row, (a, b) in enumerate(zip(start.tolist(), stop.tolist(), strict=True)):
            try:
                text = None if row in odd else raw[a:b].decode()
            except UnicodeDecodeError:
                text = None
            texts.append(self.library.decode(ids[row].as_py() or []) if text is None else text)
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


class _Words(dict):
    """Merged words, as 32-bit integers."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        ids = self.codec.merge(word)
        self.codec.unchecked.append((word, ids))
        out = np.array(ids, np.int32).tobytes()
        if len(word) < _LONG_WORD:
            self[word] = out
        return out


def _word_pattern(names) -> tuple[re.Pattern, set[str]]:
    """How texts fall into words that no piece reaches across, and the characters that merge.

    Characters side by side in some piece belong together, and so do those linked through
    others. Spaces belong to what follows them, unless a piece has them elsewhere: then all
    characters belong together.
    """
    group: dict[str, str] = {}

    def head(c: str) -> str:
        while group.setdefault(c, c) != c:
            c = group[c]
        return c

    inner = False
    for name in names:
        if len(name) > 1:
            rest = name.lstrip(_SPACE)
            inner |= _SPACE in rest
            for c in rest:
                group[head(c)] = head(rest[0])
    if inner:
        return re.compile("(?s:.+)"), {_SPACE, *group}
    members: dict[str, list[str]] = {}
    for c in group:
        members.setdefault(head(c), []).append(c)
    runs = [f"{_SPACE}*[{re.escape(''.join(x))}]+" for x in sorted(members.values(), key=len, reverse=True)]
    return re.compile("|".join([*runs, f"{_SPACE}+", "(?s:.)"])), {_SPACE, *group}


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id and ``ids``, for each row of ``docs``.

    No begin or end ids are added. A null or empty text has no ids. Rows may repeat
    ids or have none; other columns are left out.
    """
    model = _model(docs, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        for batch in batches:
            found = [codec.encode(text.as_py() or "") for text in batch.column(1)]
            codec.check()
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for, to the output of ``encode``."""
    model = _model(encoded, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, codec.decode(batch.column(1))], names=["id", "ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def _model(df: DataFrame, model_file: str):
    """The model file's bytes for all tasks; its size depends on the vocabulary alone."""
    with open(model_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode(encode(table(spark, location, "documents"), file), file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
