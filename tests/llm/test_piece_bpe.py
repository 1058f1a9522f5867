"""SentencePiece merging against the library."""

import hashlib
import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from starhouse.llm.piece_bpe import PieceCodec, decode, encode, encode_documents
from starhouse.llm.storage import table

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
#: Made-up texts: empty, spaces, special names as plain text, bytes without a piece, very long words.
TEXTS = [
    None, "", " ", "   a  b ", "\n\t", "<s>x</s> <0x0A> <unk>", "a▁b▁", "\x00 \x01", "日本語🎈數据数据", " " * 90 + "x",
    "z" * 30_000, "don't  I'LL 12 345.50", "\U0010ffff", "é é", "aaaa" * 40 + " the theatre", "x = {'a': [1, 2]}\r\n" * 300,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_texts_equal_the_library(spark, library):
    rows = [(k, text, "other", 1) for k, text in enumerate(TEXTS)] + [(None, "no id", "", 0), (3, "again", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string, decoded int")
    got = decode(encode(docs, MODEL), MODEL).collect()
    want = [(k, library.encode(text or "")) for k, text, *_ in rows]
    assert [(r.doc_id, r.ids) for r in got] == want
    assert [r.decoded for r in got] == [library.decode(ids) for _, ids in want]
    assert decode(encode(docs.limit(0), MODEL), MODEL).count() == 0


def test_any_ids_decode_as_the_library_does(spark, library):
    rng = np.random.default_rng(3)
    lists = [rng.integers(0, top, 6).tolist() for top in (5, 262, 300, 32_000) for _ in range(50)] + [[], None]
    df = spark.createDataFrame([(k, ids) for k, ids in enumerate(lists)], "doc_id int, ids array<int>")
    got = [r.decoded for r in decode(df, MODEL).collect()]
    assert got == [None if ids is None else library.decode(ids) for ids in lists]


def test_long_and_short_words_merge_alike():
    with open(MODEL, "rb") as file:
        codec = PieceCodec(file.read())
    rng = np.random.default_rng(4)
    for size in range(1, 60):
        word = "▁" * int(rng.integers(0, 9)) + "".join(rng.choice(list("theandio"), size))
        assert codec._merged(word) == codec._merged_by_heap(word)


def test_documents_equal_the_library(spark, library, odd):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = {}
    for row in table(spark, odd, "documents").select("doc_id", "text").collect():
        ids = library.encode(row.text or "")
        want[row.doc_id] = (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in encode_documents(spark, odd).collect()}
    assert got == want
