"""Tokenizing, packing, vector search and URL filtering against libraries and brute force."""

import base64
import os
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starhouse.llm.byte_bpe import PATTERN, Codec, decode, encode
from starhouse.llm.packing import WordEncoder, best_fit, pack
from starhouse.llm.suffix_arrays import common_prefixes, suffix_array
from starhouse.llm.top_products import top_products
from starhouse.llm.url_filter import RULES, judge_urls, site_parts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
TEXTS = ["It's  12½ a​b\n\n x", "", None, "<|endoftext|> Σας ΣΑΣ İx", "日本語 é é\x85\x1c", "z" * 3000, "don't I'LL '' 's " * 900]


def test_byte_bpe_equals_library(spark):
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    for row in decode(encode(docs, RANKS), RANKS).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    with open(RANKS, "rb") as file:
        whole = Codec(file.read()).whole
    assert sorted(whole.keys) == sorted(ranks) and whole.find(b"no such token") == -1


def test_words_equal_library():
    with open(WORDS, encoding="utf-8") as file:
        config = file.read()
    library, encode_text = Tokenizer.from_str(config), WordEncoder(config)
    library.encode_special_tokens = True
    for text in [x or "" for x in TEXTS] + [f"a{chr(c)}b {chr(c)}" for c in range(0x20, 0x2100)]:
        want = np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encode_text(text) == want, text[:20]


def test_packing_leaves_no_gaps(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS * 5)), "doc_id int, text string")
    rows = sorted(pack(docs, WORDS, capacity=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    used = Counter()
    for row in rows:
        assert row.offset == used[row.sequence_id] and len(row.ids) == 4 * row.length
        used[row.sequence_id] += row.length
    assert max(used.values()) <= 64 and len(used) <= -(-sum(used.values()) // 64) + 1
    assert pack(docs.limit(0), WORDS).count() == 0


def test_best_fit_places_each_piece_once():
    lengths = {7: 5, 5: 3, 3: 11, 2: 1, 1: 4}
    placed = Counter()
    for length, low, high, _, each, used in best_fit(lengths, 10):
        placed[length] += high - low
        assert used + each * length <= 10
    assert placed == lengths


def test_suffix_array_and_prefixes():
    data = b"ab\x00ab\x00abcab" * 9 + b"\x00\x00"
    order = suffix_array(np.frombuffer(data, np.uint8), 1000)
    assert order.tolist() == sorted(range(len(data)), key=lambda k: data[k:])
    shared = [len(os.path.commonprefix([data[a:], data[b:]])) for a, b in zip(order[:-1], order[1:], strict=True)]
    assert common_prefixes(np.frombuffer(data, np.uint8), order, 50).tolist() == [0, *(min(50, x) for x in shared)]


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-9, 9, 6).tolist()) for i in range(300)] + [(300, None), (301, [1, None]), (None, [1]), (302, [])]
    df = spark.createDataFrame(vectors, "vec_id long, vector array<int>")
    got = sorted(map(tuple, top_products(df, df.where("vec_id % 50 = 0"), 5).collect()))
    full = {i: v + [0] * (6 - len(v)) for i, v in vectors if i is not None and v is not None and None not in v}
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(np.dot(v, full[q])), i) for i, v in full.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == want
    assert top_products(df.limit(0), df.limit(0), 5).count() == 0


def test_url_rules(spark):
    urls = ["HTTP://WWW.Example.com/en/x?q", "https://a.example.com/en/", "http://b.com", "http://c.net/es/1#a", None, "no url", "ftp://b.com/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in judge_urls(pages, RULES).collect()}
    assert got == {
        0: ("www.example.com", "/en/x", "www.example.com/en/"), 1: ("a.example.com", "/en/", "example.com/en/"),
        2: ("b.com", "", None), 3: ("c.net", "/es/1", "net/es/"), 4: ("", "", None), 5: ("", "", None), 6: ("b.com", "/x", "com/"),
    }
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_domains_have_one_label_more_than_their_suffix(spark):
    want = {"www.a.co.uk": ("a.co.uk", "co.uk"), "b.co.uk": ("b.co.uk", "co.uk"), "x.y.example.com": ("example.com", "com"), "": ("", "")}
    hosts = spark.createDataFrame([(host,) for host in want], "host string")
    assert {r[0]: (r[1], r[2]) for r in hosts.select("host", *site_parts(F.col("host"))).collect()} == want


def test_pages_without_a_rule_follow_the_text_of_their_host(spark):
    # Made-up pages: each host serves either prose or tables of signs.
    prose = "<p>" + " ".join(f"word{k}" for k in range(60)) + "</p>"
    signs = "<script>var plain = 'text';</script><p>" + "| 1 " * 60 + "</p>"
    sites = {"fine.net": ("/es/", prose), "junk.net": ("/en/", signs), "new.org": ("/en/", "<p>Short</p>")}
    rows = [(f"http://{host}{path}{k}", page) for host, (path, page) in sites.items() for k in range(40)]
    rows += [("http://fine.net/en/1", signs), ("http://a.info/", None)]
    pages = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "page_id int, url string, html string")
    got = {(r.host, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert got == {
        ("fine.net", "net/es/", "block"), ("fine.net", None, "allow"), ("junk.net", None, "block"),
        ("new.org", None, "allow"), ("a.info", None, "allow"),
    }
