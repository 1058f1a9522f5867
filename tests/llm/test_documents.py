"""Operators on documents against brute-force versions, on small rows made up for the tests."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starhouse.llm.exact_dedup import exact_duplicates
from starhouse.llm.near_dedup import near_duplicates
from starhouse.llm.paragraph_dedup import BAND_WIDTH, removals, repeated_paragraphs, tuned_bands, without_repeated_paragraphs
from starhouse.llm.repeated_passages import repeated_passages, without_repeated_passages
from starhouse.llm.sharding import assign, balance, read_map, sized, store_map
from starhouse.llm.shingles import shingle_sets
from starhouse.llm.similar_sets import components_in_buckets, signature, similar
from starhouse.llm.toxicity import toxicity

SCHEMA = "doc_id long, text string, row long, name string, size long"
_RNG = np.random.default_rng(5)


def _prose(n):
    return " ".join("".join(_RNG.choice(list("aeinst"), 5)) for _ in range(n))


BASE = _prose(120)
#: Made-up rows: nulls, empty texts, copies, near copies, repeated ids, long and periodic texts.
ROWS = [
    (1, BASE), (2, BASE), (3, BASE + " end"), (4, BASE.replace(" ", "\n", 1)), (5, None), (6, ""), (7, "\t \n"),
    (8, "One two"), (9, "one TWO"), (10, "x" * 40_000), (11, "ab\x00" * 400), (12, "é" * 101 + "q"), (None, BASE),
    (None, None), (13, _prose(80)), (13, _prose(80)), (14, "start " + BASE[:400]), (15, _prose(30) + "\n" + BASE), (1, BASE),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 7, "n", 0) for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    got = exact_duplicates(docs, block_bytes=64).collect()
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[text or ""].append(i)
    last = {t: max((i for i in g if i is not None), default=None) for t, g in groups.items()}
    want = Counter((i, last[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in ROWS)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert exact_duplicates(empty).count() == 0


def test_near_duplicates(docs, empty):
    got = near_duplicates(docs).collect()
    sets = list(shingle_sets(t for _, t in ROWS))
    assert Counter((r.doc_id, r.n_shingles) for r in got) == Counter((i, len(s)) for (i, _), s in zip(ROWS, sets, strict=True))
    component = {r.doc_id: r.component_id for r in got if r.doc_id not in (None, 13)}
    assert {component[i] for i in (1, 2, 3, 4)} == {1} and component[9] == 8
    assert all(component[i] == i for i in (5, 6, 7, 10, 11, 12, 14))
    assert all(r.kept for r in got if r.doc_id is None)
    assert near_duplicates(empty).count() == 0


def test_texts_that_share_an_id_are_linked_each(spark):
    one, other = _prose(90), _prose(90)
    rows = [(5, one), (5, other), (6, one + " end"), (7, other + " end"), (8, _prose(90))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(5, 5), (5, 5), (6, 5), (7, 5), (8, 8)]


def test_nodes_given_twice_do_not_merge_buckets(spark):
    texts = [(0, BASE), (1, _prose(90)), (2, BASE + " end"), (9, _prose(90))]
    docs = spark.createDataFrame(texts, "node long, text string")
    keys = spark.createDataFrame([(node, key) for key, node in ((1, 0), (1, 1), (1, 9), (2, 0), (2, 2), (2, 9))] * 2, "node long, key long")
    got = components_in_buckets(keys, lambda nodes: docs.join(nodes, "node")).collect()
    assert {r.node: r.component for r in got} == {0: 0, 2: 0}


def test_shingles_follow_words():
    texts = ["a B c d e f", "A b\tC d e", " x ", "", None, "a b c d e a b c d e"]
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    want = [len({tuple(w[k : k + 5]) for k in range(len(w) - 4)}) or bool(w) for w in words]
    assert [len(x) for x in shingle_sets(texts)] == want


def test_signatures_never_overstate_the_difference():
    for n in (0, 1, 40, 3000):
        x, y = (np.unique(_RNG.integers(0, 2 * n + 1, n).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in range(2))
        bits = np.bitwise_xor(signature(x), signature(y)).view(np.uint8)
        assert int(np.unpackbits(bits).sum()) <= len(np.setxor1d(x, y))


def test_one_bucket_of_many_variants_loses_no_link(spark):
    # Made-up variants of one text, with a few to very many words replaced.
    words = BASE.split()
    texts = []
    for node in range(150):
        own = list(words)
        for at in _RNG.choice(len(own), node % 12, replace=False):
            own[at] = f"w{node % 70}x{at}"
        texts.append((node, " ".join(own)))
    sets = list(shingle_sets(t for _, t in texts))
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if want[a] != want[b] and similar(sets[a], sets[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if x == high else x for x in want]
    docs = spark.createDataFrame(texts, "node long, text string")
    keys = docs.selectExpr("node", "1L as key")
    got = {r.node: r.component for r in components_in_buckets(keys, lambda nodes: docs.join(nodes, "node")).collect()}
    assert [got.get(node, node) for node in range(len(texts))] == want
    assert 1 < len(set(want)) < len(texts)


def _without_repeats(texts, length=200):
    times = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if times[text[k : k + length]] > 1:
                gone[k : k + length] = True
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        yield len(text), int(gone.sum()), spans, hashlib.sha256(bytes(np.frombuffer(text, np.uint8)[~gone])).hexdigest()


def test_repeated_passages(docs, empty):
    rows = docs.where("length(text) < 10000 or text is null")
    texts = [(r.doc_id, (r.text or "").encode()) for r in rows.collect()]
    want = Counter((i, *x) for (i, _), x in zip(texts, _without_repeats([t for _, t in texts]), strict=True))
    assert Counter(map(tuple, repeated_passages(rows).collect())) == want
    cut = without_repeated_passages(rows)
    assert cut.columns == rows.columns and cut.count() == len(texts)
    assert {r.text for r in cut.where("doc_id = 5").collect()} == {None}
    assert repeated_passages(empty).count() == 0


def test_repeated_paragraphs(spark, empty):
    docs = spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(ROWS)], "doc_id long, text string, start int")
    cut = without_repeated_paragraphs(docs)
    left = {r.start: r.text for r in cut.collect()}
    assert cut.schema == docs.schema and len(left) == len(ROWS)
    # The first copy, rows like it and rows without an id stay whole; so does text that occurs once.
    assert all(left[k] == ROWS[k][1] for k in (0, 4, 5, 6, 7, 8, 9, 12, 13, 14, 15, 18))
    assert left[1].split() == [] and len(left[2].split()) < 20
    assert left[17].startswith(ROWS[17][1].split("\n")[0]) and len(left[17].split()) < 30 + 20
    assert (1 - 0.75**BAND_WIDTH) ** tuned_bands(75) <= 0.004
    assert repeated_paragraphs(empty).count() == 0 and without_repeated_paragraphs(empty).count() == 0


def test_passages_inside_paragraphs_go_but_short_phrases_stay(spark):
    # Made-up lines; the passage stands in the middle of other words, the phrase alone.
    passage, phrase = _prose(90), "all rights to this short line are held here"
    rows = [(k, f"{phrase}\n{_prose(40)} {passage} {_prose(40)}") for k in range(4)] + [(9, _prose(300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: r for r in removals(repeated_paragraphs(docs)).collect()}
    assert sorted(found) == [0, 1, 2, 3] and not found[0].spans and found[0].n_repeated > len(passage) / 2
    assert {r.n_short for r in found.values()} == {len(phrase)}
    left = {r.doc_id: r.text for r in without_repeated_paragraphs(docs).collect()}
    assert left[0] == rows[0][1] and left[9] == rows[4][1]
    for k in (1, 2, 3):
        before, after = rows[k][1].split(passage)
        assert left[k].startswith(before) and left[k].endswith(after) and len(left[k]) < len(rows[k][1]) - len(passage) / 2


def test_changed_paragraphs_are_found_again(spark):
    # Made-up lines of 14 words, too short to be cut; one has another last word, the other another middle.
    line = _prose(14)
    words = line.split()
    rows = [(1, line), (2, " ".join([*words[:-1], "other"])), (3, " ".join([*words[:7], "other", *words[8:]]))]
    got = {r.id: r.kept for r in repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: True, 2: False}


def test_shards(spark, docs, tmp_path):
    records = sized(docs, slots=64)
    sizes = {r.virtual_slot: r["sum(size)"] for r in records.groupBy("virtual_slot").sum("size").collect()}
    first = balance(sizes, 3, slots=64)
    even = {slot: 100 + slot for slot in range(64)}
    three = balance(even, 3, slots=64)
    four = balance(even, 4, three, slots=64)
    loads = Counter()
    for slot, shard in four.items():
        loads[shard] += even[slot]
    assert sorted(first) == list(range(64)) and max(loads.values()) - min(loads[x] for x in range(4)) < 164
    assert sum(four[x] != three[x] for x in three) <= 32
    store_map(spark, str(tmp_path), 1, first)
    rows = assign(records, read_map(spark, str(tmp_path), 1), ["doc_id", "text_crc32"]).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
    assert len(rows) == len(ROWS) and all(sorted(x) == list(range(len(x))) for x in places.values())
    assert {r.text_crc32 for r in rows if r.doc_id == 1} == {zlib.crc32(BASE.encode())}


def test_toxicity(spark, empty):
    # Made-up texts: every third one has a made-up bad word.
    rows = [(i, _prose(30) + (" grumblox" if i % 3 == 0 else "")) for i in range(120)] + [(500, None), (501, ""), (None, "grumblox")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(80)] + [(None, 1), (81, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity(docs, labels).collect()}
    assert len(got) == 123 and all(got[i].predicted == (i % 3 == 0) for i in range(120))
    assert got[None].predicted == 1 and got[500].score == got[501].score < 0.2
    assert toxicity(docs, labels.limit(0)).where("score <> 0.5").count() == 0
    assert toxicity(empty, labels).count() == 0
