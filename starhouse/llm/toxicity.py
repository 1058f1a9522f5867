"""Toxicity scores from the nearest labelled examples.

Terms are words and word beginnings. Those that labelled examples show to go with
toxic texts span the vectors; their document frequencies come from all documents.
Each document is compared with the examples by exact TF-IDF cosine. The index keeps,
for each term and block of examples, the largest weight: blocks whose bound lies
below the neighbours found so far are skipped without changing the result. The
neighbours vote by their similarity, and the votes are turned into rates by what the
same votes say about the examples themselves, each judged by the others.

The examples are a sample of at most ``MOST_EXAMPLES`` labelled rows and the terms at
most ``MOST_TERMS``, so the index that every task gets is bounded.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.storage import saved, table

MOST_EXAMPLES = 20_000
MOST_TERMS = 4096
NEIGHBOURS = 15
TOXIC_FROM = 0.7
_WORD = re.compile(r"[^\W\d_]+")
_BLOCK = 64


def toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_examples: int = MOST_EXAMPLES,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Score every text from 0 to 1 by the labelled texts most like it.

    ``labels`` has the ids of labelled rows and 1 for toxic, 0 for not; rows with a
    null id or label teach nothing, and of several labels of one id the largest
    counts. Returns one row per row of ``docs``: the id, ``score``, ``predicted`` (1 from
    a score of 0.7) and ``evidence``, the three nearest examples with their label and
    similarity. Texts without any telling term, among them null and empty ones, get
    the rate of toxic texts among examples without such terms. Without labels every
    score is 0.5.
    """
    label = F.col(label_col).cast("int")
    taught = (
        labels.where(F.col(id_col).isNotNull() & label.isin(0, 1))
        .groupBy(F.col(id_col).alias("example"))
        .agg(F.max(label).alias("toxic"))
        .orderBy(F.xxhash64("example"), "example")
        .limit(most_examples)
    )
    taught = saved(taught, "toxicity-labels")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The labelled rows are at most `most_examples`.
    examples = rows.join(F.broadcast(taught), F.col("id") == F.col("example"))
    terms = _telling_terms(examples.select("toxic", "text"))
    context = docs.sparkSession.sparkContext
    vectors = saved(
        rows.mapInArrow(
            _counts(context.broadcast({term: k for k, term in enumerate(terms)})),
            f"id {rows.schema['id'].dataType.simpleString()}, terms array<int>, counts array<int>",
        ),
        "toxicity-vectors",
    )
    total = vectors.count()
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row per term
    rarity = np.ones(len(terms))
    for row in found:
        rarity[row.term] = 1 + math.log((total + 1) / (row["count"] + 1))
    learned = vectors.join(F.broadcast(taught), F.col("id") == F.col("example")).select("example", "toxic", "terms", "counts")
    index = context.broadcast(Examples(sorted(learned.collect()), rarity, neighbours))
    scored = vectors.mapInArrow(
        _score(index),
        f"id {rows.schema['id'].dataType.simpleString()}, score double, evidence array<struct<example: string, toxic: int, similarity: double>>",
    )
    return scored.select(
        F.col("id").alias(id_col), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence"
    )


def _parts(word: str) -> tuple[str, ...]:
    """A word and its beginnings of four to six letters."""
    return (word, *(word[:k] + "-" for k in (4, 5, 6) if k < len(word)))


def _telling_terms(examples: DataFrame) -> list[str]:
    """Terms more frequent in toxic examples than chance allows among so many terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = set(_WORD.findall((text.as_py() or "").lower()))
                seen[toxic].update({part for word in words for part in _parts(word)} | {""})
            if len(seen[0]) + len(seen[1]) > 500_000:
                yield listed(seen)
                seen = (Counter(), Counter())
        yield listed(seen)

    def listed(seen: tuple[Counter, Counter]) -> pa.RecordBatch:
        terms = list(seen[0] | seen[1])
        columns = [pa.array(terms, pa.string()), *(pa.array([x[t] for t in terms], pa.int64()) for x in seen)]
        return pa.RecordBatch.from_arrays(columns, names=["term", "clean", "toxic"])

    counts = saved(
        examples.mapInArrow(count, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        "toxicity-terms",
    )
    every = counts.where("term = ''").first()  # each example has the empty term
    if not every or not every.clean or not every.toxic:
        return []
    share = every.toxic / (every.toxic + every.clean)
    tested = max(2, counts.where("clean + toxic > 2").count())
    both = F.col("clean") + F.col("toxic")
    surprise = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (both * share))
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0)
    )
    telling = (
        counts.where((F.col("toxic") > 0) & (F.col("toxic") > 2 * share * both))
        .withColumn("surprise", surprise)
        .where(F.col("surprise") > 2 * math.log(tested))
        .orderBy(F.desc("surprise"), "term")
        .limit(MOST_TERMS)
    )
    return [row.term for row in telling.select("term").collect()]


def _counts(numbers):
    """How often each telling term occurs in each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            terms, counts = [], []
            for text in batch.column(1):
                found: Counter = Counter()
                for word, times in Counter(_WORD.findall((text.as_py() or "").lower())).items():
                    ids = known.get(word)
                    if ids is None:
                        if len(known) > 300_000:
                            known.clear()
                        ids = known[word] = tuple(numbers.value[x] for x in _parts(word) if x in numbers.value)
                    for term in ids:
                        found[term] += times
                ordered = sorted(found)
                terms.append(ordered)
                counts.append([found[x] for x in ordered])
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["id", "terms", "counts"])

    return count


class Examples:
    """Labelled examples under a block-max inverted index, and what votes among them mean."""

    def __init__(self, rows: list[tuple], rarity: np.ndarray, neighbours: int):
        self.rarity, self.neighbours = rarity, neighbours
        told = [row for row in rows if row[2]]
        silent = [row[1] for row in rows if not row[2]]
        # Examples that share their most telling term stand together, which keeps the bounds of blocks tight.
        told.sort(key=lambda row: (row[2][0], len(row[2]), row[1]))
        self.names = [str(row[0]) for row in told]
        self.toxic = np.array([row[1] for row in told], np.int64)
        self.silent = (sum(silent) + 0.5) / (len(silent) + 1)
        postings: dict[int, list[tuple[int, float]]] = {}
        vectors = [self.vector(row[2], row[3]) for row in told]
        for at, (terms, weights) in enumerate(vectors):
            for term, weight in zip(terms, weights, strict=True):
                postings.setdefault(int(term), []).append((at, weight))
        self.postings = {}
        for term, pairs in postings.items():
            at, weights = np.array([x for x, _ in pairs]), np.array([x for _, x in pairs])
            blocks, first = np.unique(at // _BLOCK, return_index=True)
            slots = dict(zip(blocks.tolist(), zip(first.tolist(), [*first[1:].tolist(), len(at)], strict=True), strict=True))
            self.postings[term] = at % _BLOCK, weights, blocks, np.maximum.reduceat(weights, first), slots
        self.levels, self.rates = np.array([0.5]), np.array([0.5])
        votes = np.array([self.vote(self.nearest(*vector, without=at)) for at, vector in enumerate(vectors)])
        if len(votes):
            self.levels, self.rates = _rising_rates(votes, self.toxic)

    def vector(self, terms: list[int], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.asarray(terms, np.int64)
        weights = (1 + np.log(np.asarray(counts, float))) * self.rarity[terms]
        return terms, weights / np.sqrt((weights**2).sum())

    def nearest(self, terms: np.ndarray, weights: np.ndarray, without: int = -1) -> list[tuple[float, int]]:
        """The most similar examples as ``-similarity, example``; ties go to the first example."""
        bounds = np.zeros(len(self.toxic) // _BLOCK + 1)
        own = [(self.postings[t], w) for t, w in zip(terms.tolist(), weights.tolist(), strict=True) if t in self.postings]
        for (_, _, blocks, most, _), weight in own:
            bounds[blocks] += weight * most
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == self.neighbours and bounds[block] < -best[-1][0] - 1e-9:
                break
            scores = np.zeros(_BLOCK)
            for (at, values, _, _, slots), weight in own:
                if block in slots:
                    low, high = slots[block]
                    scores[at[low:high]] += weight * values[low:high]
            hits = np.flatnonzero(scores)
            found = zip((-scores[hits].round(9)).tolist(), (hits + block * _BLOCK).tolist(), strict=True)
            best = sorted([*best, *(x for x in found if x[1] != without)])[: self.neighbours]
        return best

    def vote(self, found: list[tuple[float, int]]) -> float:
        """Share of toxic neighbours, each weighing as one over its distance."""
        if not found:
            return self.silent
        similar = -np.array([x for x, _ in found])
        weights = 1 / (1.05 - similar)
        return float((weights * self.toxic[[x for _, x in found]]).sum() / weights.sum())

    def score(self, terms: list[int], counts: list[int]) -> tuple[float, list[dict]]:
        if not terms:
            return self.silent, []
        found = self.nearest(*self.vector(terms, counts))
        evidence = [{"example": self.names[x], "toxic": int(self.toxic[x]), "similarity": -s} for s, x in found[:3]]
        return float(np.interp(self.vote(found), self.levels, self.rates)), evidence


def _rising_rates(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rates of toxic examples by vote, pooled until they rise with the vote."""
    pools: list[list[float]] = []  # sum of votes, toxic, all
    for vote in np.unique(votes):
        same = votes == vote
        pools.append([vote * same.sum(), toxic[same].sum(), same.sum()])
        while len(pools) > 1 and pools[-1][1] / pools[-1][2] <= pools[-2][1] / pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    levels = np.array([a / n for a, _, n in pools])
    # One more example that follows the vote keeps small pools from certainty.
    return levels, np.array([(y + level) / (n + 1) for (_, y, n), level in zip(pools, levels, strict=True)])


def _score(index):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = index.value
        kind = pa.list_(pa.struct([("example", pa.string()), ("toxic", pa.int32()), ("similarity", pa.float64())]))
        for batch in batches:
            found = [examples.score(t, c) for t, c in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            columns = [pa.array([x for x, _ in found], pa.float64()), pa.array([x for _, x in found], kind)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "score", "evidence"])

    return score


def held_out(id_col: str = "doc_id"):
    """Rows whose labels no score may learn from: a third, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def score_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of two thirds of them."""
    labels = table(spark, location, "labels").where(~held_out())
    scored = toxicity(table(spark, location, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted", "evidence")
