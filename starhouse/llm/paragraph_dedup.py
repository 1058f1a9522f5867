"""Removal of paragraphs, and passages inside them, that occur again in any document.

A line is a paragraph. Two long ones may share a passage and differ around it, so lines
are cut where their own words say so: before each word pair whose hash is the smallest
around. A passage is then cut alike wherever it stands, but for its ends.

Paragraphs are compared as sets of five-word shingles. MinHash values in bands bring
similar ones together; the number of bands follows from the similarity wanted and the
share of similar pairs that may be missed. What meets is confirmed by exact Jaccard
similarity, and confirmed links form clusters of which the first paragraph stays.
Short phrases that many authors use are reported but stay: only runs of repeated
paragraphs with enough words are removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm import shingles
from starhouse.llm.similar_sets import SIMILAR_PERCENT, components_in_buckets
from starhouse.llm.storage import saved, table

#: A cut needs the smallest hash among this many word pairs on either side.
REACH = 9
#: Shorter runs of repeated paragraphs stay. In words.
LEAST_REMOVED = 24
#: Paragraphs have few shingles and unrelated ones hardly share any, so bands of one value are enough.
BAND_WIDTH = 1
MISSED = 0.004


def tuned_bands(percent: int, width: int = BAND_WIDTH, missed: float = MISSED) -> int:
    """Bands of ``width`` values that miss at most that share of pairs just similar enough."""
    return math.ceil(math.log(missed) / math.log(1 - (percent / 100) ** width))


def repeated_paragraphs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """All paragraphs of five words or more that are similar to another one.

    Returns ``id, version, paragraph, start, size, n_words, kept``: the document's id and
    the ``xxhash64`` of its text, the paragraph's number in it, its first byte, its bytes and
    words, and whether it comes first of its cluster in the order that documents are read in.
    Null and empty texts and rows with a null id have no paragraphs. Rows that repeat an id
    and a text give one row for each paragraph, kept if that of any of them is.

    Sets of shingles are told apart by 64 bits. Among a trillion different paragraphs, about
    one in forty million shares its number with another and counts as repeated.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")
    )
    sketches = texts.where("text <> ''").mapInArrow(_sketches(tuned_bands(percent)), _SKETCHES)
    sketches = saved(sketches.withColumn("place", F.monotonically_increasing_id()), "paragraph-sketches")
    nodes = saved(sketches.groupBy("node").agg(F.min("place").alias("first"), F.max("place").alias("last")), "paragraph-nodes")

    def fetch(wanted: DataFrame) -> DataFrame:
        places = nodes.join(wanted, "node").select("node", F.col("first").alias("place"))
        spans = sketches.select("place", "id", "version", "start", "size").join(places, "place").drop("place")
        cut = F.expr("cast(substring(cast(text as binary), start + 1, size) as string)")
        # Rows that repeat an id and a text would give a node twice.
        return texts.join(spans, ["id", "version"]).select("node", cut.alias("text")).dropDuplicates(["node"])

    linked = components_in_buckets(sketches.select("node", F.explode("bands").alias("key")), fetch, percent)
    clusters = nodes.join(linked, "node", "left").where("component is not null or first < last")
    clusters = saved(clusters.withColumn("cluster", F.coalesce("component", "node")), "paragraph-clusters")
    firsts = clusters.groupBy("cluster").agg(F.min("first").alias("kept_place"))
    repeated = saved(clusters.join(firsts, "cluster").select("node", "kept_place"), "paragraph-repeated")
    return (
        sketches.drop("bands")
        .join(repeated, "node")
        .groupBy("id", "version", "paragraph")
        .agg(*(F.max(x).alias(x) for x in ("start", "size", "n_words")), F.max(F.col("place") == F.col("kept_place")).alias("kept"))
    )


def removals(paragraphs: DataFrame, least_words: int = LEAST_REMOVED) -> DataFrame:
    """What to remove from each document, given its repeated paragraphs.

    Repeated paragraphs next to each other form a run. In runs of ``least_words`` words or
    more, all paragraphs go but those that come first of their cluster. Returns ``id, version``
    with ``spans`` (arrays of ``start, size`` in bytes, in order), ``n_repeated``, the bytes of
    these runs with what stays of them, and ``n_short``, the bytes of shorter ones.
    """
    document = Window.partitionBy("id", "version")
    run = F.col("paragraph") - F.row_number().over(document.orderBy("paragraph"))
    words = F.sum("n_words").over(Window.partitionBy("id", "version", "run"))
    long = F.col("words") >= least_words
    return (
        paragraphs.withColumn("run", run)
        .withColumn("words", words)
        .groupBy("id", "version")
        .agg(
            F.sort_array(F.collect_list(F.when(long & ~F.col("kept"), F.struct("start", "size")))).alias("spans"),
            F.sum(F.when(long, F.col("size")).otherwise(0)).alias("n_repeated"),
            F.sum(F.when(~long, F.col("size")).otherwise(0)).alias("n_short"),
        )
    )


def without_repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated paragraphs cut from ``text_col``; all rows, columns and other bytes stay."""
    found = removals(repeated_paragraphs(docs, id_col, text_col)).where(F.size("spans") > 0)
    found = found.select(F.struct("id", "version").alias("of"), "spans")
    text = F.col(f"docs.{text_col}")
    own = F.struct(F.col(f"docs.{id_col}").cast("long").alias("id"), F.xxhash64(text).alias("version"))

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(spans, lambda text, gone: text if gone is None else _without(text, gone))

    columns = [cut(text, "found.spans").alias(c) if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns]
    return docs.alias("docs").join(found.alias("found"), own == F.col("found.of"), "left").select(*columns)


def _without(text: str, spans) -> str:
    data, kept, at = text.encode(), [], 0
    for span in spans:
        kept.append(data[at : span["start"]])
        at = span["start"] + span["size"]
    return b"".join([*kept, data[at:]]).decode()


_SKETCHES = "id long, version long, paragraph int, start int, size int, n_words int, node long, bands array<long>"


def _sketches(bands: int):
    by = shingles.multipliers(bands * BAND_WIDTH, seed=3)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for words in shingles.hashed_words(x.as_py() for x in batch.column(2)):
                first, last = _paragraphs(words)
                if len(first):
                    text = np.searchsorted(words.texts, first, "right") - 1
                    start = words.starts[first] - words.offsets[text]
                    number = np.arange(len(first)) - np.searchsorted(text, text)
                    nodes, keys = _compared(words, first, last, by)
                    # Copies need no keys of their own. So a text that many documents repeat fills no bucket.
                    new = np.zeros(len(nodes), np.int32)
                    new[np.unique(nodes, return_index=True)[1]] = 1
                    bounds = np.append(0, np.cumsum(new, dtype=np.int32) * np.int32(bands))
                    lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[new == 1].reshape(-1)))
                    own = batch.select([0, 1]).take(pa.array(row + text))
                    numbers = [number, start, words.ends[last] - words.starts[first], last - first + 1]
                    columns = [*own.columns, *(pa.array(x.astype(np.int32)) for x in numbers), pa.array(nodes), lists]
                    yield pa.RecordBatch.from_arrays(columns, schema=_schema)
                row += len(words.texts) - 1

    return sketch


_schema = pa.schema(
    [("id", pa.int64()), ("version", pa.int64())]
    + [(name, pa.int32()) for name in ("paragraph", "start", "size", "n_words")]
    + [("node", pa.int64()), ("bands", pa.list_(pa.int64()))]
)


def _paragraphs(words: shingles.Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of each paragraph with a whole shingle."""
    n = len(words.hashes)
    begins = np.diff(words.lines, prepend=-1) != 0
    if n > 2 * REACH + 1:
        pairs = shingles.mix(words.hashes[:-1] + shingles.mix(words.hashes[1:]))  # pairs[k] ends with word k + 1
        middle = pairs[REACH:-REACH]
        smallest = words.lines[: len(middle)] == words.lines[2 * REACH + 1 :]
        for k in range(1, REACH + 1):
            smallest &= (middle < pairs[REACH - k : -REACH - k]) & (middle <= pairs[REACH + k : n - 1 - REACH + k])
        begins[REACH + 1 : n - REACH] |= smallest
    first = np.flatnonzero(begins)
    last = np.append(first[1:], n) - 1
    whole = last - first + 1 >= shingles.WORDS
    return first[whole], last[whole]


def _compared(words: shingles.Words, first: np.ndarray, last: np.ndarray, by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each paragraph's set of shingles, and its band keys."""
    counts = last - first + 2 - shingles.WORDS
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(first)), counts)
    found = words.windows()[np.arange(ends[-1]) + np.repeat(first - ends + counts, counts)]
    order = np.lexsort((found, owner))
    found = found[order]  # still by owner
    new = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))
    starts = ends - counts
    nodes = np.add.reduceat(np.where(new, shingles.mix(found), np.uint64(0)), starts).view(np.int64)
    low = (found >> np.uint64(32)).astype(np.uint32)
    hashes = np.stack([np.minimum.reduceat(low * x, starts) for x in by], axis=1)
    return nodes, shingles.band_keys(hashes, BAND_WIDTH, tag=0)


def find_repeated_paragraphs(spark: SparkSession, location: str) -> DataFrame:
    """Bytes of repeated paragraphs in every document, and of those that go."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    found = saved(removals(repeated_paragraphs(docs)), "paragraph-removals")
    sizes = docs.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["size"])
    return sizes.join(found.withColumnRenamed("id", "doc_id"), ["doc_id", "version"], "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_paragraphs"),
        *(F.coalesce(x, F.lit(0)).alias(x) for x in ("n_repeated", "n_short")),
    )
