"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. The distinct blocks
are sorted and numbered, so equal blocks, and only those, share an integer
name. Adjacent names are then paired, the distinct pairs are sorted and
numbered in turn, and so on until one name is left for each text. Two texts are
equal exactly when their last names, and the number of rounds behind them, are
equal: no digest decides.

Text crosses the network once, to number the distinct blocks, after copies have
been combined where they were read. Blocks find their names through two 64-bit
fingerprints; that these tell all blocks apart is checked on the blocks
themselves, and another seed is taken if they do not.

Only DataFrame functions are used. Each round's table is written to the shared
folder, so a lost executor costs no more than the round it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.storage import saved, table

BLOCK_BYTES = 16_384


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group rows with identical text; the row with the largest id stays.

    Returns one row per row of ``docs``: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``. A null text counts as
    empty, so null and empty texts form one group. A null id sorts before all
    others. Rows that repeat an id are rows of their own: of equal texts exactly
    one row is kept. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names, blocks = _name_blocks(texts, block_bytes)
    level = blocks.join(names, ["h1", "h2"]).select("row", "id", "sha", "at", "n", "name")
    finished, depth = [], 0
    while True:
        level = saved(level, "exact-dedup-names")
        finished.append(level.where("n = 1").select("row", "id", "sha", F.lit(depth).alias("depth"), "name"))
        if level.where("n > 1").isEmpty():
            break
        level, depth = _name_pairs(level.where("n > 1")), depth + 1
    identified = finished[0]
    for part in finished[1:]:
        identified = identified.unionByName(part)
    identity = ["depth", "name"]
    groups = saved(
        identified.groupBy(*identity)
        .agg(F.max(F.struct("id", "row")).alias("last"), F.count(F.lit(1)).alias("size"))
        .where("size > 1"),
        "exact-dedup-groups",
    )
    alone = F.col("size").isNull()
    return identified.join(groups, identity, "left").select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("last.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("last.row"))).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def _name_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The names of all distinct blocks, and where each block stands, by fingerprint."""
    blocks = (
        texts.withColumn("row", F.monotonically_increasing_id())
        .withColumn("n", F.greatest(F.lit(1), F.ceil(F.octet_length("text") / block_bytes)).cast("int"))
        .withColumn("bytes", F.col("text").cast("binary"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("at"))
        .withColumn("block", F.substring("bytes", F.col("at") * block_bytes + 1, F.lit(block_bytes)))
    )
    seed = 0
    while True:
        marked = blocks.withColumn("h1", F.xxhash64(F.lit(2 * seed), "block")).withColumn(
            "h2", F.xxhash64(F.lit(2 * seed + 1), "block")
        )
        distinct = marked.groupBy("h1", "h2", "block").agg(F.lit(1).alias("one"))
        prints = saved(distinct.groupBy("h1", "h2").agg(F.count("one").alias("texts")), "exact-dedup-blocks")
        if prints.where("texts > 1").isEmpty():
            break
        seed += 1
    places = marked.select(
        "row", "id", F.when(F.col("at") == 0, F.sha2("bytes", 256)).alias("sha"), "at", "n", "h1", "h2"
    )
    return _numbered(prints.select("h1", "h2")), places


def _name_pairs(level: DataFrame) -> DataFrame:
    """Halve each text's names: one name for each pair of neighbours, -1 standing in for a missing one."""
    second = F.col("at") % 2 == 1
    pairs = saved(
        level.groupBy("row", F.shiftright("at", 1).alias("at")).agg(
            F.max("id").alias("id"),
            F.max("sha").alias("sha"),
            F.max(F.ceil(F.col("n") / 2).cast("int")).alias("n"),
            F.max(F.when(~second, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("right"),
        ),
        "exact-dedup-pairs",
    )
    names = _numbered(pairs.select("left", "right").distinct())
    return pairs.join(names, ["left", "right"]).select("row", "id", "sha", "at", "n", "name")


def _numbered(keys: DataFrame) -> DataFrame:
    """Sort distinct keys and number them; the numbers are fixed once written."""
    ordered = keys.orderBy(*keys.columns).withColumn("name", F.monotonically_increasing_id())
    return saved(ordered, "exact-dedup-numbers")


def find_exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(table(spark, location, "documents"))
