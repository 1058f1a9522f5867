"""Links between similar shingle sets that share a bucket.

Testing every pair of a bucket grows with the square of its size. Here each
bucket first tests its members against one of them, and the links found join
members into components. Members left over are tested against another one. What a
bucket still holds in several components is then joined by rare shingles, of which
similar sets must share one, and all pairs that do are tested. So a bucket of a
thousand near copies costs a few thousand tests, and no link is lost.

Each set has a signature of 512 bits: whether it holds an odd number of shingles of
each of 512 classes. Every bit in which two signatures differ stands for at least one
shingle that only one of the sets has. Pairs with too many of these are ruled out
before their whole sets are fetched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm import shingles
from starhouse.llm.storage import saved
from starhouse.operators.graph import components_of_pairs

#: Two sets are similar when 100 times their intersection is at least this many times their union.
SIMILAR_PERCENT = 75
#: How often members outside a bucket's main component are tested against one inside before all are.
_TURNS = 2
#: 64-bit words of a signature.
_SIGNATURE = 8


def components_in_buckets(
    keys: DataFrame, fetch: Callable[[DataFrame], DataFrame], percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Connect all similar sets that share a bucket.

    ``keys`` has a row ``node, key`` for each set and bucket; ``fetch`` takes a
    table of distinct ``node`` values and returns ``node, text``, one row for each, with
    the whole text that the set comes from. Returns ``node, component``
    for sets linked with another one; the component is its smallest node.
    """
    members = _members(keys)
    sets = saved(fetch(members.select("node").distinct()).mapInArrow(_sets, _SETS), "similar-sets")
    tested = saved(
        members.where("node <> center").select(F.col("center").alias("a"), F.col("node").alias("b")).distinct(),
        "similar-pairs",
    )
    links = saved(_similar(tested, sets, percent), "similar-links")
    found = components_of_pairs(links)
    for turn in range(_TURNS + 1):
        mixed = _mixed(members, found)
        if mixed.isEmpty():
            break
        if turn < _TURNS:
            pairs = _with_one(mixed, turn)
        else:
            rare = saved(_rare_shingles(mixed.select("node").distinct(), sets, percent), "similar-rare")
            sizes = sets.select("node", "n", "signature")
            places = rare.select("node", "key", "place")
            mixed = _mixed(_members(rare.select("node", "key")), found).join(places, ["node", "key"]).join(sizes, "node")
            pairs = _with_all(saved(mixed, "similar-sized"), percent)
        pairs = saved(pairs.join(tested, ["a", "b"], "left_anti"), "similar-pairs")
        more = saved(_similar(pairs, sets, percent), "similar-links")
        if not more.isEmpty():
            links = links.unionByName(more)
            found = components_of_pairs(links)
        tested = tested.unionByName(pairs)
    return found


_SETS = "node long, n int, signature array<long>, shingles array<long>"


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, signature and distinct hashed shingles of each text."""
    for batch in batches:
        found = list(shingles.shingle_sets(x.as_py() for x in batch.column(1)))
        columns = [
            pa.array([len(x) for x in found], pa.int32()),
            pa.array([signature(x) for x in found], pa.list_(pa.int64())),
            pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["node", "n", "signature", "shingles"])


def signature(found: np.ndarray) -> np.ndarray:
    """For each class of shingles, one bit that says whether the set has an odd number of them."""
    classes = 64 * _SIGNATURE
    odd = np.bincount((found % np.uint64(classes)).astype(np.int64), minlength=classes) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and signatures of the rows ``a`` and ``b`` leave similarity possible."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    one, other = F.col(f"{a}.signature"), F.col(f"{b}.signature")
    differ = reduce(add, (F.bit_count(one[k].bitwiseXOR(other[k])) for k in range(_SIGNATURE)))
    # The union is at least the larger set, the intersection at most the smaller one.
    sizes = 100 * F.least(n, m) >= percent * F.greatest(n, m)
    return sizes & ((100 + percent) * differ <= (100 - percent) * (n + m))


def _members(keys: DataFrame) -> DataFrame:
    """``key, node, center`` of buckets with several members, one bucket for each distinct membership."""
    # Most keys have one node. They go before anything else is computed for a key.
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    # A node given twice for a key counts once, or its hashes below would cancel out.
    keys = saved(keys.join(saved(shared, "similar-shared"), "key").select("node", "key").distinct(), "similar-keys")
    buckets = (
        keys.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("node").alias("center"),
            F.max("node").alias("last"),
            F.bit_xor(F.xxhash64("node")).alias("x"),
            F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y"),
        )
        .where("n > 1")
        .groupBy("n", "center", "last", "x", "y")
        .agg(F.min("key").alias("key"))
        .select("key", "center")
    )
    return saved(keys.join(saved(buckets, "similar-buckets"), "key"), "similar-members")


def _mixed(members: DataFrame, found: DataFrame) -> DataFrame:
    """``key, node, component, main`` of buckets whose members are in several components.

    ``main`` is the component with most members in the bucket.
    """
    labelled = saved(
        members.join(found, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component")),
        "similar-labels",
    )
    several = (
        labelled.groupBy("key", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1")
        .select("key", F.col("main.component").alias("main"))
    )
    return saved(labelled.join(saved(several, "similar-several"), "key"), "similar-mixed")


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _with_one(mixed: DataFrame, turn: int) -> DataFrame:
    """Each member outside its bucket's main component with one member inside, another one each turn."""
    drawn = F.when(F.col("component") == F.col("main"), F.struct(F.xxhash64(F.lit(turn), "node"), "node"))
    centers = mixed.groupBy("key").agg(F.min(drawn).getField("node").alias("center"))
    outside = mixed.where("component <> main").join(saved(centers, "similar-centers"), "key")
    return outside.select(*_pair("node", "center")).distinct()


def _with_all(mixed: DataFrame, percent: int) -> DataFrame:
    """All pairs of one bucket's members that are in different components and may be similar.

    The bucket of the first shingle that two sets share shows how much they can share at
    most: what each has from there on. Other buckets need not find them again.
    """
    few, every = mixed.where("component <> main").alias("f"), mixed.alias("m")
    rest = F.least(*(F.col(f"{x}.n") - F.col(f"{x}.place") for x in "fm"))
    across = (
        (F.col("f.key") == F.col("m.key"))
        & (F.col("f.component") != F.col("m.component"))
        & ((F.col("m.component") == F.col("m.main")) | (F.col("f.node") < F.col("m.node")))
        & ((100 + percent) * rest >= percent * (F.col("f.n") + F.col("m.n")))
        & _may_be_similar("f", "m", percent)
    )
    return few.join(every, across).select(*_pair("f.node", "m.node")).distinct()


def _rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, key, place`` for the rarest shingles of each set, so many that similar sets share one.

    Keys sort as the shingles do, and ``place`` counts the set's shingles before each.

    Of n shingles in any common order, similar sets share one of the first
    n - ceil(n * percent / 100) + 1. With the rarest first, copies with many changes
    each have little in common there and need no test of each with each.
    """
    each = saved(
        sets.join(nodes, "node").select("node", "n", F.explode("shingles").alias("key")),
        "similar-shingles",
    )
    times = saved(each.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1"), "similar-times")
    order = F.sort_array(F.collect_list(F.struct("times", "key")))  # one set's shingles
    first = F.max("n") - F.ceil(F.max("n") * percent / 100).cast("int") + 1
    alone = F.max("n") - F.count(F.lit(1)).cast("int")  # they come before all others
    return (
        each.join(times, "key")
        .groupBy("node")
        .agg(order.alias("order"), (first - alone).alias("first"), alone.alias("alone"))
        .where("first > 0")
        .select("node", "alone", F.posexplode(F.slice("order", F.lit(1), F.col("first"))).alias("at", "key"))
        .select("node", "key", (F.col("alone") + F.col("at")).alias("place"))
    )


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                similar(x.values.to_numpy(), y.values.to_numpy(), percent)
                for x, y in zip(batch.column(2), batch.column(3), strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sized = sets.select("node", "n", "signature")
    able = (
        pairs.join(sized.alias("x"), F.col("a") == F.col("x.node"))
        .join(sized.alias("y"), F.col("b") == F.col("y.node"))
        .where(_may_be_similar("x", "y", percent))
        .select("a", "b")
    )
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return able.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(confirm, "a long, b long")


def similar(x: np.ndarray, y: np.ndarray, percent: int = SIMILAR_PERCENT) -> bool:
    """Whether two sets of distinct integers have the given Jaccard similarity."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)
