"""Generic operators against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse.operators.changes import apply_row_changes, row_changes
from starhouse.operators.graph import connected_components
from starhouse.operators.ranking import global_rank, top_n
from starhouse.sources.workspace import shared_root


def _values(spark, n=500, seed=7):
    rng = random.Random(seed)
    # Many ties in value and a few nulls; the id breaks ties.
    rows = [(i, rng.choice([None, 1, 2, 3, 5, 8, 13]), rng.choice(["a", "b", "c"])) for i in range(n)]
    return spark.createDataFrame(rows, "id int, v int, g string")


def test_global_rank_equals_single_window(spark):
    df = _values(spark).withColumn("v", F.coalesce("v", F.lit(0)))
    order = [F.desc("v"), F.asc("id")]
    ranked = global_rank(df.repartition(7), order, "v", running_col="run", total_col="tot")
    w = Window.orderBy(*order)
    brute = df.select(
        "id", F.row_number().over(w).alias("rank"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.sum("v").over(Window.partitionBy(F.lit(1))).alias("tot"),
    )
    got = ranked.select("id", "rank", "run", "tot")
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


def test_salted_top_n_equals_plain(spark):
    df = _values(spark, 2000).withColumn("v", F.coalesce("v", F.lit(-1)))
    order = [F.desc("v"), F.asc("id")]
    plain = top_n(df, 4, order, within=["g"])
    salted = top_n(df, 4, order, within=["g"], salt="id", buckets=16)
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0
    overall = top_n(df, 3, order).orderBy("rank").select("id").collect()
    assert [r.id for r in overall] == [r.id for r in df.orderBy(*order).limit(3).collect()]


def _brute_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() if len(g) > 1 for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    # Records with up to two keys each; null keys and a long chain included.
    rows = [(i, rng.choice([None, f"k{rng.randrange(60)}"])) for i in range(200)]
    rows += [(i, f"chain{i // 2}") for i in range(200, 260)] + [(i, f"chain{(i + 1) // 2}") for i in range(200, 260)]
    df = spark.createDataFrame(rows, "node int, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    by_key = {}
    for n, k in rows:
        if k is not None:
            by_key.setdefault(k, []).append(n)
    edges = [(g[0], m) for g in by_key.values() for m in g[1:]]
    assert got == _brute_components(edges, sorted({n for n, _ in rows}))


def test_components_leave_only_their_last_labels_on_disk(spark):
    chain = spark.range(64).selectExpr("id node", "explode(array(id, id + 1)) key")
    root = shared_root(spark)

    def files():
        return {os.path.join(folder, f) for folder, _, found in os.walk(root) for f in found if f.endswith(".parquet") or f.startswith("part-")}

    before = files()
    got = connected_components(chain)
    assert {(r.node, r.component) for r in got.collect()} == {(i, 0) for i in range(64)}
    assert files() - before == {f.removeprefix("file://") for f in got.inputFiles()}


def test_run_ids_sort_in_creation_order():
    from starhouse.sources.workspace import new_run_id

    ids = [new_run_id() for _ in range(1000)]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_row_changes_name_columns_and_rebuild_the_later_table(spark):
    ddl = "id int, a string, b int"
    old = spark.createDataFrame([(1, "x", None), (2, "y", 2), (3, None, 3), (4, "z", 4), (5, "é", 5)], ddl)
    new = spark.createDataFrame([(1, "x", None), (2, "Y", None), (3, None, 3), (5, "e\u0301", 5), (6, None, None)], ddl)
    changes = row_changes(old, new, "id")
    got = {r.id: (r.change, r.changed_columns) for r in changes.collect()}
    assert got == {2: ("updated", ["a", "b"]), 4: ("deleted", []), 5: ("updated", ["a"]), 6: ("inserted", [])}
    later = apply_row_changes(old, changes, "id")
    assert later.exceptAll(new).count() == 0 and new.exceptAll(later).count() == 0
