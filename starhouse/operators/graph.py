"""Connected components of records linked in pairs or through shared match keys.

A key links each of its records to the smallest one, so no pairs inside a group are
formed. Labels start as the smallest record around; each round a record takes the
smallest label of itself and the records it is linked with, and then the label of its
label, so distances along long chains halve. Rounds end when no label changes. Each is
one grouped minimum and equi-joins, so no group is ever collected.

Each round's labels are written to the shared folder, so the plan does not grow with the
rounds. They are read back as a table whose size Spark knows: few tasks read a small one
and joins with it need no shuffle. Labels of earlier rounds are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.sources.workspace import run_folder


def connected_components(memberships: DataFrame) -> DataFrame:
    """Components of records linked by shared keys.

    ``memberships`` has columns ``node`` (a comparable record id) and ``key``
    (any value; null keys link nothing). Returns ``node, component`` for nodes
    in a component of two or more, where ``component`` is the smallest node.
    """
    spark = memberships.sparkSession
    links = memberships.where(F.col("key").isNotNull()).select("node", "key")
    # A record without an id shares its key all the same: the others are then linked, if only with themselves.
    unknown = F.bool_or(F.col("node").isNull()).alias("unknown")
    firsts = links.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last"), unknown)
    firsts = firsts.where("a < last or unknown").drop("last")
    pairs = links.join(firsts, "key").where("node <> a or (unknown and node = a)").select("a", F.col("node").alias("b")).distinct()
    folder = run_folder(spark, "component-links")
    found = components_of_pairs(_written(pairs, folder))
    _remove(spark, folder)
    return found


def components_of_pairs(pairs: DataFrame) -> DataFrame:
    """Components of records linked in pairs.

    ``pairs`` has columns ``a, b`` (comparable record ids) and is read once a round.
    Returns ``node, component`` as ``connected_components`` does.
    """
    spark = pairs.sparkSession
    ends = F.array(*(F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in ("ab", "ba")))
    links = pairs.select(F.inline(ends))
    folder = run_folder(spark, "component-labels")
    nearest = links.groupBy("node").agg(F.min("other").alias("label"))
    labels = _written(nearest.select("node", F.least("node", "label").alias("label")), folder)
    while True:
        around = links.join(labels.withColumnRenamed("node", "other"), "other").select("node", "label")
        own = labels.select("node", "label", F.col("label").alias("old"))
        stepped = (
            own.unionByName(around, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.max("old").alias("old"))
        )
        # Shortcut: a label is itself a node, so take that node's label too.
        # Distances along long chains then halve each round.
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = stepped.join(further, "label").select("node", "old", F.least("label", "next").alias("label"))
        before, folder = folder, run_folder(spark, "component-labels")
        updated = _written(jumped, folder)
        _remove(spark, before)
        labels = updated.select("node", "label")
        if updated.where("label < old").isEmpty():
            return labels.withColumnRenamed("label", "component")


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete a table that this run wrote and no later step reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
