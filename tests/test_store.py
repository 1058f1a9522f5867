"""Commits of published tables: whole tables, partitions, appends, and several tables at once."""

import pytest

from starhouse.sources import workspace
from starhouse.sources.store import (
    batches_done, commit, has_table, partition_name, publish, publish_together, published_tables, read_published, write,
)


def _years(spark, rows):
    return spark.createDataFrame(rows, "id int, year int")


def test_newest_commit_wins_whatever_the_clock_says(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    assert not has_table(spark, root, "t")
    for i in range(3):
        publish(spark.createDataFrame([(i,)], "v int"), root, "t")
    monkeypatch.setattr(workspace, "_last_micros", 0)
    monkeypatch.setattr(workspace.time, "time_ns", lambda: 10**15)  # a restart with the clock set back
    publish(spark.createDataFrame([(3,)], "v int"), root, "t")
    assert read_published(spark, root, "t").first().v == 3
    assert read_published(spark, root, "t", at=2).first().v == 1


def test_a_commit_replaces_only_its_partitions(spark, tmp_path):
    root = str(tmp_path)
    publish(_years(spark, [(1, 2020), (2, 2021), (3, 2022), (4, None)]), root, "t", ("year",))
    before = set(published_tables(spark, root)["t"].folders)
    touched = tuple(partition_name(("year",), [y]) for y in (2021, 2022, None))
    new = write(_years(spark, [(5, 2021), (6, 2023), (7, None)]), root, "t", ("year",), replaces=touched)
    assert read_published(spark, root, "t").count() == 4
    commit(spark, root, [new])
    assert sorted(map(tuple, read_published(spark, root, "t").collect()), key=str) == [(1, 2020), (5, 2021), (6, 2023), (7, None)]
    after = set(published_tables(spark, root)["t"].folders)
    assert {f for f in before if f.endswith("year=2020")} == before & after
    commit(spark, root, [write(_years(spark, [(8, 2020)]), root, "t", ("year",), replaces=())])
    assert read_published(spark, root, "t").where("year = 2020").count() == 2
    assert read_published(spark, root, "t", at=1).count() == 4


def test_empty_tables_keep_their_columns(spark, tmp_path):
    root = str(tmp_path)
    publish_together(spark, root, {"a": (_years(spark, []), ("year",)), "b": (_years(spark, []), ())})
    for name in ("a", "b"):
        df = read_published(spark, root, name)
        assert df.columns == ["id", "year"] and df.count() == 0
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "c")


def test_batches_are_recorded_with_their_rows(spark, tmp_path):
    root = str(tmp_path)
    row = write(spark.createDataFrame([(1,)], "v int"), root, "t")
    assert batches_done(spark, root) == set()
    commit(spark, root, [row], batch="monday")
    assert batches_done(spark, root) == {"monday"} and read_published(spark, root, "t").count() == 1
