"""Stages of the corpus pipeline on rows that repeat an id or have none."""

from corpus_pipeline import cut_repeated_passages, drop_exact_duplicates, drop_near_duplicates, drop_toxic, run

SCHEMA = "doc_id long, text string"
TEXT = " ".join(f"word{k}" for k in range(80))


def test_copies_with_repeated_or_missing_ids_leave_one_whole(spark):
    docs = spark.createDataFrame([(1, TEXT), (1, TEXT), (None, TEXT), (2, "other")], SCHEMA)
    for stage in (drop_exact_duplicates, drop_near_duplicates):
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert sorted(r.text for r in cut_repeated_passages(spark, left, "").collect()) == ["other", TEXT]


def test_toxic_rows_go_whatever_their_id(spark, tmp_path):
    # Made-up texts: every third one has a made-up bad word.
    rows = [(k, f"plain text {k}" + (" grumblox" if k % 3 == 0 else "")) for k in range(120)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(100)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([*rows, (None, "grumblox"), (118, "a grumblox"), (None, "plain")], SCHEMA)
    left = [(r.doc_id, r.text) for r in drop_toxic(spark, docs, str(tmp_path)).collect()]
    assert len(left) == 81 and not any("grumblox" in text for _, text in left)
    assert (118, "plain text 118") in left and (None, "plain") in left


def test_all_stages_on_odd_rows_and_none(spark, tmp_path):
    # Made-up documents: exact and near copies, a shared passage, nulls, empty and very long texts.
    other = " ".join(f"thing{k}" for k in range(90))
    texts = [TEXT, TEXT, TEXT + " end", other, "start " + other[:400] + " of its own " + "z" * 5000, None, "", "y " * 60_000]
    rows = [(k, "x", "y", text, "z") for k, text in enumerate(texts)]
    ddl = "doc_id long, row_number string, _kept string, text string, t1 string"
    docs, labels = spark.createDataFrame(rows, ddl), spark.createDataFrame([(0, 0), (3, 1)], "doc_id long, toxic int")
    for name, (table, marks) in {"some": (docs, labels), "none": (docs.limit(0), labels.limit(0))}.items():
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        marks.write.parquet(str(tmp_path / name / "labels.parquet"))
    before = drop_near_duplicates(spark, drop_exact_duplicates(spark, docs, ""), "")
    assert before.columns == docs.columns and before.count() == 5
    packed = run(spark, str(tmp_path / "some")).collect()
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed[0].asDict())
    assert all(len(r.ids) == 4 * r.length for r in packed) and len({r.doc_id for r in packed}) <= 5
    assert run(spark, str(tmp_path / "none")).count() == 0
