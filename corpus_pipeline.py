"""A text corpus made ready for training: filtered, deduplicated and packed.

Each stage takes all documents that the one before kept and returns those it keeps,
with the same columns; the last returns the packed pieces with their token ids. Stages
that drop documents number the rows first and judge each by its number, so rows that
repeat an id or have none are judged like all others.

Write a stage's result before you call the next stage: the tables that the earlier stages
worked with are then removed, unless the documents given still read them.
"""

from __future__ import annotations

import os
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.exact_dedup import exact_duplicates
from starhouse.llm.near_dedup import near_duplicates
from starhouse.llm.packing import pack
from starhouse.llm.repeated_passages import without_repeated_passages
from starhouse.llm.storage import noting, remove_unread, saved, table
from starhouse.llm.toxicity import held_out, toxicity


#: Tables that the stages called so far have left.
_left: list[str] = []


def _stage(work, first: bool = False):
    """Remove what earlier stages left, then run ``work`` and note what it writes."""

    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
        if first:
            _left.clear()  # tables of another run may still be read
        remove_unread(spark, _left, docs)
        with noting(_left):
            return work(spark, docs, location)

    return run_stage


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, written so that it never changes, and its column's name."""
    row = "row_number"
    while row in map(str.lower, docs.columns):
        row += "_"
    return saved(docs.withColumn(row, F.monotonically_increasing_id()), "pipeline-rows"), row


def _keep(rows: DataFrame, row: str, judged: DataFrame, keep: Column) -> DataFrame:
    """The numbered documents without those that ``judged`` does not keep."""
    gone = saved(judged.where(~keep).select(row), "pipeline-gone")
    return rows.join(gone, row, "left_anti").drop(row)


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop the documents that score as toxic."""
    rows, row = _numbered(docs)
    labels = table(spark, location, "labels").where(~held_out()).select("doc_id", "toxic")
    taught = rows.select("doc_id", row).join(labels, "doc_id").select(row, "toxic")
    return _keep(rows, row, toxicity(rows, taught, row), F.col("predicted") == 0)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    rows, row = _numbered(docs)
    return _keep(rows, row, exact_duplicates(rows, row), F.col("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group that similar texts link."""
    rows, row = _numbered(docs)
    return _keep(rows, row, near_duplicates(rows, row), F.col("kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut passages that occur more than once; ``n_chars`` follows the text."""
    cut = without_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", _stage(drop_toxic, first=True)),
    ("exact dedup", _stage(drop_exact_duplicates)),
    ("near dedup", _stage(drop_near_duplicates)),
    ("repeated passages", _stage(cut_repeated_passages)),
    ("packing", _stage(pack_sequences)),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``location``."""
    docs = table(spark, location, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, location), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, location)
