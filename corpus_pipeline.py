"""Prepare a document table for training: filter, de-duplicate, sanitise and pack.

Each stage takes (spark, docs, data folder) and returns a table; all but the
last return the columns of documents. ``run`` applies them in order, writing
each result to the shared checkpoint folder. Every stage takes null and very
long texts, repeated rows, empty tables and further columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import disclosure, jobs, line_runs, near_duplicates, packing, toxicity
from tickframe.session import materialize, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic; the scores are learnt from the table of labels. Null texts stay."""
    return toxicity.without_toxic(docs, jobs.toxicity_weights(spark, docs, sf_dir), jobs.TOXIC_FROM)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that several documents share from all but one of them. Null texts become empty."""
    return _counted(line_runs.drop_shared_lines(docs, counts=False))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group. Documents without words, and rows without a doc_id, stay."""
    gone = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(materialize(gone, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, by their kind. Null texts stay null."""
    return _counted(disclosure.sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them, with their token ids, in training sequences."""
    return packing.pack(docs, with_ids=True)


def _counted(docs: DataFrame) -> DataFrame:
    """The table with n_chars as its texts now are."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
