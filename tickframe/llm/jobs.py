"""Jobs over stored tables: each reads a whole table from a data folder and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import bpe, disclosure, divergence, line_runs, near_duplicates, packing, page_text, token_counts, toxicity, url_rules, vector_index
from tickframe.session import table_path

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
TOXIC_FROM = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_rules.judge(_table(spark, data_dir, "pages"), URL_RULES)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by pairs of words."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), width=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return divergence.quality(_table(spark, data_dir, "documents"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What dropping shared lines leaves of every document, as a digest of its text."""
    left = line_runs.drop_shared_lines(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_index.near_vectors(_table(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts by kind and a digest of the pattern matches."""
    found = disclosure.find(_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in disclosure.KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*disclosure.KINDS))
    return found.select("doc_id", *counts, F.sha2(disclosure.span_text(base), 256).alias("base_sha256"),
                        disclosure.span_text(F.col("spans")).alias("spans"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> dict[str, float]:
    """Learn from the labels that are not held out."""
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    return toxicity.fit(docs, labels.where(~held_out()))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_weights(spark, docs, data_dir), TOXIC_FROM)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "offending")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract(_table(spark, data_dir, "pages"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests."""
    coded = bpe.encode(_table(spark, data_dir, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a sequence of 4096 tokens."""
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)
