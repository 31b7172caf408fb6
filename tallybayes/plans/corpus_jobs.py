"""Jobs over the corpus listing: listing, reading, validating and tokenising documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.functions.text import word_tokens
from tallybayes.operators.model import explode_terms as explode_terms_op
from tallybayes.plans.common import (NEWSWIRE_ROOT, documents, listing, table)
from tallybayes.session import fresh_dir
from tallybayes.sources import corpus as corpus_src
from tallybayes.sources.layouts import save_table


def list_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of both sets with set, label, file name and doc_id; contents are not read."""
    return corpus_src.list_corpus(listing(spark, tables_dir), NEWSWIRE_ROOT)


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of both sets with its whole text, one row per path."""
    return corpus_src.read_corpus(listing(spark, tables_dir), NEWSWIRE_ROOT)


def validate_corpus(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Status of every listed path; quarantines non-documents and unreadable files.

    Saves the status table, the quarantined listing rows (with their status)
    and the number of paths per status below ``out``.
    """
    out = out or fresh_dir(spark, "validate_corpus")
    files = listing(spark, tables_dir)
    save_table(corpus_src.validate_corpus(files, NEWSWIRE_ROOT), f"{out}/status")
    status = spark.read.parquet(f"{out}/status")
    bad = status.where(~F.col("status").isin(corpus_src.OK, corpus_src.EMPTY))
    save_table(files.join(bad.select("path", "status"), "path"), f"{out}/quarantine")
    save_table(status.groupBy("status").agg(F.count(F.lit(1)).alias("n_paths")), f"{out}/counts")
    return status


def dedupe_corpus_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct listed path with all its columns and ``n_copies``."""
    return corpus_src.dedupe_listing(listing(spark, tables_dir)).select(
        "path", "modified", "landed_at", "length", "text", "n_copies")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every corpus document (one term per line): ``path, tokens``."""
    return documents(spark, tables_dir, ("train", "test")).select("path", "tokens")


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens of every stream message body: ``partition, offset, tokens``."""
    return table(spark, tables_dir, "doc_messages").select(
        "partition", "offset", word_tokens("body").alias("tokens"))


def explode_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence of every document: ``path, set, label, pos, term``."""
    docs = documents(spark, tables_dir, ("train", "test"))
    return explode_terms_op(docs, ["path", "set", "label"])


def path_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base names shared by several document paths of one set, with their labels."""
    return corpus_src.path_collisions(
        corpus_src.list_corpus(listing(spark, tables_dir), NEWSWIRE_ROOT))
