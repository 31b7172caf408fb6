"""Makes training sequences from a table of documents, in stages that are saved one by one.

Poor texts go, one of each group of near copies stays, secrets are blotted out,
and what remains is packed.  Each stage takes ``(spark, docs, tables)``: the
session, what the stage before kept, and the folder of the input tables.  Null
and empty texts fail the quality rules; repeated rows are near copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.llm import packing, quality, secrets, simhash
from tallybayes.llm.jobs import documents, tokenizer_file
from tallybayes.llm.vocabulary import read_vocabulary
from tallybayes.session import fresh_dir


def _free_name(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name += "_"
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops the documents that a quality rule rejects."""
    verdict = _free_name(docs, "failed_rule")
    return quality.judge(docs, verdict=verdict).where(F.isnull(verdict)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the first row of every group of documents with nearly equal fingerprints.

    Rows are told apart by numbers, so a repeated row is a copy too.  The numbered rows are saved, because numbers
    made anew could differ once an executor is lost.
    """
    row, path = _free_name(docs, "row"), fresh_dir(spark, "numbered")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    first = simhash.near_copies(numbered, key=row, words=3, distance=2).where(F.col("component_id") == F.col(row))
    return numbered.join(first.select(row), row, "left_semi").select(docs.columns)


def blot_out_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces secrets by a mark; ``n_chars`` follows the new text."""
    spans = _free_name(docs, "secrets")
    clean = secrets.with_secrets(docs, secrets=spans).withColumn("text", secrets.redacted(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        changed = F.when(F.size(spans) > 0, F.length("text")).otherwise(F.col("n_chars"))
        clean = clean.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the documents into sequences of at most 2048 tokens, similar ones together."""
    return packing.pack(docs, read_vocabulary(spark, tokenizer_file("byte_bpe_50k.json")), length=2048)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("secrets", blot_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents; each result is saved as a table that the next stage reads."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
