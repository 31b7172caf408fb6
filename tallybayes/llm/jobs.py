"""The operators of this subpackage applied to the tables in a folder.

Each job takes ``(spark, tables)``, where ``tables`` is the folder with
``documents.parquet``, ``embeddings.parquet``, ``pages.parquet`` and
``conversations.parquet``.  Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from . import bpe_tree, chat, licenses, markov, packing, quality, search, secrets, simhash, token_counts, topk, warc, whitening
from .vocabulary import read_vocabulary


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes and decodes every document; per document the number of tokens and digests of both results."""
    vocabulary = read_vocabulary(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    found = bpe_tree.with_round_trip(documents(spark, tables).select("doc_id", "text"), vocabulary)
    return found.select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"))


def token_limits(spark: SparkSession, tables: str, limit: int = 1024) -> DataFrame:
    """Counts the tokens of every document and marks those over a limit."""
    vocabulary = read_vocabulary(spark, tokenizer_file("byte_bpe_50k.json"))
    counted = token_counts.with_token_count(documents(spark, tables).select("doc_id", "text"), vocabulary)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judges every document by the quality rules, with the counts that the basic rules use."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.judge(documents(spark, tables).select("doc_id", "text"), measures=measures)
    basic = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *measures, basic.alias("base_failed"), F.isnull("failed_rule").alias("kept"),
                         "failed_rule")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups all documents by near copies: fingerprints of 3-word shingles that differ in at most 2 bits."""
    found = simhash.near_copies(documents(spark, tables), words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens; per piece its place and a checksum of its ids."""
    vocabulary = read_vocabulary(spark, tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.pack(documents(spark, tables), vocabulary, length=2048, end=1)
    return pieces.select("doc_id", "start", (F.octet_length("token_bytes") / 4).cast("long").alias("length"),
                         F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Finds secrets in every document; per document counts, all spans, and a digest of those that patterns find."""
    found = secrets.with_secrets(documents(spark, tables).select("doc_id", "text"))
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "random")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archives every page, reads the archives back and reports each record."""
    archives = fresh_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{tables}/pages.parquet"), archives)
    digest = F.coalesce(F.sha2("payload", 256), F.col("payload_digest"))
    return warc.read_archives(spark, archives).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def rendered_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Drops logged conversations that are prefixes of others and renders the rest as text."""
    turns = spark.read.parquet(f"{tables}/conversations.parquet")
    return chat.rendered(chat.maximal_conversations(turns))


def nearest_vectors(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products for every fiftieth embedding, among all others."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k)


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Scores every document with a model trained on about six sevenths of them, chosen by their ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return markov.score(documents(spark, tables), held_out)


def ranked_documents(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` documents that match the words of each benchmark item best."""
    return search.search(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"), k)


def whitened_embeddings(spark: SparkSession, tables: str, count: int = 4) -> DataFrame:
    """Every embedding along the ``count`` directions in which embeddings differ most, at unit variance."""
    return whitening.whitened(spark.read.parquet(f"{tables}/embeddings.parquet"), count)


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that every document names or quotes, and where short phrases name one."""
    found = licenses.with_licenses(documents(spark, tables))
    short = sum(len(texts) for texts in licenses.PHRASES.values())
    phrases = F.filter("spans", lambda s: s["template"] < short)
    starts = F.transform(phrases, lambda s: s["first"].cast("long"))
    labels = lambda spans: F.array_join(F.sort_array(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))
