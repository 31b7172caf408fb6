"""Streaming jobs over the newswire tables, run until the available input is consumed.

Each job reads its table as a file stream, runs with an available-now
trigger and a checkpoint below the session's checkpoint folder, and returns
the table the stream maintains.  Calling the job again with the same
``out`` folder resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators.model import Model
from tallybayes.plans.common import NEWSWIRE_ROOT, load_model, table, train_and_save
from tallybayes.plans.resumable import run_step
from tallybayes.session import RECOMMENDED_CONF, fresh_dir
from tallybayes.streaming import jobs
from tallybayes.streaming.batches import added_up, latest_rows, saved_rows


FILES_PER_BATCH = 1000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir`` read as a file stream (its files in arrival order).

    A backlog is taken in batches of ``FILES_PER_BATCH`` files.  A session that
    names no state store gets RocksDB, which keeps state off the heap.
    """
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    base = tables_dir.rstrip("/")
    schema = table(spark, tables_dir, name).schema
    # A single-file table is matched by a one-name glob under its folder.
    return (spark.readStream.schema(schema).option("basePath", base).option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(f"{base}/{name}.parque[t]"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _saved_model(spark: SparkSession, tables_dir: str, name: str) -> Model:
    """The corpus model that a stream started with; it is trained once, and a restarted stream reads it.

    A training run that was stopped leaves no marker, and the next one starts anew.
    """
    done = run_step(spark, name, lambda folder: train_and_save(spark, tables_dir, folder))
    return load_model(spark, done)


def _dirs(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    out = out or fresh_dir(spark, name)
    return f"{out}/result", f"{out}/checkpoint"


def stream_class_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-class training document counts, maintained as corpus files land."""
    result, ck = _dirs(spark, "stream_class_counts", out)
    _run(jobs.class_counts(table_stream(spark, tables_dir, "corpus_files"), NEWSWIRE_ROOT, result, ck))
    return latest_rows(saved_rows(spark, result, jobs.CLASS_COUNTS_SCHEMA), "label")


def stream_term_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-class term counts, maintained as training files land."""
    result, ck = _dirs(spark, "stream_term_counts", out)
    _run(jobs.term_counts(table_stream(spark, tables_dir, "corpus_files"), NEWSWIRE_ROOT, result, ck))
    return latest_rows(saved_rows(spark, result, jobs.TERM_COUNTS_SCHEMA), "label", "term")


def stream_corpus_landing(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean document table of landed corpus files (non-documents quarantined)."""
    result, ck = _dirs(spark, "stream_corpus_landing", out)
    _run(jobs.corpus_landing(table_stream(spark, tables_dir, "corpus_files"), NEWSWIRE_ROOT, result, ck))
    landed = spark.read.schema(jobs.LANDED_SCHEMA).parquet(result)
    return landed.where(F.col("kind") == "documents").drop("status", "kind")


def stream_classify_messages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Messages classified as they arrive with the model trained from the corpus."""
    out = out or fresh_dir(spark, "stream_classify_messages")
    model = _saved_model(spark, tables_dir, f"{out}/model")
    _run(jobs.classify_messages(table_stream(spark, tables_dir, "doc_messages"), model,
                                f"{out}/result", f"{out}/checkpoint"))
    return latest_rows(saved_rows(spark, f"{out}/result", jobs.PREDICTION_SCHEMA), "partition", "offset")


def stream_late_message_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Messages published more than an hour after the story was filed."""
    result, ck = _dirs(spark, "stream_late_messages", out)
    _run(jobs.late_messages(table_stream(spark, tables_dir, "doc_messages"), result, ck))
    return spark.read.schema(jobs.LATE_SCHEMA).parquet(result)


def stream_dedupe_messages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One row per group of message copies, the first-published copy kept."""
    result, ck = _dirs(spark, "stream_dedupe_messages", out)
    _run(jobs.dedupe_messages(table_stream(spark, tables_dir, "doc_messages"), result, ck))
    cur = latest_rows(saved_rows(spark, result, jobs.DEDUPED_SCHEMA), "doc_ref", "event_time", "label", "body_digest")
    return cur.select("doc_ref", "event_time", "label", "body", "partition", "offset", "n_copies")


def stream_latest_revision(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Latest version of every document reference, revisions applied and tombstones deleted."""
    result, ck = _dirs(spark, "stream_latest_revision", out)
    _run(jobs.latest_revision(table_stream(spark, tables_dir, "doc_messages"), result, ck))
    cur = latest_rows(saved_rows(spark, result, jobs.LATEST_SCHEMA), "doc_ref")
    return cur.where(~F.col("deleted")).select("doc_ref", "label", "body", "event_time", "partition", "offset")


def stream_message_term_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Term counts over the current labelled messages, revisions and deletions applied."""
    result, ck = _dirs(spark, "stream_message_term_counts", out)
    _run(jobs.message_term_counts(table_stream(spark, tables_dir, "doc_messages"), result, ck))
    return jobs.split_counts(added_up(saved_rows(spark, result, jobs.TERM_COUNTS_SCHEMA), "n", "label", "term")).term_counts


def stream_predicted_class_windows(spark: SparkSession, tables_dir: str,
                                   out: str | None = None) -> DataFrame:
    """Hourly event-time counts of classified messages per predicted class."""
    out = out or fresh_dir(spark, "stream_class_windows")
    model = _saved_model(spark, tables_dir, f"{out}/model")
    _run(jobs.predicted_class_windows(table_stream(spark, tables_dir, "doc_messages"), model,
                                      f"{out}/result", f"{out}/checkpoint"))
    return added_up(saved_rows(spark, f"{out}/result", jobs.WINDOW_SCHEMA), "n", "window_start", "predicted")


def stream_classify_with_live_model(spark: SparkSession, tables_dir: str,
                                    out: str | None = None) -> DataFrame:
    """Unlabelled messages classified by the corpus model, which learns from the labelled ones as they stream."""
    out = out or fresh_dir(spark, "stream_live_model")
    result, ck = _dirs(spark, "stream_live_model", out)
    start = _saved_model(spark, tables_dir, f"{out}/model")
    _run(jobs.classify_with_live_model(table_stream(spark, tables_dir, "doc_messages"), start, result, ck))
    return latest_rows(saved_rows(spark, f"{result}/predictions", jobs.ASKED_SCHEMA), "partition", "offset")
