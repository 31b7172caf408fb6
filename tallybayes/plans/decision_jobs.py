"""Jobs that help people act on predictions: confidence, explanations, error ranges and filing by class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators import calibration, evaluation, scoring
from tallybayes.plans.analysis_jobs import folded_training
from tallybayes.plans.classify_jobs import train_classify_evaluate, trained_predictions
from tallybayes.plans.common import NEWSWIRE_ROOT, listing, test_documents, train_and_save
from tallybayes.session import fresh_dir
from tallybayes.sources import corpus as corpus_src
from tallybayes.sources import directory
from tallybayes.sources.layouts import save_table


def calibrate_confidence(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The probability that each test document's class is right: ``doc_id, predicted, margin, confidence``.

    It is learnt from training documents that models without them classified.
    """
    out = out or fresh_dir(spark, "calibration")
    docs, folds = folded_training(spark, tables_dir, out)
    judged = (scoring.two_best(docs.select("rank", "fold", "tokens"), folds, "rank").join(docs.select("rank", "label"), "rank")
              .select("margin", (F.col("predicted") == F.col("label")).cast("int").alias("hit")))
    save_table(judged, f"{out}/judged")
    fitted = calibration.calibrate(spark.read.parquet(f"{out}/judged"))
    model = train_and_save(spark, tables_dir, f"{out}/model")
    best = scoring.two_best(test_documents(spark, tables_dir), model, "doc_id").drop("runner_up")
    return fitted.with_confidence(best)


def explain_predictions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` terms of each test document that spoke most for its predicted class against the runner-up."""
    model = train_and_save(spark, tables_dir, fresh_dir(spark, "model"))
    return scoring.term_contributions(test_documents(spark, tables_dir), model, "doc_id", k)


def metric_confidence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's F1 with the range in which it moves by chance: ``label, f1, f1_low, f1_high``."""
    return evaluation.f1_intervals(train_classify_evaluate(spark, tables_dir))


def file_documents_by_class(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Save every test document in a folder of its predicted class, and read them back: ``doc_id, predicted, text``.

    Filtering the result by ``predicted`` reads only that class's folder.
    Ranges of classes and documents are dealt to tasks, so a large class is
    written by many of them.
    """
    out = out or fresh_dir(spark, "filed_documents")
    found = trained_predictions(spark, tables_dir, f"{out}/run").select("path", "doc_id", "predicted")
    texts = corpus_src.read_corpus(listing(spark, tables_dir), NEWSWIRE_ROOT, ("test",)).select("path", "text")
    filed = found.join(texts, "path").select("doc_id", "predicted", "text")
    save_table(filed.repartitionByRange("predicted", "doc_id"), f"{out}/documents", "predicted")
    return (spark.read.schema("doc_id string, text string, predicted string").parquet(f"{out}/documents")
            .select("doc_id", "predicted", "text"))


def inventory_corpus_directory(spark: SparkSession, root: str) -> DataFrame:
    """Documents, empty documents and bytes of every class folder below ``root``; no file is opened."""
    return directory.inventory(directory.list_corpus_directory(spark, root))
