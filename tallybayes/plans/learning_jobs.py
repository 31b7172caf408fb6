"""Jobs that learn more from the same documents: from unlabelled ones, and from phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.functions.text import word_tokens
from tallybayes.operators import phrases, scoring, semisupervised
from tallybayes.operators.model import Model, class_doc_counts, class_term_counts
from tallybayes.plans.common import (NEWSWIRE_ROOT, listing, load_model, save_model, table, test_documents,
                                     training_documents)
from tallybayes.session import fresh_dir
from tallybayes.sources import corpus as corpus_src
from tallybayes.sources import messages as messages_src
from tallybayes.sources.layouts import save_table


def learn_from_unlabelled_messages(spark: SparkSession, tables_dir: str, passes: int = 10,
                                   out: str | None = None) -> DataFrame:
    """Train on labelled and unlabelled current messages, and classify the latter: ``doc_ref, predicted, probability``.

    ``out/model-<n>`` holds the model after each pass; the first comes from the
    labelled messages alone.
    """
    out = out or fresh_dir(spark, "shared_model")
    current = messages_src.latest_revisions(table(spark, tables_dir, "doc_messages"))
    save_table(current.select("doc_ref", "label", word_tokens("body").alias("tokens")), f"{out}/messages")
    messages = spark.read.parquet(f"{out}/messages")
    asked = messages.where(F.col("label").isNull()).select("doc_ref", "tokens")
    save_model(semisupervised.labelled_model(messages), f"{out}/model-0")
    labelled = model = load_model(spark, f"{out}/model-0")
    for number in range(1, passes + 1):
        save_table(semisupervised.shared_counts(asked, model, "doc_ref"), f"{out}/shared-{number}")
        save_model(semisupervised.shared_model(labelled, spark.read.parquet(f"{out}/shared-{number}")), f"{out}/model-{number}")
        model = load_model(spark, f"{out}/model-{number}")
    best = F.min(F.struct((-F.col("share")).alias("below"), "label")).alias("best")
    return (semisupervised.class_shares(asked, model, "doc_ref").groupBy("doc_ref").agg(best)
            .select("doc_ref", F.col("best.label").alias("predicted"), (-F.col("best.below")).alias("probability")))


def classify_with_phrases(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Classify the test corpus with a model that also knows phrases: ``doc_id, predicted, n_phrases``.

    The phrases are saved as ``out/phrases``, beside the model.
    """
    out = out or fresh_dir(spark, "phrase_model")
    docs = training_documents(spark, tables_dir).select("label", "tokens")
    save_table(phrases.neighbours(docs, "label").groupBy("label", "first", "second").agg(F.count(F.lit(1)).alias("n")),
               f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    save_table(phrases.find_phrases(pairs), f"{out}/phrases")
    found = spark.read.parquet(f"{out}/phrases")
    of_phrases = pairs.join(found, ["first", "second"], "left_semi").select("label", phrases.as_term(), "n")
    paths = corpus_src.list_corpus(listing(spark, tables_dir), NEWSWIRE_ROOT, ("train",))
    save_model(Model(class_doc_counts(paths), class_term_counts(docs).unionByName(of_phrases)), f"{out}/model")
    tests = phrases.with_phrases(test_documents(spark, tables_dir).select("doc_id", "tokens"), found, "doc_id")
    save_table(tests, f"{out}/documents")
    tests = spark.read.parquet(f"{out}/documents")
    predicted = scoring.classify(tests.select("doc_id", "tokens"), load_model(spark, f"{out}/model"), "doc_id")
    return predicted.join(tests.select("doc_id", "n_phrases"), "doc_id")
