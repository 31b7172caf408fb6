"""Jobs that judge models and training data, and feed reviews back into training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallybayes.functions.dates import utc_day
from tallybayes.functions.ratios import ratio
from tallybayes.functions.text import word_tokens
from tallybayes.operators import drift, evaluation, pruning, scoring
from tallybayes.operators import model as model_op
from tallybayes.plans.analysis_jobs import FOLDS, folded_documents, folded_training, leave_one_out_models
from tallybayes.plans.classify_jobs import predict, saved_text_model
from tallybayes.plans.common import (NEWSWIRE_ROOT, documents, listing, load_model, save_model, table,
                                     test_documents, train_and_save, training_documents)
from tallybayes.session import fresh_dir
from tallybayes.sources import corpus as corpus_src
from tallybayes.sources import layouts
from tallybayes.sources import messages as messages_src


def retrain_with_reviews(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Train on the reviewed test documents too, then classify the others: ``doc_id, predicted``.

    A review is used if its class is one of the training folders.  The terms
    of all documents and the new model are saved in ``out``.
    """
    out = out or fresh_dir(spark, "reviewed_model")
    classes = corpus_src.list_corpus(listing(spark, tables_dir), NEWSWIRE_ROOT, ("train",)).select("label").distinct()
    reviews = (evaluation.current_reviews(table(spark, tables_dir, "gold_labels"))
               .join(classes, F.col("actual") == F.col("label"), "left_semi")
               .select(F.col("doc_path").alias("path"), "actual"))
    known = F.when(F.col("set") == "train", F.col("label")).otherwise(F.col("actual"))
    layouts.save_table(documents(spark, tables_dir, corpus_src.SETS).join(reviews, "path", "left")
                       .select("doc_id", known.alias("label"), "tokens"), f"{out}/documents")
    docs = spark.read.parquet(f"{out}/documents")
    save_model(model_op.fit_tokens(docs), f"{out}/model")
    undecided = docs.where(F.col("label").isNull()).select("doc_id", "tokens")
    return scoring.classify(undecided, load_model(spark, f"{out}/model"), "doc_id")


def choose_model(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Compare the older saved model with a new one on the reviewed documents; save the better as ``current``.

    One row per model: ``model, n_pairs, n_correct, n_only, accuracy, chosen``,
    where ``n_only`` counts what the other model gets wrong.  The saved model
    stays unless the new one gets more documents right.
    """
    out = out or fresh_dir(spark, "chosen_model")
    models = {"saved": saved_text_model(spark, tables_dir), "new": train_and_save(spark, tables_dir, f"{out}/new")}
    new = predict(spark, tables_dir, models["new"], f"{out}/predictions")
    saved = scoring.classify(test_documents(spark, tables_dir), models["saved"], "doc_id")
    pairs = (evaluation.attach_truth(new, evaluation.current_reviews(table(spark, tables_dir, "gold_labels")))
             .join(saved.withColumnRenamed("predicted", "by_saved"), "doc_id"))
    right = {"new": F.col("predicted").eqNullSafe(F.col("actual")), "saved": F.col("by_saved").eqNullSafe(F.col("actual"))}
    layouts.save_table(pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"), *(F.count_if(ok).alias(name) for name, ok in right.items()),
        F.count_if(right["new"] & ~right["saved"]).alias("only_new"),
        F.count_if(right["saved"] & ~right["new"]).alias("only_saved")), f"{out}/comparison")
    counts = spark.read.parquet(f"{out}/comparison")
    row = counts.first()
    chosen = "new" if row["new"] > row["saved"] else "saved"
    save_model(models[chosen], f"{out}/current")
    per_model = F.inline(F.array(*(F.struct(
        F.lit(name).alias("model"), F.col("n_pairs"), F.col(name).alias("n_correct"), F.col(f"only_{name}").alias("n_only"),
        ratio(F.col(name), F.col("n_pairs")).alias("accuracy"), F.lit(name == chosen).alias("chosen")) for name in models)))
    return counts.select(per_model)


def find_mislabelled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training documents that the model of the other folds puts in another class than their folder.

    ``path, label, predicted, margin``: the margin is how far the predicted
    class's score exceeds the folder's, null if no other fold has that class.
    """
    docs, model = folded_training(spark, tables_dir, fresh_dir(spark, "mislabelled"))
    scored = scoring.classify_against(docs.select("rank", "fold", "tokens", F.col("label").alias("folder")),
                                      model, "rank", "folder")
    return (scored.where(F.col("predicted") != F.col("folder")).join(docs.select("rank", "path"), "rank")
            .select("path", F.col("folder").alias("label"), "predicted", "margin"))


def monitor_model_on_messages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per calendar month (UTC), how well the corpus model fits the current messages.

    ``month, n_messages, n_labelled, n_correct, accuracy, n_tokens, n_unseen,
    unseen_rate``.  Desk labels are only compared with, never trained on.
    """
    out = out or fresh_dir(spark, "model_monitor")
    model = train_and_save(spark, tables_dir, f"{out}/model")
    layouts.save_table(messages_src.latest_revisions(table(spark, tables_dir, "doc_messages")).select(
        "doc_ref", "label", F.trunc(utc_day("event_time"), "month").alias("month"), word_tokens("body").alias("tokens")), f"{out}/messages")
    messages = spark.read.parquet(f"{out}/messages")
    labelled = messages.where(F.col("label").isNotNull())
    correct = (scoring.classify(labelled.select("doc_ref", "tokens"), model, "doc_ref")
               .join(labelled.select("doc_ref", "label", "month"), "doc_ref")
               .groupBy("month").agg(F.count_if(F.col("predicted") == F.col("label")).alias("n_correct")))
    known = (scoring.term_frequencies(messages, "month").join(model_op.vocabulary(model), "term", "left_semi")
             .groupBy("month").agg(F.sum("tf").alias("n_known")))
    totals = messages.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count("label").alias("n_labelled"),
        F.sum(F.size("tokens")).alias("n_tokens"))
    counts = totals.join(correct, "month", "left").join(known, "month", "left").select(
        "month", "n_messages", "n_labelled", F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"), "n_tokens",
        (F.col("n_tokens") - F.coalesce("n_known", F.lit(0))).cast("long").alias("n_unseen"))
    return counts.select(
        "month", "n_messages", "n_labelled", "n_correct", ratio(F.col("n_correct"), F.col("n_labelled")).alias("accuracy"),
        "n_tokens", "n_unseen", ratio(F.col("n_unseen"), F.col("n_tokens")).alias("unseen_rate"))


def detect_topic_change(spark: SparkSession, tables_dir: str, reference_days: int = 60, out: str | None = None) -> DataFrame:
    """Per day (UTC), whether messages have come to use more terms that the corpus model never saw.

    ``day, n_messages, n_tokens, n_unseen, unseen_rate, evidence, changed``;
    the first ``reference_days`` days show what is usual.  A model should be
    retrained from the first day that is ``changed``.
    """
    out = out or fresh_dir(spark, "topic_change")
    model = train_and_save(spark, tables_dir, f"{out}/model")
    layouts.save_table(messages_src.latest_revisions(table(spark, tables_dir, "doc_messages")).select(
        "doc_ref", utc_day("event_time").alias("day"), word_tokens("body").alias("tokens")), f"{out}/messages")
    messages = spark.read.parquet(f"{out}/messages")
    # The day travels with the key, so it need not be joined on again.
    return drift.rising_unseen_terms(scoring.unseen_rate(messages, model, ["doc_ref", "day"]), reference_days)


def model_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct terms and bytes per class of the model that the older system saved as text."""
    lines = table(spark, tables_dir, "export_lines").where(F.col("export").isin("class_sum", "term_counts"))
    return layouts.model_sizes(lines)


def term_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each vocabulary term tells about a training document's class: ``term, n_docs, information``."""
    classes = model_op.class_doc_counts(
        corpus_src.list_corpus(listing(spark, tables_dir), NEWSWIRE_ROOT, ("train",)))
    return model_op.term_information(training_documents(spark, tables_dir), classes)


def prune_model_terms(spark: SparkSession, tables_dir: str, percents: tuple[int, ...] = (1, 5, 10, 25, 50, 100),
                      out: str | None = None) -> DataFrame:
    """How accurate the model stays with fewer terms: ``percent, n_terms, n_correct, accuracy, chosen``.

    Each size is judged by cross-validation, where the terms are chosen anew
    without the fold's own documents.  The model of all training documents
    with the best size, the smallest of equals, is saved in ``out/model``.
    """
    out, sizes = out or fresh_dir(spark, "pruned_model"), sorted(set(percents))
    docs = folded_documents(spark, tables_dir, f"{out}/docs")
    # No document is in the last group, so its model is that of all documents.
    groups = list(range(FOLDS + 1))
    save_model(leave_one_out_models(docs, "fold", groups), f"{out}/full")
    full = load_model(spark, f"{out}/full", ("fold",))
    holders = leave_one_out_models(docs.withColumn("tokens", F.array_distinct("tokens")), "fold", groups)
    layouts.save_table(pruning.ranked_terms(full, holders, sizes), f"{out}/terms")
    terms = spark.read.parquet(f"{out}/terms")
    models = pruning.pruned_models(terms, full, sizes)

    folders = docs.select("rank", "fold", "tokens", F.col("label").alias("folder"))
    correct = (pruning.classify_by_size(folders, terms, models, ["rank", "folder"], sizes)
               .groupBy("percent").agg(F.count_if(F.col("predicted") == F.col("folder")).alias("n_correct")))
    vocab_size = terms.where(F.col("fold") == FOLDS).select(F.count(F.lit(1))).scalar()
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    # One row per size: a small window picks the best.
    best = Window.orderBy(F.desc("n_correct"), "percent")
    report = (spark.createDataFrame([(p,) for p in sizes], "percent int").join(correct, "percent", "left")
              .withColumn("n_correct", F.coalesce("n_correct", F.lit(0)).cast("long"))
              .select("percent", F.ceil(F.col("percent") * vocab_size / F.lit(100)).alias("n_terms"), "n_correct",
                      ratio(F.col("n_correct"), n_docs).alias("accuracy"), (F.row_number().over(best) == 1).alias("chosen")))
    layouts.save_table(report, f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    chosen = (F.col("fold") == FOLDS) & (F.col("percent") == report.where("chosen").first().percent)
    save_model(model_op.Model(models.class_counts.where(chosen).select("label", "n_docs"),
                              models.term_counts.where(chosen).select("label", "term", "n")), f"{out}/model")
    return report
