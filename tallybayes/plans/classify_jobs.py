"""Classification and evaluation jobs.

The flagship, ``train_classify_evaluate``, trains on the training corpus,
saves the model, classifies the test corpus, saves the predictions, takes each
test document's current reviewed class by path and saves per-class metrics.
Each saved table is read back by the next stage, so a lost executor costs at
most the stage it was running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallybayes.operators import evaluation
from tallybayes.operators import scoring
from tallybayes.operators.model import Model, fit_tokens, tokenized
from tallybayes.plans.model_jobs import count_class_documents, count_class_terms
from tallybayes.plans.common import (NEWSWIRE_ROOT, listing, load_model, save_model, table, test_documents,
                                     test_path, train_and_save)
from tallybayes.session import fresh_dir
from tallybayes.sources import corpus as corpus_src
from tallybayes.sources import layouts
from tallybayes.sources.directory import read_corpus_directory

# Default position ranges of the older evaluation: (class, first, last), last
# None meaning no upper bound.
DEFAULT_POSITION_RANGES = [("AUSTR", 1, 76), ("BRAZ", 77, 126), ("CANA", 127, None)]
# The class the older single-class report evaluates by default.
DEFAULT_REPORT_CLASS = "CANA"


def predict(spark: SparkSession, tables_dir: str, model: Model, out: str) -> DataFrame:
    """Classify the test corpus with ``model``; saves and returns ``path, doc_id, predicted``."""
    preds = scoring.classify(test_documents(spark, tables_dir), model, "doc_id")
    layouts.save_table(preds.select(test_path().alias("path"), "doc_id", "predicted"), out)
    return spark.read.parquet(out)


def trained_predictions(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    model = train_and_save(spark, tables_dir, f"{out}/model")
    return predict(spark, tables_dir, model, f"{out}/predictions")


def classify_test_corpus(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Train, classify every test document and save ``doc_id<TAB>predicted`` lines by doc_id."""
    out = out or fresh_dir(spark, "classify_test_corpus")
    preds = trained_predictions(spark, tables_dir, out)
    layouts.write_predictions(preds, f"{out}/predictions_text")
    return preds.select("doc_id", "predicted")


def current_labels(spark: SparkSession, tables_dir: str, reviews: DataFrame) -> DataFrame:
    """Current review per path with ``in_corpus`` (a test document of the corpus)."""
    test_paths = (corpus_src.list_corpus(listing(spark, tables_dir), NEWSWIRE_ROOT, ("test",))
                  .select(F.col("path").alias("doc_path"), F.lit(True).alias("in_corpus")))
    current = evaluation.current_reviews(reviews)
    return (current.join(test_paths, "doc_path", "left")
            .withColumn("in_corpus", F.coalesce("in_corpus", F.lit(False))))


def _latest_version(spark: SparkSession, out: str) -> tuple[int, str | None]:
    """Number and folder of the last completed version of the labels in ``out``."""
    try:
        last = spark.read.parquet(f"{out}/versions").orderBy(F.desc("id")).first()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return 0, None
        raise
    return last["id"], f"{out}/{last['folder']}"


def merge_gold_labels(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Upsert the reviews into the current-labels table in ``out`` and report reviews of unknown paths.

    All distinct reviews are kept beside the labels, so batches give the same
    table in any order and with repeats.  Each call saves a new version
    (``reviews``, ``labels`` and ``unknown_paths``), which counts only once it
    is complete.
    """
    out = out or fresh_dir(spark, "current_labels")
    number, last = _latest_version(spark, out)
    reviews = table(spark, tables_dir, "gold_labels").select("doc_path", "actual", "reviewed_at", "reviewer")
    if last:
        reviews = reviews.union(spark.read.parquet(f"{last}/reviews"))
    folder = f"version-{uuid.uuid4().hex}"
    layouts.save_table(reviews.distinct(), f"{out}/{folder}/reviews")
    reviews = spark.read.parquet(f"{out}/{folder}/reviews")
    layouts.save_table(current_labels(spark, tables_dir, reviews), f"{out}/{folder}/labels")
    labels = spark.read.parquet(f"{out}/{folder}/labels")
    layouts.save_table(labels.where(~F.col("in_corpus")), f"{out}/{folder}/unknown_paths")
    version = spark.createDataFrame([(number + 1, folder)], "id int, folder string")
    version.write.mode("append").parquet(f"{out}/versions")
    return labels.select("doc_path", "actual", "reviewed_at", "reviewer", "n_reviews", "in_corpus")


def _pairs(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    preds = trained_predictions(spark, tables_dir, out)
    current = evaluation.current_reviews(table(spark, tables_dir, "gold_labels"))
    return evaluation.attach_truth(preds, current)


def attach_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions with their reviewed true class: ``doc_id, actual, predicted``."""
    return _pairs(spark, tables_dir, fresh_dir(spark, "attach_truth"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test documents per (reviewed class, predicted class)."""
    return evaluation.confusion_matrix(_pairs(spark, tables_dir, fresh_dir(spark, "confusion")))


def accuracy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of reviewed test documents classified correctly."""
    return evaluation.accuracy(_pairs(spark, tables_dir, fresh_dir(spark, "accuracy")))


def train_classify_evaluate(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Train, classify, join reviewed classes by path and save per-class metrics."""
    out = out or fresh_dir(spark, "train_classify_evaluate")
    pairs = _pairs(spark, tables_dir, out)
    layouts.save_table(evaluation.class_metrics(pairs), f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def positional_pairs(preds: DataFrame, ranges=None) -> DataFrame:
    """``doc_id, position, actual, predicted``: truth by position in file-name order."""
    ordered = preds.select("doc_id", "predicted",
                           F.substring_index("doc_id", "/", -1).alias("_file_name"))
    positioned = evaluation.with_position(ordered, ["_file_name", "doc_id"])
    return (evaluation.truth_by_position(positioned, ranges or DEFAULT_POSITION_RANGES)
            .select("doc_id", "position", "actual", "predicted"))


def attach_positional_truth(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Older evaluation: true class by position; saves ``actual predicted`` lines."""
    out = out or fresh_dir(spark, "positional_truth")
    preds = trained_predictions(spark, tables_dir, out)
    layouts.save_table(positional_pairs(preds), f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    layouts.write_label_pairs(pairs, f"{out}/pairs_text")
    return pairs


def _export(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return table(spark, tables_dir, "export_lines").where(F.col("export") == kind)


def read_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts from the saved ``class_sum`` lines."""
    return layouts.parse_class_counts(_export(spark, tables_dir, "class_sum"))


def read_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts from the saved ``term_counts`` lines, over all output files."""
    return layouts.parse_term_counts(_export(spark, tables_dir, "term_counts"))


def validate_model_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Malformed class-count and term-count lines with a reason; quarantined and counted per file."""
    out = out or fresh_dir(spark, "model_export_problems")
    lines = table(spark, tables_dir, "export_lines").where(
        F.col("export").isin("class_sum", "term_counts"))
    layouts.save_table(layouts.export_problems(lines), f"{out}/quarantine")
    bad = spark.read.parquet(f"{out}/quarantine")
    layouts.save_table(bad.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_invalid")),
                       f"{out}/per_file")
    return bad.select("line_id", "export", "source_file", "line_no", "reason")


def read_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved name-keyed predictions: ``source_file, line_no, file_name, predicted``."""
    return layouts.parse_predictions(
        _export(spark, tables_dir, "predictions").select("source_file", "line_no", "line"))


def read_label_pairs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Saved ``actual predicted`` pairs; the lines that are none are saved in ``skipped_lines`` in ``out``."""
    out = out or fresh_dir(spark, "label_pairs")
    lines = _export(spark, tables_dir, "label_pairs").select("source_file", "line_no", "line")
    valid, _, _ = layouts.label_pair_fields(layouts.clean_line("line"))
    layouts.save_table(lines.where(~valid), f"{out}/skipped_lines")
    return layouts.parse_label_pairs(lines)


def class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class metrics over the saved label pairs."""
    pairs = layouts.parse_label_pairs(_export(spark, tables_dir, "label_pairs"))
    return evaluation.class_metrics(pairs)


def evaluate_single_class(spark: SparkSession, tables_dir: str,
                          label: str = DEFAULT_REPORT_CLASS) -> DataFrame:
    """Metrics of one named class over the saved label pairs."""
    pairs = layouts.parse_label_pairs(_export(spark, tables_dir, "label_pairs"))
    return evaluation.single_class_metrics(pairs, label)


def _complete(model: Model) -> Model:
    if model.class_counts.isEmpty() or model.term_counts.isEmpty():
        raise FileNotFoundError("the saved model lacks its class counts or its term counts")
    return model


def saved_text_model(spark: SparkSession, tables_dir: str) -> Model:
    """The model saved as text by the older system; fails if either of its tables is missing."""
    return _complete(Model(read_class_counts(spark, tables_dir), read_term_counts(spark, tables_dir)))


def classify_with_saved_model(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Classify the test corpus with the model saved as text; malformed lines go to ``malformed_lines`` in ``out``."""
    out = out or fresh_dir(spark, "saved_model")
    lines = table(spark, tables_dir, "export_lines").where(
        F.col("export").isin("class_sum", "term_counts"))
    layouts.save_table(layouts.export_problems(lines), f"{out}/malformed_lines")
    model = saved_text_model(spark, tables_dir)
    return scoring.classify(test_documents(spark, tables_dir), model, "doc_id")


def classify_with_model_files(spark: SparkSession, tables_dir: str, class_counts: str, term_counts: str,
                              out: str | None = None) -> DataFrame:
    """Classify the test corpus with a model read from two folders of text files.

    Every file in a folder counts, and how lines are spread over files doesn't
    matter.  Malformed lines are left out and saved in ``malformed_lines`` in
    ``out``; a folder without any valid line is an error.
    """
    out = out or fresh_dir(spark, "model_files")
    lines = (layouts.file_lines(spark, class_counts).withColumn("export", F.lit("class_sum"))
             .union(layouts.file_lines(spark, term_counts).withColumn("export", F.lit("term_counts"))))
    layouts.save_table(layouts.export_problems(lines.select("export", "source_file", "line")), f"{out}/malformed_lines")
    model = _complete(layouts.read_text_model(spark, class_counts, term_counts))
    save_model(model, f"{out}/model")
    return scoring.classify(test_documents(spark, tables_dir), load_model(spark, f"{out}/model"), "doc_id")


def classify_corpus_directory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train on the files below ``<root>/train`` and classify those below ``<root>/test``: ``doc_id, predicted``.

    The folder that holds a file names its class.  Terms, the model and the
    predictions are saved in ``out``; an existing output is an error.
    """
    out = out or fresh_dir(spark, "corpus_directory")
    files = tokenized(read_corpus_directory(spark, root), "lines")
    layouts.save_table(files.select("set", "label", "doc_id", "tokens"), f"{out}/documents")
    docs = spark.read.parquet(f"{out}/documents")
    save_model(fit_tokens(docs.where(F.col("set") == "train")), f"{out}/model")
    tests = docs.where(F.col("set") == "test").select("doc_id", "tokens")
    layouts.save_table(scoring.classify(tests, load_model(spark, f"{out}/model"), "doc_id"), f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def legacy_vs_new_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current predictions next to the older run's predictions for the same file name."""
    preds = trained_predictions(spark, tables_dir, fresh_dir(spark, "legacy_vs_new"))
    old = (read_predictions(spark, tables_dir).groupBy("file_name")
           .agg(F.array_sort(F.collect_set("predicted")).alias("legacy")))
    return (preds.withColumn("file_name", F.substring_index("doc_id", "/", -1))
            .join(old, "file_name")
            .select("doc_id", "predicted", "legacy",
                    F.array_contains("legacy", F.col("predicted")).alias("agrees")))


def _write_and_read_back(spark: SparkSession, df: DataFrame, writer, name: str) -> DataFrame:
    out = fresh_dir(spark, name)
    writer(df, out)
    return layouts.read_back(spark, out)


def write_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write class counts as text and read the lines back: ``line_no, line``."""
    counts = count_class_documents(spark, tables_dir)
    return _write_and_read_back(spark, counts, layouts.write_class_counts, "class_counts_text")


def write_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write term counts as text and read the lines back: ``line_no, line``."""
    counts = count_class_terms(spark, tables_dir)
    return _write_and_read_back(spark, counts, layouts.write_term_counts, "term_counts_text")


def write_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write predictions as text and read the lines back: ``line_no, line``."""
    preds = trained_predictions(spark, tables_dir, fresh_dir(spark, "predictions"))
    return _write_and_read_back(spark, preds, layouts.write_predictions, "predictions_text")


def write_label_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write positional pairs as text, save those that the layout can't hold as a table, read the lines back."""
    out = fresh_dir(spark, "label_pairs")
    preds = trained_predictions(spark, tables_dir, out)
    layouts.save_table(positional_pairs(preds), f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    layouts.save_table(pairs.where(layouts.pair_unwritable(F.col("actual"), F.col("predicted"))), f"{out}/left_out")
    return _write_and_read_back(spark, pairs, layouts.write_label_pairs, "label_pairs_text")
