"""Model selection, data checks and incremental jobs over the newswire tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallybayes.functions.dates import utc_day
from tallybayes.functions.ratios import ratio
from tallybayes.functions.text import term_rows, word_tokens
from tallybayes.operators import evaluation, scoring, sketches
from tallybayes.operators import model as model_op
from tallybayes.operators import sampling
from tallybayes.operators.model import Model
from tallybayes.plans.common import (NEWSWIRE_ROOT, documents, listing, load_model,
                                     save_model, table, test_documents, test_path,
                                     train_and_save, training_documents)
from tallybayes.plans.classify_jobs import read_class_counts, read_term_counts
from tallybayes.plans.model_jobs import score_margin
from tallybayes.session import fresh_dir
from tallybayes.sources import corpus as corpus_src
from tallybayes.sources import messages as messages_src
from tallybayes.sources.layouts import save_table

FOLDS = 5
SMOOTHING_STRENGTHS = [0.25, 0.5, 1.0, 2.0]
CURVE_FRACTIONS = [0.1, 0.25, 0.5, 1.0]
MARGIN_QUANTILES = [0.01, 0.1, 0.5, 0.9, 0.99]
# Default cutoff of the incremental retraining job: files that landed after
# it are "new".
DEFAULT_RETRAIN_CUTOFF = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


# ----------------------------------------------------------------- sketches

def _training_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = training_documents(spark, tables_dir)
    return (docs.select("label", term_rows("tokens"))
            .where(F.col("term") != ""))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct training terms."""
    return sketches.approx_distinct_terms(_training_terms(spark, tables_dir))


def approx_class_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of each class's distinct training terms."""
    return sketches.approx_distinct_terms_per_class(_training_terms(spark, tables_dir))


def approx_heavy_terms(spark: SparkSession, tables_dir: str, phi: float = 0.001,
                       eps: float = 0.0002) -> DataFrame:
    """Terms making up at least ``phi`` of all training term occurrences."""
    return sketches.heavy_terms(_training_terms(spark, tables_dir), phi, eps)


def approx_margin_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the winning score margin over the test documents."""
    margins = score_margin(spark, tables_dir)
    return sketches.approx_quantiles(margins, "margin", MARGIN_QUANTILES)


# ----------------------------------------------------------------- sampling

def _training_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_src.list_corpus(listing(spark, tables_dir), NEWSWIRE_ROOT, ("train",))


def stratified_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                      seed: int = 42) -> DataFrame:
    """``ceil(fraction * n_docs)`` random training documents of every class."""
    docs = _training_listing(spark, tables_dir).select("path", "label")
    return sampling.stratified_sample(docs, fraction, seed).select("path", "label")


def holdout_split(spark: SparkSession, tables_dir: str, validation: float = 0.2,
                  seed: int = 42) -> DataFrame:
    """Training documents split per class into 'fit' and 'validation' (``floor(0.2 n)``)."""
    docs = _training_listing(spark, tables_dir).select("path", "label")
    return sampling.holdout_split(docs, validation, seed).select("path", "label", "side")


# --------------------------------------------------------- cross-validation

def leave_one_out_models(docs: DataFrame, group: str, groups: list) -> Model:
    """Models trained on all documents except those of each group, in one pass.

    ``docs`` has ``label, tokens`` and ``group``.  Each (label, term) is
    counted once for every group that leaves a document out, side by side in
    one row, so a term crosses the shuffle once for all models.  The result is
    one grouped model with a row set per group value.
    """
    def counted(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
        sides = [F.coalesce(F.sum(F.when(F.col(group) != F.lit(g), F.col("n"))), F.lit(0)).alias(f"_{i}") for i, g in enumerate(groups)]
        per_group = F.array(*[F.struct(F.lit(g).alias(group), F.col(f"_{i}").alias(value)) for i, g in enumerate(groups)])
        return (rows.groupBy(*keys).agg(*sides).select(*keys, F.inline(per_group))
                .where(F.col(value) > 0).select(group, *keys, value))

    terms = model_op.partial_term_counts(docs, [group, "label"])
    return Model(counted(docs.withColumn("n", F.lit(1)), ["label"], "n_docs"), counted(terms, ["label", "term"], "n"), (group,))


def with_folds(docs: DataFrame, folds: DataFrame) -> DataFrame:
    """Whole texts with the fold of their path.

    The join holds only the folds in memory and sorts nothing.  Splitting
    texts into terms makes them larger, so that is left for later.
    """
    return docs.join(folds.hint("shuffle_hash"), "path")


def folded_documents(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Training documents with their fold, saved in ``path``: ``rank, fold, path, label, tokens``.

    Folds follow from the paths alone, so only those are sorted.  ``rank`` is
    a compact unique key: scoring shuffles carry a long, not the path.
    """
    folds = sampling.assign_folds(_training_listing(spark, tables_dir).select("path"), FOLDS)
    docs = corpus_src.read_corpus(listing(spark, tables_dir), NEWSWIRE_ROOT, ("train",)).select("path", "label", "text")
    save_table(model_op.tokenized(with_folds(docs, folds)).drop("text"), path)
    return spark.read.parquet(path)


def folded_training(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, Model]:
    """Training documents with their fold, and for each fold the model of the other folds.

    Both are saved below ``out``; the model is grouped by ``fold``.
    """
    docs = folded_documents(spark, tables_dir, f"{out}/docs")
    save_model(leave_one_out_models(docs, "fold", list(range(FOLDS))), f"{out}/models")
    return docs, load_model(spark, f"{out}/models", ("fold",))


def _fold_predictions(spark: SparkSession, tables_dir: str, alphas: list[float]) -> DataFrame:
    """Out-of-fold predictions ``path, fold, alpha, label, predicted``, saved and read back."""
    out = fresh_dir(spark, "folds")
    docs, model = folded_training(spark, tables_dir, out)
    preds = scoring.classify_alphas(docs.select("rank", "fold", "tokens"), model, "rank", alphas)
    save_table(preds.join(docs.select("rank", "path", "label"), "rank"), f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def k_fold_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy of each of the five folds, empty ones included; the folder label is the truth."""
    preds = _fold_predictions(spark, tables_dir, [1.0])
    folds = spark.range(FOLDS).select(F.col("id").cast("int").alias("fold"))
    return (folds.join(preds, "fold", "left").groupBy("fold").agg(
        F.count("path").alias("n_docs"),
        F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"))
        .select("fold", "n_docs", "n_correct",
                ratio(F.col("n_correct"), F.col("n_docs")).alias("accuracy")))


def smoothing_selection(spark: SparkSession, tables_dir: str,
                        alphas: list[float] | None = None) -> DataFrame:
    """Cross-validated accuracy per smoothing strength; the best one is marked ``chosen``."""
    preds = _fold_predictions(spark, tables_dir, alphas or SMOOTHING_STRENGTHS)
    per_alpha = preds.groupBy("alpha").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"))
    # One row per strength: a small window picks the best.
    best = Window.orderBy(F.col("accuracy").desc_nulls_last(), F.col("alpha").asc())
    return (per_alpha.withColumn("accuracy", ratio(F.col("n_correct"), F.col("n_docs")))
            .withColumn("chosen", F.row_number().over(best) == 1)
            .select("alpha", "n_correct", "accuracy", "chosen"))


def in_bands(docs: DataFrame, positioned: DataFrame, cutoffs: list[tuple[float, Column]]) -> DataFrame:
    """Documents with their ``band``, the smallest share that holds them; those in no share are dropped.

    ``positioned`` has the ``rank`` of every path by landing, and a share ends
    at the rank beside it in ``cutoffs``.  The last document of each share
    tells the band of all others, so texts don't meet the sorted paths.
    """
    lasts = positioned.where(reduce(or_, (F.col("rank") == c for _, c in cutoffs)))
    last = lasts.select(F.map_from_entries(F.collect_list(F.struct("rank", F.struct("landed_at", "path"))))).scalar()
    place = F.struct("landed_at", "path")
    band = F.array_min(F.array(*[F.when(place <= F.element_at(last, c), F.lit(f)) for f, c in cutoffs]))
    return docs.withColumn("band", band).where(F.col("band").isNotNull())


def learning_curve(spark: SparkSession, tables_dir: str,
                   fractions: list[float] | None = None) -> DataFrame:
    """Test accuracy of models trained on the first landed share of the training data."""
    fractions = fractions or CURVE_FRACTIONS
    out = fresh_dir(spark, "learning_curve")
    landed = (corpus_src.read_corpus(listing(spark, tables_dir), NEWSWIRE_ROOT, ("train",), ("landed_at",), text=False)
              .select("path", "label", "landed_at"))
    positioned = evaluation.with_position(landed, ["landed_at", "path"], "rank")
    n_all = positioned.select(F.count(F.lit(1))).scalar()
    cutoffs = [(float(f), sampling.ceil_share(f, n_all)) for f in fractions]
    # Each document is counted once, in the band of the smallest share that holds it; shares add up their bands.
    band = F.array_min(F.array(*[F.when(F.col("rank") <= c, F.lit(f)) for f, c in cutoffs]))
    banded = positioned.select("path", "label", band.alias("band")).where(F.col("band").isNotNull())
    shares = F.explode(F.filter(F.array(*[F.lit(f) for f, _ in cutoffs]), lambda f: f >= F.col("band")))

    def added_up(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
        return (counts.select(shares.alias("fraction"), *keys, value)
                .groupBy("fraction", *keys).agg(F.sum(value).cast("long").alias(value)))

    classes = banded.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n_docs"))
    texts = documents(spark, tables_dir, ("train",), ("landed_at",))
    terms = (model_op.partial_term_counts(in_bands(texts, positioned, cutoffs), ["band", "label"])
             .groupBy("band", "label", "term").agg(F.sum("n").alias("n")))
    save_model(Model(added_up(classes, ["label"], "n_docs"), added_up(terms, ["label", "term"], "n")), f"{out}/models")
    model = load_model(spark, f"{out}/models", ("fraction",))
    tests = test_documents(spark, tables_dir).select(
        "doc_id", "tokens", F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("fraction"))
    preds = scoring.classify(tests, model, "doc_id")
    save_table(preds, f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions").withColumn("path", test_path())
    current = evaluation.current_reviews(table(spark, tables_dir, "gold_labels"))
    decided = current.where(F.col("actual").isNotNull()).select(
        F.col("doc_path").alias("path"), "actual")
    pairs = preds.join(decided, "path")
    per_fraction = pairs.groupBy("fraction").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("predicted") == F.col("actual")).alias("n_correct"))
    sizes = spark.createDataFrame([(float(f),) for f in fractions], "fraction double")
    n_train = {float(f): c for f, c in cutoffs}
    n_train_col = F.lit(None).cast("long")
    for f, c in n_train.items():
        n_train_col = F.when(F.col("fraction") == F.lit(f), c).otherwise(n_train_col)
    return (sizes.join(per_fraction, "fraction", "left")
            .select("fraction", n_train_col.alias("n_train"),
                    F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
                    F.coalesce("n_correct", F.lit(0)).alias("n_correct"),
                    ratio(F.col("n_correct"), F.col("n_pairs")).alias("accuracy")))


# ------------------------------------------------------------ data checks

def train_test_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test documents whose text is byte-equal to some training document's text.

    Texts are compared by SHA-256 digest and length, both made in the scan, so
    text never crosses a shuffle.  Training texts are first reduced to one row
    per digest (count of paths, set of labels), so a text copied into very
    many training files is one row and no pairs of documents are formed.
    """
    hashed = (listing(spark, tables_dir).where(F.col("text") != "")
              .select("path", F.sha2("text", 256).alias("digest"), F.length("text").alias("len")))
    docs = corpus_src.read_corpus(hashed, NEWSWIRE_ROOT, extra=("digest", "len"), text=False)
    train = (docs.where(F.col("set") == "train")
             .groupBy("digest", "len").agg(F.count(F.lit(1)).alias("n_copies"),
                                           F.collect_set("label").alias("labels")))
    test = docs.where(F.col("set") == "test").select("doc_id", "label", "digest", "len")
    return (test.join(train, ["digest", "len"])
            .select("doc_id", "n_copies",
                    F.array_contains("labels", F.col("label")).alias("same_label")))


def model_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts saved by the older system against those trained from the corpus."""
    new = model_op.class_term_counts(training_documents(spark, tables_dir))
    return model_op.diff_term_counts(read_term_counts(spark, tables_dir), new)


def merge_model_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The older saved model plus the current one, counts added; both merged tables saved."""
    out = out or fresh_dir(spark, "merged_model")
    old = Model(read_class_counts(spark, tables_dir), read_term_counts(spark, tables_dir))
    new = train_and_save(spark, tables_dir, fresh_dir(spark, "model"))
    save_model(model_op.merge_models(old, new), out)
    return load_model(spark, out).term_counts


# ------------------------------------------------------------ incremental

def retrain_on_new_files(spark: SparkSession, tables_dir: str,
                         cutoff: dt.datetime = DEFAULT_RETRAIN_CUTOFF,
                         out: str | None = None) -> DataFrame:
    """Counts trained up to ``cutoff``, then updated with the files that landed after it.

    The first run saves the term and class counts, the set of counted paths
    and the cutoff; the update adds only paths not yet counted.  The result
    equals training from scratch on all files.
    """
    out = out or fresh_dir(spark, "retrain")
    docs = documents(spark, tables_dir, ("train",), ("landed_at",))
    cut = F.lit(cutoff).cast("timestamp")
    first = docs.where(F.col("landed_at") <= cut)
    save_model(model_op.fit_tokens(first), f"{out}/v1")
    save_table(first.select("path"), f"{out}/v1/counted_paths")
    save_table(spark.range(1).select(cut.alias("landed_at")), f"{out}/v1/cutoff")
    return update_counts(spark, listing(spark, tables_dir), f"{out}/v1", f"{out}/v2").term_counts


def update_counts(spark: SparkSession, listed: DataFrame, saved: str, target: str) -> Model:
    """Upsert the training files of ``listed`` not yet counted in the model at ``saved`` into ``target``.

    ``listed`` is a listing table.  Only its paths tell which files are new,
    so one that is listed late counts whatever its time of landing.  Texts of
    files counted before are neither shuffled nor tokenised.  The table
    ``cutoff`` records the latest landing among all files counted so far.
    """
    counted = spark.read.parquet(f"{saved}/counted_paths")
    paths = corpus_src.list_corpus(listed, NEWSWIRE_ROOT, ("train",)).select("path")
    save_table(paths.join(counted, "path", "left_anti"), f"{target}/new_paths")
    new = spark.read.parquet(f"{target}/new_paths")
    docs = corpus_src.read_corpus(listed.join(new, "path", "left_semi"), NEWSWIRE_ROOT, ("train",))
    save_table(model_op.tokenized(docs, "lines").select("path", "label", "tokens"), f"{target}/new_docs")
    fitted = model_op.fit_tokens(spark.read.parquet(f"{target}/new_docs"))
    save_model(model_op.merge_models(load_model(spark, saved), fitted), target)
    save_table(counted.unionByName(new), f"{target}/counted_paths")
    landed = listed.join(new, "path", "left_semi").select("landed_at")
    save_table(landed.unionByName(spark.read.parquet(f"{saved}/cutoff")).agg(F.max("landed_at").alias("landed_at")),
               f"{target}/cutoff")
    return load_model(spark, target)


def vocabulary_growth(spark: SparkSession, tables_dir: str, out: str | None = None, earlier: str | None = None) -> DataFrame:
    """How the number of distinct training terms grows by month of landing (UTC), estimated.

    ``month, n_tokens, batch_terms_estimate, total_terms_estimate``.  A sketch
    per month and the paths counted are saved in ``out``.  Given that folder
    as ``earlier``, the next run reads the texts of new files only.
    """
    out, listed = out or fresh_dir(spark, "vocabulary_growth"), listing(spark, tables_dir)
    if earlier:
        listed = listed.join(spark.read.parquet(f"{earlier}/paths"), "path", "left_anti")
    docs = model_op.tokenized(corpus_src.read_corpus(listed, NEWSWIRE_ROOT, ("train",), ("landed_at",)))
    terms = (docs.select(F.trunc(utc_day("landed_at"), "month").alias("month"), term_rows("tokens"))
             .where(F.col("term") != ""))
    sketched, paths = sketches.term_sketches(terms, "month"), corpus_src.list_corpus(listed, NEWSWIRE_ROOT, ("train",)).select("path")
    if earlier:
        sketched = sketches.merged_sketches(sketched.union(spark.read.parquet(f"{earlier}/sketches")), "month")
        paths = paths.union(spark.read.parquet(f"{earlier}/paths"))
    save_table(sketched, f"{out}/sketches")
    save_table(paths, f"{out}/paths")
    return sketches.growth(spark.read.parquet(f"{out}/sketches"), "month")


# ------------------------------------------------------------ messages

def predict_message_class(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Train on desk-labelled current messages and classify the unlabelled ones."""
    out = out or fresh_dir(spark, "message_model")
    current = messages_src.latest_revisions(table(spark, tables_dir, "doc_messages"))
    save_table(current.select("doc_ref", "label", word_tokens("body").alias("tokens")),
               f"{out}/current")
    current = spark.read.parquet(f"{out}/current")
    save_model(model_op.fit_tokens(current.where(F.col("label").isNotNull())), f"{out}/model")
    model = load_model(spark, f"{out}/model")
    return scoring.classify(current.where(F.col("label").isNull()), model, "doc_ref")

