"""Nothing is lost or misjudged in unusual input.  All rows are made up for the tests."""

import datetime as dt
import math
import os

import pytest

from fixtures import TRAIN, docs
from pyspark.sql import functions as F

from tallybayes.functions.text import with_line_tokens
from tallybayes.operators import sampling, scoring
from tallybayes.operators.model import Model, fit, tokenized
from tallybayes.plans import analysis_jobs, classify_jobs, model_jobs

ROOT = "/corpora/newswire"
NOON = dt.datetime(2024, 5, 1, 12)


def _corpus(spark, folder, files):
    rows = [(f"{ROOT}/{path}", NOON, NOON, len(text or ""), text) for path, text in files]
    spark.createDataFrame(rows, "path string, modified timestamp, landed_at timestamp, length long, text string") \
        .write.mode("overwrite").parquet(f"{folder}/corpus_files.parquet")


def _reviews(spark, folder, rows):
    spark.createDataFrame(rows, "doc_path string, actual string, reviewed_at timestamp, reviewer string") \
        .write.parquet(f"{folder}/gold_labels.parquet")


def test_long_runs_of_separators(spark, scratch):
    n = 1_000_000
    cases = [("a" + "," * n, ["a"]), ("," * n + "a", [""] * n + ["a"]), ("a\nb" + "\n \n" * n, ["a", "b"]),
             ("\n" * n, []), ("a, \n\n", ["a", " "]), (None, [])]
    spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, text string").write.parquet(f"{scratch}/t")
    found = with_line_tokens(spark.read.parquet(f"{scratch}/t")).select("i", "tokens").collect()
    assert all(r.tokens == cases[r.i][1] for r in found) and len(found) == len(cases)


def test_class_without_documents_never_wins(spark):
    model = fit(docs(spark, TRAIN), "lines")
    gone = spark.createDataFrame([("AAA_GONE", 0)], "label string, n_docs long")
    model = Model(model.class_counts.union(gone), model.term_counts)
    texts = tokenized(docs(spark, [("d1", "?", "oil ottawa"), ("d2", "?", "")]))
    assert {r.doc_id: r.predicted for r in scoring.classify(texts, model, "doc_id").collect()} == {
        "d1": "CANA", "d2": "AUSTR"}
    scores = {(r.doc_id, r.label): r.score for r in scoring.score_documents(texts, model, "doc_id").collect()}
    assert scores["d1", "AAA_GONE"] == -math.inf
    assert math.isclose(scores["d2", "AUSTR"], math.log(1 / 2))


def test_empty_document_with_an_empty_vocabulary(spark):
    model = fit(docs(spark, [("a", "A", ""), ("b", "B", ""), ("c", "B", "")]), "lines")
    scores = scoring.score_documents(tokenized(docs(spark, [("d", "?", "")])), model, "doc_id").collect()
    assert {r.label: round(r.score, 9) for r in scores} == {"A": round(math.log(1 / 3), 9), "B": round(math.log(2 / 3), 9)}


def test_saved_model_needs_both_tables(spark, scratch):
    lines = [(1, "class_sum", "class_sum", 1, "A\t3")]
    spark.createDataFrame(lines, "line_id long, export string, source_file string, line_no int, line string") \
        .write.parquet(f"{scratch}/export_lines.parquet")
    with pytest.raises(FileNotFoundError):
        classify_jobs.saved_text_model(spark, scratch)


def test_terms_and_labels_may_hold_tabs(spark, scratch):
    _corpus(spark, scratch, [("train/A\tB/1", "a\tb\nc\n")])
    assert {tuple(r) for r in model_jobs.count_class_terms(spark, scratch).collect()} == {("A\tB", "a\tb", 1), ("A\tB", "c", 1)}
    assert [tuple(r) for r in model_jobs.count_class_documents(spark, scratch).collect()] == [("A\tB", 1)]


def test_review_batches_in_any_order(spark, scratch):
    later = NOON + dt.timedelta(hours=1)
    a, b, unknown = (f"{ROOT}/test/{x}" for x in ("A/1", "B/1", "C/9"))
    batches = [[(a, "A", NOON, "ann"), (a, "A", NOON, "ann"), (b, None, NOON, "bo")],
               [(a, "B", later, "cy"), (a, "A", NOON, "ann"), (unknown, "A", NOON, "ann")]]
    results = []
    for name, order in (("x", (0, 1)), ("y", (1, 0, 1))):
        for step, i in enumerate(order):
            folder = f"{scratch}/{name}{step}"
            _corpus(spark, folder, [("test/A/1", "x"), ("test/B/1", "y")])
            _reviews(spark, folder, batches[i])
            merged = classify_jobs.merge_gold_labels(spark, folder, f"{scratch}/{name}-labels")
        results.append(sorted(map(tuple, merged.collect())))
    assert results[0] == results[1] == [(a, "B", later, "cy", 2, True), (b, None, NOON, "bo", 1, True),
                                        (unknown, "A", NOON, "ann", 1, False)]


def test_every_fold_has_a_row(spark, scratch):
    _corpus(spark, scratch, [("train/A/1", "x\n"), ("train/A/2", "x\n"), ("train/B/3", "y\n")])
    folds = {r.fold: (r.n_docs, r.n_correct, r.accuracy) for r in analysis_jobs.k_fold_evaluation(spark, scratch).collect()}

    assert set(folds) == set(range(5)) and folds[3] == folds[4] == (0, 0, None)


def test_tiny_share_still_takes_one_of_each_class(spark):
    table = spark.createDataFrame([(f"p{i}", "AB"[i % 2]) for i in range(20)], "path string, label string")
    assert sorted(r.label for r in sampling.stratified_sample(table, 1e-7).collect()) == ["A", "B"]


def test_training_scan_skips_the_other_set(spark, scratch):
    from tallybayes.plans.common import training_documents

    _corpus(spark, scratch, [("train/A/1", "x\n")])
    plan = training_documents(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(path,/corpora/newswire/train/)" in plan


def test_update_counts_files_listed_late(spark, scratch):
    day = lambda n: dt.datetime(2024, 9, n, tzinfo=dt.timezone.utc)
    file = lambda name, text, landed: (f"/corpora/newswire/train/UK/{name}", text, landed)
    early = [file("a", "one", day(1)), file("b", "two", day(9))]
    late = [file("c", "three", day(5)), file("d", "four", None), file("e", "five", day(20))]
    schema = "path string, text string, landed_at timestamp"
    spark.createDataFrame(early, schema).write.parquet(f"{scratch}/corpus_files.parquet")
    analysis_jobs.retrain_on_new_files(spark, scratch, day(3), f"{scratch}/out")
    model = analysis_jobs.update_counts(spark, spark.createDataFrame(early + late, schema),
                                        f"{scratch}/out/v2", f"{scratch}/out/v3")
    assert {r.term: r.n for r in model.term_counts.collect()} == dict.fromkeys(["one", "two", "three", "four", "five"], 1)
    cutoffs = [spark.read.parquet(f"{scratch}/out/v{n}/cutoff").select(F.unix_date(F.to_date("landed_at"))).first()[0]
               for n in (1, 2, 3)]
    assert [n - cutoffs[0] for n in cutoffs] == [0, 6, 17]
