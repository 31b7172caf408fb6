"""Per-class sample sizes are exact and reproducible; sketches stay within their bounds."""

import math

from pyspark.sql import functions as F

from tallybayes.operators import evaluation, sampling, sketches
from tallybayes.plans import analysis_jobs


def _docs(spark):
    # Made-up documents: one large class and a long tail.
    rows = [(f"p{i:05d}", "BIG") for i in range(700)] + \
           [(f"q{i:05d}", f"C{i % 13}") for i in range(300)] + [("solo", "ONE")]
    return spark.createDataFrame(rows, "path string, label string")


def test_stratified_sample_sizes(spark):
    docs = _docs(spark)
    sizes = {r.label: r.n for r in docs.groupBy("label").agg(F.count("*").alias("n")).collect()}
    s1 = sampling.stratified_sample(docs, 0.1, seed=3)
    got = {r.label: r.n for r in s1.groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert got == {k: math.ceil(0.1 * n) for k, n in sizes.items()}
    s2 = sampling.stratified_sample(docs, 0.1, seed=3)
    assert sorted(s1.collect()) == sorted(s2.collect())


def test_holdout_split(spark):
    docs = _docs(spark)
    split = sampling.holdout_split(docs, 0.2, seed=5)
    assert split.count() == docs.count()
    val = {r.label: r.n for r in split.where("side = 'validation'").groupBy("label")
           .agg(F.count("*").alias("n")).collect()}
    assert val["BIG"] == 140 and "ONE" not in val


def test_folds(spark):
    folds = sampling.assign_folds(_docs(spark), 5).collect()
    by_path = sorted(folds, key=lambda r: r.path)
    assert all(r.fold == i % 5 for i, r in enumerate(by_path))


def test_sketches(spark):
    terms = spark.createDataFrame([(f"t{i % 5000}",) for i in range(20000)] + [("hot",)] * 5000,
                                  "term string")
    est = sketches.approx_distinct_terms(terms).first().vocab_size_estimate
    assert abs(est - 5001) / 5001 <= 0.02
    heavy = sketches.heavy_terms(terms, 0.001, 0.0002)
    assert {r.term for r in heavy.collect()} == {"hot"}
    q = sketches.approx_quantiles(spark.range(1, 1001).withColumnRenamed("id", "m"), "m", [0.5]).first()
    assert abs(q.m_estimate - 500) <= 10


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_texts_get_their_band_without_a_join(spark):
    # Made-up documents, three of which landed at the same time.
    docs = spark.createDataFrame([("a", 2, "x"), ("b", 1, "y"), ("c", 2, "z"), ("d", 2, "w"), ("e", 3, "v")],
                                 "path string, landed_at int, text string")
    ranks = evaluation.with_position(docs.select("path", "landed_at"), ["landed_at", "path"], "rank")
    banded = analysis_jobs.in_bands(docs, ranks, [(0.4, F.lit(2)), (0.8, F.lit(4))])
    assert {r.path: r.band for r in banded.collect()} == {"b": 0.4, "a": 0.4, "c": 0.8, "d": 0.8}
    assert "Join" not in _plan(banded)


def test_texts_get_their_fold_without_being_sorted(spark):
    # Made-up documents.
    docs = spark.createDataFrame([(f"p{i}", "text") for i in range(12)], "path string, text string")
    folded = analysis_jobs.with_folds(docs, sampling.assign_folds(docs.select("path"), 5))
    assert sorted((r.path, r.fold) for r in folded.collect()) == [
        (path, i % 5) for i, path in enumerate(sorted(f"p{i}" for i in range(12)))]
    assert "ShuffledHashJoin" in _plan(folded)
