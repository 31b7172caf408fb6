"""Jobs without a single exact answer, checked against each other and against their definitions."""

import math

from pyspark.sql import functions as F

from tallybayes.plans import analysis_jobs, classify_jobs, model_jobs


def test_smoothing_at_one_reproduces_cross_validation(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    folds = analysis_jobs.k_fold_evaluation(spark, tables).collect()
    alphas = {r.alpha: r for r in analysis_jobs.smoothing_selection(spark, tables).collect()}
    assert sum(r.n_correct for r in folds) == alphas[1.0].n_correct
    assert sum(r.chosen for r in alphas.values()) == 1
    best = max(alphas.values(), key=lambda r: (r.accuracy, -r.alpha))
    assert best.chosen


def test_learning_curve_at_full_data_equals_the_flagship_accuracy(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    curve = {r.fraction: r for r in analysis_jobs.learning_curve(spark, tables).collect()}
    summary = classify_jobs.accuracy_summary(spark, tables).first()
    assert curve[1.0].n_pairs == summary.n_pairs
    assert curve[1.0].n_correct == summary.n_correct


def test_sketches_within_tolerance(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    exact = model_jobs.vocabulary_size(spark, tables).first().vocab_size
    est = analysis_jobs.approx_vocabulary_size(spark, tables).first().vocab_size_estimate
    assert abs(est - exact) <= 0.02 * exact
    per_class = {r.label: r.n for r in model_jobs.count_class_terms(spark, tables)
                 .groupBy("label").agg(F.count("*").alias("n")).collect()}
    for r in analysis_jobs.approx_class_distinct_terms(spark, tables).collect():
        assert abs(r.distinct_terms_estimate - per_class[r.label]) <= 0.02 * per_class[r.label]
    margins = sorted(r.margin for r in model_jobs.score_margin(spark, tables).collect()
                     if r.margin is not None)
    n = len(margins)
    for r in analysis_jobs.approx_margin_quantiles(spark, tables).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, m in enumerate(margins) if m == r.margin_estimate]
        assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)


def test_samples_have_exact_sizes(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = model_jobs.count_class_documents(spark, tables).collect()
    sample = {r.label: r.n for r in analysis_jobs.stratified_sample(spark, tables)
              .groupBy("label").agg(F.count("*").alias("n")).collect()}
    split = {r.label: r.n for r in analysis_jobs.holdout_split(spark, tables)
             .where("side = 'validation'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    for r in docs:
        assert sample[r.label] == math.ceil(0.1 * r.n_docs)
        assert split.get(r.label, 0) == math.floor(0.2 * r.n_docs)
