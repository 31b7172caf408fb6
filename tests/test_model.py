"""Training and scoring on hand-made corpora with exactly known results."""

import math
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fixtures import METRICS, PREDICTED, SCORES, TEST, TRAIN, docs
from tallybayes.operators import evaluation, scoring
from tallybayes.operators.model import (Model, class_table, explode_terms, fit, merge_models,
                                        partial_term_counts, term_likelihoods, tokenized, top_terms, vocabulary_size)


@pytest.fixture(scope="module")
def model(spark):
    return fit(docs(spark, TRAIN), "lines")


@pytest.fixture(scope="module")
def test_docs(spark):
    return tokenized(docs(spark, TEST), "lines")


def test_class_table(model):
    rows = {r.label: r for r in class_table(model).collect()}
    assert {k: (r.n_docs, r.n_tokens) for k, r in rows.items()} == {
        "AUSTR": (3, 10), "BRAZ": (1, 2), "CANA": (2, 5)}
    assert math.isclose(rows["AUSTR"].log_prior, math.log(1 / 2))
    assert math.isclose(rows["BRAZ"].log_unseen, -math.log(9))
    assert sum(math.exp(r.log_prior) for r in rows.values()) == pytest.approx(1.0)


def test_dense_likelihoods_sum_to_one(model):
    dense = term_likelihoods(model)
    assert dense.count() == 21
    sums = dense.groupBy("label").agg(F.sum(F.exp("log_likelihood")).alias("p")).collect()
    for r in sums:
        assert r.p == pytest.approx(1.0)
    assert vocabulary_size(model).first().vocab_size == 7


def test_scores_and_predictions(model, test_docs):
    scores = scoring.score_documents(test_docs, model, "doc_id").collect()
    assert len(scores) == 15
    for r in scores:
        assert r.score == pytest.approx(SCORES[r.doc_id][r.label], abs=1e-6)
    preds = {r.doc_id: r.predicted for r in scoring.classify(test_docs, model, "doc_id").collect()}
    assert preds == PREDICTED


def test_sparse_scores_equal_per_token_scores(model, test_docs):
    dense = term_likelihoods(model).select("label", "term", "log_likelihood")
    unseen = class_table(model).select("label", "log_prior", "log_unseen")
    tokens = test_docs.select("doc_id", F.explode("tokens").alias("term"))
    per_token = (tokens.join(unseen.select("label"), how="cross")
                 .join(dense, ["label", "term"], "left").join(unseen, "label")
                 .groupBy("doc_id", "label")
                 .agg((F.first("log_prior") + F.sum(F.coalesce("log_likelihood", "log_unseen")))
                      .alias("score")))
    brute = {(r.doc_id, r.label): r.score for r in per_token.collect()}
    sparse = {(r.doc_id, r.label): r.score
              for r in scoring.score_documents(test_docs, model, "doc_id").collect()}
    assert brute.keys() == sparse.keys()
    for k in brute:
        assert sparse[k] == pytest.approx(brute[k], abs=1e-9)


def test_metrics(spark, model, test_docs):
    preds = scoring.classify(test_docs, model, "doc_id")
    pairs = preds.join(test_docs.select("doc_id", F.col("label").alias("actual")), "doc_id")
    got = {r.label: tuple(r)[1:] for r in evaluation.class_metrics(pairs).collect()}
    assert got.keys() == METRICS.keys()
    for label, expected in METRICS.items():
        assert got[label][:4] == expected[:4]
        assert got[label][4:] == pytest.approx(expected[4:])


def test_textbook_example(spark):
    train = spark.createDataFrame([
        ("china", "Chinese\nBeijing\nChinese"), ("china", "Chinese\nChinese\nShanghai"),
        ("china", "Chinese\nMacao"), ("other", "Tokyo\nJapan\nChinese")], "label string, text string")
    test = tokenized(spark.createDataFrame([("d5", "Chinese\nChinese\nChinese\nTokyo\nJapan")],
                                           "doc_id string, text string"))
    scores = {r.label: r.score for r in scoring.score_documents(test, fit(train), "doc_id").collect()}
    assert scores["china"] == pytest.approx(-8.107690, abs=1e-6)
    assert scores["other"] == pytest.approx(-8.906681, abs=1e-6)


def test_ties_go_to_the_smallest_label(spark):
    train = spark.createDataFrame([("b", "x"), ("a", "x")], "label string, text string")
    test = tokenized(spark.createDataFrame([("d", "x")], "doc_id string, text string"))
    assert scoring.classify(test, fit(train), "doc_id").first().predicted == "a"


def test_empty_and_null_documents_score_their_prior(spark, model):
    test = tokenized(spark.createDataFrame([("e", ""), ("n", None)], "doc_id string, text string"))
    scores = scoring.score_documents(test, model, "doc_id").collect()
    priors = {r.label: r.log_prior for r in class_table(model).collect()}
    for r in scores:
        assert r.score == pytest.approx(priors[r.label])
    assert {r.predicted for r in scoring.classify(test, model, "doc_id").collect()} == {"AUSTR"}


def test_very_long_unknown_document_still_has_a_winner(spark, model):
    test = tokenized(spark.createDataFrame([("z", "zzz\n" * 500_000)], "doc_id string, text string"))
    scores = scoring.score_documents(test, model, "doc_id").collect()
    assert all(r.score < -999999 for r in scores)
    assert scoring.classify(test, model, "doc_id").first().predicted == "BRAZ"


def test_null_labels_do_not_train(spark, model):
    rows = docs(spark, TRAIN).union(spark.createDataFrame([("x", None, "wool\n")], "doc_id string, label string, text string"))
    other = fit(rows)
    assert sorted(class_table(other).collect()) == sorted(class_table(model).collect())


def test_margin_and_posteriors(model, test_docs):
    scores = scoring.score_documents(test_docs, model, "doc_id")
    margins = {r.doc_id: r for r in scoring.score_margin(scores, "doc_id").collect()}
    assert margins["t1"].predicted == "AUSTR"
    assert margins["t1"].runner_up == "CANA"
    assert margins["t1"].margin == pytest.approx(-3.651524 + 6.068426, abs=1e-6)
    post = scoring.class_posteriors(scores, "doc_id").groupBy("doc_id").agg(F.sum("posterior").alias("p"))
    assert all(r.p == pytest.approx(1.0) for r in post.collect())


def test_top_terms(model):
    top = top_terms(model, 1).collect()
    assert {(r.label, r.term, r.n) for r in top} == {("AUSTR", "wool", 4), ("BRAZ", "bank", 1),
                                                    ("CANA", "oil", 2)}


def test_merge_with_empty_model_changes_nothing(spark, model):
    empty = Model(spark.createDataFrame([], "label string, n_docs long"),
                  spark.createDataFrame([], "label string, term string, n long"))
    merged = merge_models(model, empty)
    assert sorted(merged.term_counts.collect()) == sorted(model.term_counts.collect())
    assert sorted(merged.class_counts.collect()) == sorted(model.class_counts.collect())


def test_unseen_rate(model, test_docs):
    rates = {r.doc_id: (r.n_tokens, r.n_unseen) for r in scoring.unseen_rate(test_docs, model, "doc_id").collect()}
    assert rates["t2"] == (5, 4)
    assert rates["t1"] == (2, 0)


def test_scoring_plan_has_no_python_and_no_cartesian_product(model, test_docs):
    plan = scoring.classify(test_docs, model, "doc_id")._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_several_smoothing_strengths_at_once(spark, model, test_docs):
    tokens = [(d, t.split()) for d, _, t in TEST]
    counts = {(r.label, r.term): r.n for r in model.term_counts.collect()}
    classes = {r.label: r for r in class_table(model).collect()}
    vocab = {t for _, t in counts}
    n_all = sum(r.n_docs for r in classes.values())
    alpha = 0.5
    got = {(r.doc_id, r.label): r.score for r in
           scoring.score_documents_alphas(test_docs, model, "doc_id", [1.0, alpha]).collect()
           if r.alpha == alpha}
    for doc, toks in tokens:
        for label, c in classes.items():
            den = c.n_tokens + alpha * len(vocab)
            brute = math.log(c.n_docs / n_all) + sum(
                math.log((counts.get((label, t), 0) + alpha) / den) for t in toks)
            assert got[(doc, label)] == pytest.approx(brute, abs=1e-9)
    best = {(r.doc_id, r.alpha): r.predicted for r in
            scoring.classify_alphas(test_docs, model, "doc_id", [1.0, alpha]).collect()}
    assert {d: p for (d, a), p in best.items() if a == 1.0} == PREDICTED


def test_grouped_models_score_their_own_documents(spark, model, test_docs):
    grouped = Model(model.class_counts.withColumn("g", F.lit(1)).unionByName(
                        model.class_counts.where("label <> 'BRAZ'").withColumn("g", F.lit(2))),
                    model.term_counts.withColumn("g", F.lit(1)).unionByName(
                        model.term_counts.where("label <> 'BRAZ'").withColumn("g", F.lit(2))),
                    ("g",))
    docs = test_docs.withColumn("g", F.lit(1)).unionByName(test_docs.withColumn("g", F.lit(2)))
    preds = {(r.doc_id, r.g): r.predicted for r in scoring.classify(docs, grouped, "doc_id").collect()}
    assert {d: p for (d, g), p in preds.items() if g == 1} == PREDICTED
    assert all(p != "BRAZ" for (d, g), p in preds.items() if g == 2)


def test_terms_keep_their_places_and_unknown_ones_are_flagged(spark, model):
    rows = [(1, ["wool", "zzz", "", "wool"]), (2, []), (3, None), (4, ["Wool"])]
    terms = explode_terms(spark.createDataFrame(rows, "doc_id int, tokens array<string>"), ["doc_id"])
    found = scoring.flag_unseen(terms, model).select("doc_id", "pos", "term", "in_vocab").collect()
    assert sorted(map(tuple, found)) == [
        (1, 1, "wool", True), (1, 2, "zzz", False), (1, 3, "", False), (1, 4, "wool", True), (4, 1, "Wool", False)]


def test_every_document_meets_every_class(spark, model):
    rows = [(1, ["wool", "zzz", ""]), (2, [])]
    table = spark.createDataFrame(rows, "doc_id int, tokens array<string>")
    found = {(r.doc_id, r.label): (r.doc_len, r.log_prior, r.log_unseen)
             for r in scoring.candidate_classes(table, model, "doc_id").collect()}
    # Shares of the six documents, and one over the class's tokens and the seven known terms.
    classes = {"AUSTR": (3 / 6, 1 / 17), "BRAZ": (1 / 6, 1 / 9), "CANA": (2 / 6, 1 / 12)}
    assert found == {(doc, label): (length, pytest.approx(math.log(prior)), pytest.approx(math.log(unseen)))
                     for doc, length in ((1, 3), (2, 0)) for label, (prior, unseen) in classes.items()}


def test_sums_per_document_and_class_cross_no_shuffle(model, test_docs):
    plan = scoring.classify(test_docs, model, "doc_id")._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(doc_id[^)]*label", plan)


@pytest.mark.parametrize("alphas", [[1.0], [0.5, 1.0, 2.0]])
def test_more_classes_than_one_row_of_sums_holds(spark, alphas):
    labels = [f"c{i:02d}" for i in range(2 * scoring.ROW_SUMS + 3)]
    trained = fit(docs(spark, [(f"{c}/1", c, " ".join(["all"] * (i + 1) + [f"own{i}"]).replace(" ", "\n"))
                               for i, c in enumerate(labels)]))
    asked = tokenized(docs(spark, [("d", "?", "all\nown5\nall\nnever"), ("empty", "?", "")]))
    got = {(r.doc_id, r.alpha, r.label): r.score
           for r in scoring.score_documents_alphas(asked, trained, "doc_id", alphas).collect()}
    assert len(got) == 2 * len(alphas) * len(labels)
    for a in alphas:
        for i, c in enumerate(labels):
            size = math.log(i + 2 + a * (len(labels) + 1))
            brute = 2 * math.log(i + 1 + a) + math.log((i == 5) + a) + math.log(a) - 4 * size
            assert got["d", a, c] == pytest.approx(brute - math.log(len(labels)), abs=1e-9)
            assert got["empty", a, c] == pytest.approx(-math.log(len(labels)), abs=1e-9)


def test_documents_are_scored_whole(model, test_docs):
    # One shuffled row per token grows far faster on disk than the documents do.
    plan = scoring.classify(test_docs, model, "doc_id")._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate inline" not in plan.split("FlatMapGroupsInArrow")[1].split("Aggregate")[0]


def test_blocks_of_many_documents_and_terms_keep_every_sum(spark, monkeypatch):
    monkeypatch.setattr(scoring, "LEAST_BLOCK_DOCS", 50)
    monkeypatch.setattr(scoring, "TOKENS_AT_ONCE", 7)
    trained = fit(docs(spark, [(f"{c}/1", c, "\n".join(f"t{i}" for i in range(0, 300, step))) for c, step in (("a", 1), ("b", 3))]))
    asked = spark.createDataFrame([(d, [f"t{i}" for i in range(d)]) for d in range(200)], "doc_id int, tokens array<string>")
    got = {(r.doc_id, r.label): r.score for r in scoring.score_documents(asked, trained, "doc_id").collect()}
    assert len(got) == 400
    for d in range(200):
        assert got[d, "a"] == pytest.approx(math.log(1 / 2) + d * math.log(2 / 600), abs=1e-9)
        assert got[d, "b"] == pytest.approx(math.log(1 / 2) + -(-d // 3) * math.log(2) - d * math.log(400), abs=1e-9)


def test_classes_are_chosen_where_documents_are_scored(model, test_docs):
    # A list of every class's score per document would leave the block only to be gone through again.
    plan = scoring.classify(test_docs, model, "doc_id")._jdf.queryExecution().optimizedPlan().toString()
    assert "transform(" not in plan


def test_repeated_terms_are_counted_before_they_become_rows(spark):
    rows = [("a", ["x", "x", "", "y"]), ("a", ["x"]), (None, ["x", "x"]), ("b", []), ("b", None)]
    docs = spark.createDataFrame(rows, "label string, tokens array<string>").coalesce(1)
    found = [tuple(r) for r in partial_term_counts(docs, ["label"]).collect()]
    assert sorted(found, key=str) == [("a", "x", 3), ("a", "y", 1), (None, "x", 2)]


def test_counts_travel_in_few_bytes():
    n = 100_000
    counts = pa.RecordBatch.from_pydict({
        "term": [f"term{i // 20}" for i in range(n)], "label": [f"class{i % 20}" for i in range(n)],
        "n": [1.0 + i % 3 for i in range(n)], "size": pa.array([0] * n, pa.int32())})
    assert sum(packet.nbytes for packet in scoring._packed([])(iter([counts]))) < 4 * n
