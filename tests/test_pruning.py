"""Choosing the size of a model, against a plain version.  All documents are made up for the tests."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallybayes.operators import pruning
from tallybayes.operators.model import Model
from tallybayes.plans import analysis_jobs, review_jobs
from tallybayes.plans.common import load_model

ROOT = "/corpora/newswire/train"
PERCENTS = (1, 20, 45, 100)


def _information(docs):
    n, classes = len(docs), Counter(label for label, _ in docs)
    held = Counter((label, t) for label, terms in docs for t in set(terms) if t)
    found = {}
    for term in {t for _, t in held}:
        n_held, value = sum(held[c, term] for c in classes), 0.0
        for c in classes:
            for both, side in ((held[c, term], n_held), (classes[c] - held[c, term], n - n_held)):
                value += both / n * math.log(both * n / (side * classes[c])) if both else 0
        found[term] = value
    return found


def _kept(docs, percent):
    """All terms of the documents, and those that a model of this size keeps."""
    found = _information(docs)
    order = sorted(found, key=lambda t: (-round(found[t], 10), t.encode()))
    return set(found), set(order[:math.ceil(percent * len(found) / 100)])


def _predicted(docs, terms, percent):
    every, kept = _kept(docs, percent)
    counts = {label: Counter() for label, _ in docs}
    for label, words in docs:
        counts[label].update(t for t in words if t in kept)
    sizes = Counter(label for label, _ in docs)
    left = [t for t in terms if t in kept or t not in every]
    score = lambda c: math.log(sizes[c] / len(docs)) + sum(
        math.log((counts[c][t] + 1) / (counts[c].total() + len(kept))) for t in left)
    return min(counts, key=lambda c: (-round(score(c), 9), c))


@pytest.fixture()
def corpus(spark, scratch):
    rng = random.Random(21)
    topics = {"AUSTR": "wool wheat sheep", "BRAZ": "coffee port sugar", "CANA": "oil rig snow"}
    rows = []
    for i in range(47):
        label = rng.choice("AUSTR AUSTR BRAZ CANA".split())
        words = rng.choices(topics[label].split() + "rain bank the ship port Été".split() + ["", f"only{i}"], k=rng.randint(0, 9))
        rows.append((f"{ROOT}/{label}/{i:03}", label, [*words, "end"] if words else []))
    listed = [(path, "\n".join(words)) for path, _, words in rows]
    spark.createDataFrame(listed + listed[:3], "path string, text string").write.parquet(f"{scratch}/corpus_files.parquet")
    return [(label, words) for _, label, words in sorted(rows)]


def test_sizes_judged_as_by_hand(spark, scratch, corpus):
    found = {r.percent: r for r in review_jobs.prune_model_terms(spark, scratch, PERCENTS, f"{scratch}/out").collect()}
    correct = {}
    for percent in PERCENTS:
        correct[percent] = sum(
            _predicted([d for j, d in enumerate(corpus) if j % 5 != i % 5], terms, percent) == label
            for i, (label, terms) in enumerate(corpus))
        row = found[percent]
        assert (row.n_terms, row.n_correct) == (len(_kept(corpus, percent)[1]), correct[percent])
        assert row.accuracy == pytest.approx(correct[percent] / len(corpus))
    assert len(set(correct.values())) > 1
    folds = analysis_jobs.k_fold_evaluation(spark, scratch).agg(F.sum("n_correct")).first()[0]
    assert found[100].n_correct == folds

    chosen = max(PERCENTS, key=lambda p: (correct[p], -p))
    assert [p for p, row in found.items() if row.chosen] == [chosen]
    saved, kept = load_model(spark, f"{scratch}/out/model"), _kept(corpus, chosen)[1]
    assert {(r.label, r.term): r.n for r in saved.term_counts.collect()} == Counter(
        (label, t) for label, words in corpus for t in words if t in kept)
    assert {r.label: r.n_docs for r in saved.class_counts.collect()} == Counter(label for label, _ in corpus)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "path string, text string").write.parquet(f"{scratch}/corpus_files.parquet")
    found = review_jobs.prune_model_terms(spark, scratch, (5, 100)).collect()
    assert sorted(map(tuple, found)) == [(5, 0, 0, None, True), (100, 0, 0, None, False)]


def test_documents_meet_the_terms_whole(spark):
    # One shuffled row per token and class grows far faster on disk than the documents do.
    docs = spark.createDataFrame([(1, 0, ["wool", "rain"])], "rank long, fold int, tokens array<string>")
    counts = spark.createDataFrame([(0, "A", "wool", 2)], "fold int, label string, term string, n long")
    classes = spark.createDataFrame([(0, "A", 1)], "fold int, label string, n_docs long")
    model = Model(classes, counts, ("fold",))
    terms = pruning.ranked_terms(model, model, [50, 100])
    found = pruning.classify_by_size(docs, terms, pruning.pruned_models(terms, model, [50, 100]), ["rank"], [50, 100])
    assert "arrays_zip(tokens" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(1, 0, 50, "A"), (1, 0, 100, "A")]
