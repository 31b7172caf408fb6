"""Learning from unlabelled documents, and confidence in predictions, against plain versions of both."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallybayes.operators import calibration, evaluation, semisupervised, sketches
from tallybayes.operators.model import fit_tokens
from tallybayes.plans import learning_jobs
from tallybayes.plans.common import load_model

MESSAGES = ("partition int, offset long, doc_ref string, label string, body string, "
            "event_time timestamp, publish_time timestamp")


def _plain_passes(labelled, asked, passes):
    """For each pass the class shares of every asked text, and the objective that the passes climb."""
    vocabulary = {t for text in [*(text for _, text in labelled), *asked] for t in text.split()}
    classes = sorted({label for label, _ in labelled})
    counts = {c: Counter() for c in classes}
    docs = Counter(label for label, _ in labelled)
    for label, text in labelled:
        counts[label].update(text.split())
    own_counts, own_docs = {c: Counter(counts[c]) for c in classes}, Counter(docs)
    found = []
    for _ in range(passes + 1):
        totals, n = {c: counts[c].total() for c in classes}, sum(docs.values())
        weight = lambda c, t: math.log((counts[c][t] + 1) / (totals[c] + len(vocabulary)))
        score = lambda c, text: math.log(docs[c] / n) + sum(weight(c, t) for t in text.split())
        shares, objective = [], sum(score(label, text) for label, text in labelled)
        for text in asked:
            scores = [score(c, text) for c in classes]
            top = max(scores)
            objective += top + math.log(sum(math.exp(s - top) for s in scores))
            shares.append([math.exp(s - top) / sum(math.exp(x - top) for x in scores) for s in scores])
        # Add-one smoothing is a prior on the term weights.
        objective += sum(weight(c, t) for c in classes for t in vocabulary)
        found.append((shares, objective))
        counts, docs = {c: Counter(own_counts[c]) for c in classes}, Counter(own_docs)
        for text, share in zip(asked, shares):
            for c, s in zip(classes, share):
                docs[c] += s
                for t in text.split():
                    counts[c][t] += s
    return classes, found


def test_unlabelled_messages_teach(spark, scratch):
    rng = random.Random(8)
    topics = {"A": "wool wheat sheep farm rain".split(), "B": "coffee port ship rain sugar".split(), "C": "oil rig".split()}
    # Made-up messages: few are labelled, and some unlabelled words occur in no labelled one.
    write = lambda c: " ".join(rng.choices(topics[c] + ["the", f"only{c}"], k=rng.randint(1, 6)))
    labelled = [(c, write(c)) for c in "AAABBC"]
    asked = [write(rng.choice("ABC")) for _ in range(40)]
    when = dt.datetime(2024, 1, 1)
    rows = [(0, i, f"d{i}", label, text, when, when) for i, (label, text) in
            enumerate(labelled + [(None, text) for text in asked])]
    spark.createDataFrame(rows, MESSAGES).write.parquet(f"{scratch}/doc_messages.parquet")
    classes, passes = _plain_passes(labelled, asked, 3)
    objectives = [objective for _, objective in passes]
    assert objectives == sorted(objectives)
    found = {r.doc_ref: r for r in learning_jobs.learn_from_unlabelled_messages(spark, scratch, 3, f"{scratch}/out").collect()}
    assert len(found) == len(asked)
    for i, shares in enumerate(passes[-1][0], len(labelled)):
        assert math.isclose(found[f"d{i}"].probability, max(shares), rel_tol=1e-9)
        assert found[f"d{i}"].predicted == classes[shares.index(max(shares))]
    last = load_model(spark, f"{scratch}/out/model-3")
    assert math.isclose(last.class_counts.agg(F.sum("n_docs")).first()[0], len(rows))


def test_no_labels_no_rows(spark, scratch):
    when = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(0, 1, "a", None, "some words", when, when)], MESSAGES).write.parquet(
        f"{scratch}/doc_messages.parquet")
    assert learning_jobs.learn_from_unlabelled_messages(spark, scratch, 2).collect() == []


def _plain_fit(points):
    """Pools neighbouring margins until their shares of hits don't fall: ``(first margin, share)``."""
    pools = []
    for margin in sorted({m for m, _ in points}):
        hits = [h for m, h in points if m == margin]
        pools.append([margin, sum(hits), len(hits)])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, hits, n = pools.pop()
            pools[-1][1] += hits
            pools[-1][2] += n
    return [(margin, hits / n) for margin, hits, n in pools]


def test_confidence_equals_pooling_by_hand(spark):
    rng = random.Random(9)
    points = [(round(rng.random() * 3, 2), int(rng.random() < 0.3 + 0.2 * i % 3)) for i in range(400)]
    points = [(m, int(rng.random() < m / 3)) for m, _ in points]
    judged = spark.createDataFrame([*points, (None, 0)], "margin double, hit int").repartition(5)
    steps = _plain_fit(points)
    asked = [0.0, -1.0, 0.005, 1.234, 2.99, 50.0, None, *(m for m, _ in steps)]
    fitted = calibration.calibrate(judged)
    found = fitted.with_confidence(spark.createDataFrame([(m,) for m in asked], "margin double")).collect()
    for row in found:
        below = [share for start, share in steps if row.margin is not None and start <= row.margin]
        expected = None if row.margin is None else below[-1] if below else steps[0][1]
        assert row.confidence == pytest.approx(expected)
    mean = fitted.with_confidence(judged.where("margin IS NOT NULL")).agg(F.avg("confidence"), F.avg("hit")).first()
    assert math.isclose(mean[0], mean[1])


def test_confidence_without_points_or_steps(spark):
    asked = spark.createDataFrame([(1.0,), (None,)], "margin double")
    nothing = calibration.calibrate(spark.createDataFrame([(None, 1)], "margin double, hit int"))
    assert [r.confidence for r in nothing.with_confidence(asked).collect()] == [None, None]
    flat = calibration.calibrate(spark.createDataFrame([(1.0, 1), (2.0, 0)], "margin double, hit int"))
    assert [r.confidence for r in flat.with_confidence(asked).collect()] == [0.5, None]


def test_f1_intervals_hold_the_stated_share_of_resamples(spark):
    rng = random.Random(10)
    pairs = [(a, a if rng.random() < 0.7 else rng.choice("ABC")) for a in rng.choices("ABC", [10, 3, 1], k=150)]
    pairs.append(("D", "A"))
    metrics = evaluation.class_metrics(spark.createDataFrame(pairs, "actual string, predicted string"))
    found = {r.label: r for r in evaluation.f1_intervals(metrics).collect()}
    assert (found["D"].f1, found["D"].f1_low, found["D"].f1_high) == (None, 0, 0)
    assert sorted(map(str, evaluation.f1_intervals(metrics).collect())) == sorted(map(str, found.values()))

    def f1(sample, label):
        hits = sum(a == p == label for a, p in sample)
        return 2 * hits / max(1, sum(a == label for a, _ in sample) + sum(p == label for _, p in sample))

    samples = [rng.choices(pairs, k=len(pairs)) for _ in range(3000)]
    for label in "ABC":
        values = [f1(s, label) for s in samples]
        low, high = found[label].f1_low, found[label].f1_high
        assert sum(v < low - 1e-9 for v in values) <= 0.04 * 3000 and sum(v <= low + 1e-9 for v in values) >= 0.01 * 3000
        assert sum(v < high - 1e-9 for v in values) <= 0.99 * 3000 and sum(v <= high + 1e-9 for v in values) >= 0.96 * 3000


def test_heavy_terms_within_the_error(spark):
    rng = random.Random(11)
    # Far more terms than the sketch has counters.
    terms = [f"t{int(rng.paretovariate(0.6))}" for _ in range(90_000)] + [f"once{i}" for i in range(60_000)]
    counts, phi, eps = Counter(terms), 0.01, 0.004
    table = spark.createDataFrame([(t,) for t in terms], "term string").repartition(6)
    found = {r.term: r.share_estimate for r in sketches.heavy_terms(table, phi, eps).collect()}
    assert {t for t, n in counts.items() if n >= phi * len(terms)} <= set(found)
    for term, share in found.items():
        true = counts[term] / len(terms)
        assert true >= phi - eps and abs(share - true) <= eps
    assert len(counts) > 10 * sketches.SKETCH_ERROR / eps


def test_documents_are_dealt_out_whole(spark):
    labelled = fit_tokens(spark.createDataFrame(
        [("A", ["wool", "rain"]), ("B", ["oil", "rain"])], "label string, tokens array<string>"))
    asked = spark.createDataFrame([(i, ["wool", "rain", "rain", ""]) for i in range(30)], "id int, tokens array<string>")
    found = semisupervised.shared_counts(asked, labelled, "id").groupBy("label", "term").agg(F.sum("n")).collect()
    shares = {(label, term): n for label, term, n in found}
    # "wool" is twice as likely in A, whatever else the classes share.
    for term, n in ((None, 30), ("wool", 30), ("rain", 60)):
        assert shares["A", term] == pytest.approx(n * 2 / 3)
        assert shares["B", term] == pytest.approx(n / 3)
