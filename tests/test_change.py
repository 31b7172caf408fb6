"""Growth of the vocabulary and changes of topic.  All documents and messages are made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tallybayes.operators import drift
from tallybayes.plans import analysis_jobs, review_jobs

ROOT = "/corpora/newswire/train"


def test_growth_without_rereading(spark, scratch):
    rng = random.Random(31)
    files = []
    for i in range(120):
        landed = dt.datetime(2024, 1 + i // 30, 1 + i % 28)
        files.append((f"{ROOT}/A/{i:03}", landed, "\n".join(f"t{rng.randrange(400 * (1 + i))}" for _ in range(500))))
    late = (f"{ROOT}/B/late", dt.datetime(2024, 1, 2), "new\nwords\n\nnew\nend")
    schema = "path string, landed_at timestamp, text string"

    def save(rows, name):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}/corpus_files.parquet")
        return f"{scratch}/{name}"

    analysis_jobs.vocabulary_growth(spark, save(files[:70] + files[:5], "first"), f"{scratch}/run1").collect()
    # Texts counted before are gone, so reading them again would show.
    rest = [(path, landed, "gone") for path, landed, _ in files[:70]] + files[70:] + [late]
    found = {r.month.month: r for r in analysis_jobs.vocabulary_growth(
        spark, save(rest, "second"), f"{scratch}/run2", f"{scratch}/run1").collect()}
    seen = set()
    for month in range(1, 5):
        terms = [t for _, landed, text in [*files, late] if landed.month == month for t in text.split()]
        seen |= set(terms)
        assert found[month].n_tokens == len(terms)
        assert math.isclose(found[month].batch_terms_estimate, len(set(terms)), rel_tol=0.02)
        assert math.isclose(found[month].total_terms_estimate, len(seen), rel_tol=0.02)
    assert len(found) == 4 and spark.read.parquet(f"{scratch}/run2/paths").count() == 121


def _days(rng, n_days, rate):
    """Messages of uneven length whose unseen terms come in bursts."""
    rows = []
    for day in range(n_days):
        for _ in range(rng.randint(5, 40)):
            n, p = rng.randint(0, 200), min(1.0, rng.expovariate(1 / rate(day)))
            rows.append((dt.date(2024, 1, 1) + dt.timedelta(days=day), n, sum(rng.random() < p for _ in range(n))))
    return rows


def _plain_evidence(rows, reference):
    days = sorted({day for day, _, _ in rows})
    usual = [(n, u) for day, n, u in rows if day in days[:reference]]
    rate = sum(u for _, u in usual) / sum(n for n, _ in usual)
    spread = math.sqrt(sum((u - rate * n) ** 2 for n, u in usual) / len(usual))
    evidence, found = 0.0, {}
    for i, day in enumerate(days):
        surplus = [u - rate * n for d, n, u in rows if d == day]
        if i >= reference:
            evidence = max(0.0, evidence + sum(surplus) / spread / math.sqrt(len(surplus)) - drift.SLACK)
        found[day] = evidence
    return found


@pytest.mark.parametrize("planted", [None, 150])
def test_planted_change_is_found(spark, planted):
    rows = _days(random.Random(32), 300, lambda day: 0.1 if planted and day >= planted else 0.05)
    table = spark.createDataFrame([*rows, (None, 5, 5)], "day date, n_tokens long, n_unseen long").repartition(5)
    found = {r.day: r for r in drift.rising_unseen_terms(table, 60).collect()}
    expected = _plain_evidence(rows, 60)
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[day].evidence, value, rel_tol=1e-6, abs_tol=1e-6) for day, value in expected.items())
    changed = [day for day, row in found.items() if row.changed]
    if planted is None:
        assert not changed
    else:
        assert 0 <= (min(changed) - dt.date(2024, 1, 1)).days - planted < 20


def test_nothing_usual_and_no_variation(spark):
    schema = "day date, n_tokens long, n_unseen long"
    assert drift.rising_unseen_terms(spark.createDataFrame([], schema), 5).collect() == []
    flat = [(dt.date(2024, 1, d), 10, int(d > 3)) for d in range(1, 6)] + [(dt.date(2024, 1, 6), 0, 0)]
    for reference in (0, 3):
        rows = drift.rising_unseen_terms(spark.createDataFrame(flat, schema), reference).collect()
        assert [(r.evidence, r.changed) for r in rows] == [(0, False)] * 6


def test_messages_are_compared_with_the_corpus(spark, scratch):
    spark.createDataFrame([(f"{ROOT}/A/1", "wool\nrain")], "path string, text string").write.parquet(
        f"{scratch}/corpus_files.parquet")
    late = dt.datetime(2024, 3, 2, 23, 30, tzinfo=dt.timezone.utc)
    rows = [(0, 1, "a", None, "wool rain snow", late, late), (0, 2, "b", "A", "snow, ice", late, late),
            (0, 3, "b", "A", "snow, ice", late, late), (0, 4, "c", None, None, late, late)]
    spark.createDataFrame(rows, "partition int, offset long, doc_ref string, label string, body string, "
                          "event_time timestamp, publish_time timestamp").write.parquet(f"{scratch}/doc_messages.parquet")
    row, = review_jobs.detect_topic_change(spark, scratch).collect()
    assert (row.day, row.n_messages, row.n_tokens, row.n_unseen) == (dt.date(2024, 3, 2), 2, 5, 3)
