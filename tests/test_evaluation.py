"""Evaluation: undefined metrics, positional truth and current reviews."""

import datetime as dt

import pytest

from tallybayes.operators import evaluation


def test_undefined_metrics_are_null(spark):
    pairs = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a"), ("a", "d")],
                                  "actual string, predicted string")
    got = {r.label: tuple(r)[1:] for r in evaluation.class_metrics(pairs).collect()}
    assert got == {
        "a": (0, 2, 2, 0, 0.0, 0.0, None),
        "b": (0, 1, 1, 2, 0.0, 0.0, None),
        "c": (0, 1, 0, 3, None, 0.0, None),
        "d": (0, 0, 1, 3, 0.0, None, None),
    }


def test_single_class_absent_from_pairs(spark):
    pairs = spark.createDataFrame([("a", "b")], "actual string, predicted string")
    row = evaluation.single_class_metrics(pairs, "CANA").first()
    assert tuple(row) == ("CANA", 0, 0, 0, 1, None, None, None)


def test_positional_truth(spark):
    keys = spark.createDataFrame([(f"d{i:03d}",) for i in range(150, 0, -1)], "doc_id string").repartition(4)
    positioned = evaluation.with_position(keys, ["doc_id"], num_partitions=4)
    ranges = [("AUSTR", 1, 76), ("BRAZ", 77, 126), ("CANA", 127, None)]
    rows = evaluation.truth_by_position(positioned, ranges).collect()
    pos = {r.doc_id: (r.position, r.actual) for r in rows}
    assert sorted(p for p, _ in pos.values()) == list(range(1, 151))
    assert pos["d001"] == (1, "AUSTR") and pos["d076"] == (76, "AUSTR")
    assert pos["d077"] == (77, "BRAZ") and pos["d126"] == (126, "BRAZ")
    assert pos["d127"] == (127, "CANA") and pos["d150"] == (150, "CANA")


def test_with_position_matches_a_sort(spark):
    import random
    rnd = random.Random(7)
    vals = [(rnd.randint(0, 10**9), f"k{i}") for i in range(3000)]
    df = spark.createDataFrame(vals, "v long, k string")
    got = {r.k: r.position for r in evaluation.with_position(df, ["v", "k"], num_partitions=7).collect()}
    expected = {k: i + 1 for i, (_, k) in enumerate(sorted(vals))}
    assert got == expected


def test_current_review(spark):
    t1, t2 = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)
    rows = [("p", "A", t1, "r1"), ("p", "A", t1, "r1"), ("p", "B", t2, "r2"), ("p", None, t2, "r2"),
            ("p", "C", t2, "r3"), ("q", None, t1, "r1")]
    reviews = spark.createDataFrame(rows, "doc_path string, actual string, reviewed_at timestamp, reviewer string")
    got = {r.doc_path: (r.actual, r.reviewer, r.n_reviews) for r in evaluation.current_reviews(reviews).collect()}
    assert got == {"p": ("B", "r2", 4), "q": (None, "r1", 1)}
    # Any order or batching of the same reviews gives the same table.
    shuffled = spark.createDataFrame(list(reversed(rows)) + rows[:2], reviews.schema)
    assert sorted(evaluation.current_reviews(shuffled).collect()) == sorted(evaluation.current_reviews(reviews).collect())


def test_accuracy_without_pairs_is_null(spark):
    empty = spark.createDataFrame([], "actual string, predicted string")
    assert tuple(evaluation.accuracy(empty).first()) == (0, 0, None)


def test_only_decided_reviews_give_the_truth(spark):
    predictions = spark.createDataFrame(
        [("a", 1, "X"), ("b", 2, "Y"), ("c", 3, "X"), ("d", 4, None)], "path string, doc_id int, predicted string")
    reviews = spark.createDataFrame([("a", "X"), ("b", None), ("d", "Y"), ("e", "X")], "doc_path string, actual string")
    found = evaluation.attach_truth(predictions, reviews).orderBy("doc_id").collect()
    assert list(map(tuple, found)) == [(1, "X", "X"), (4, "Y", None)]
