"""Text layouts: every writer round-trips through its parser; malformed lines are named."""

import os

import pytest
from pyspark.sql import functions as F

from tallybayes.sources import layouts


def _lines(spark, lines, kind="term_counts"):
    # Made-up saved lines, including malformed ones.
    return spark.createDataFrame([(i, kind, "f", i + 1, l) for i, l in enumerate(lines)],
                                 "line_id long, export string, source_file string, line_no int, line string")


def test_term_counts_round_trip(spark, scratch):
    counts = spark.createDataFrame(
        [("A", "new york", 3), ("A", '"q', 1), ("B", "x@y", 3_000_000_000), ("B", "a,b", 2)],
        "label string, term string, n long")
    out = os.path.join(scratch, "tc")
    layouts.write_term_counts(counts, out)
    lines = layouts.read_back(spark, out)
    text = [r.line for r in lines.orderBy("line_no").collect()]
    assert text == sorted(text, key=lambda s: s.split("\t")[0].encode())
    back = layouts.parse_term_counts(lines)
    assert sorted(back.collect()) == sorted(counts.collect())


def test_writers_refuse_existing_output(spark, scratch):
    counts = spark.createDataFrame([("A", 1)], "label string, n_docs long")
    out = os.path.join(scratch, "cc")
    layouts.write_class_counts(counts, out)
    with pytest.raises(Exception):
        layouts.write_class_counts(counts, out)


def test_writer_rejects_unholdable_label(spark, scratch):
    counts = spark.createDataFrame([("A\tB", 1)], "label string, n_docs long")
    with pytest.raises(Exception):
        layouts.write_class_counts(counts, os.path.join(scratch, "bad"))


def test_class_counts_round_trip(spark, scratch):
    counts = spark.createDataFrame([("B c+d", 2), ("A", 5)], "label string, n_docs long")
    out = os.path.join(scratch, "cc")
    layouts.write_class_counts(counts, out)
    back = layouts.parse_class_counts(layouts.read_back(spark, out))
    assert sorted(back.collect()) == sorted(counts.collect())


def test_problems_are_named(spark):
    lines = _lines(spark, ["A,t\t5", "", "   ", "A,t 5", "A,t\tx", "At\t5", ",t\t5", "A,\t5",
                           "A,t\t99999999999999999999", "A,t\t7\r"])
    reasons = [r.reason for r in layouts.export_problems(lines).orderBy("line_id").collect()]
    assert reasons == ["blank", "blank", "no_tab", "bad_count", "no_comma", "empty_label",
                       "empty_term", "bad_count"]
    valid = layouts.parse_term_counts(lines).collect()
    assert sorted(valid) == [("A", "t", 12)]


def test_label_pairs(spark, scratch):
    pairs = spark.createDataFrame([(1, "A", "B"), (2, "A B", "A"), (3, None, "A"), (4, "C", "C")],
                                  "position long, actual string, predicted string")
    out = os.path.join(scratch, "pairs")
    layouts.write_label_pairs(pairs, out)
    back = layouts.parse_label_pairs(layouts.read_back(spark, out))
    assert [(r.actual, r.predicted) for r in back.orderBy("line_no").collect()] == [("A", "B"), ("C", "C")]


def test_predictions_with_empty_class(spark):
    lines = _lines(spark, ["00001\tA", "00002\t", "no tab"], "predictions")
    rows = layouts.parse_predictions(lines.select("source_file", "line_no", "line")).collect()
    assert [(r.file_name, r.predicted) for r in rows] == [("00001", "A"), ("00002", None)]


def test_predictions_are_sorted(spark, scratch):
    preds = spark.createDataFrame([("b/2", "X"), ("a/1", "Y"), ("B/1", "Z")], "doc_id string, predicted string")
    out = os.path.join(scratch, "preds")
    layouts.write_predictions(preds.repartition(3), out)
    lines = [r.line for r in layouts.read_back(spark, out).orderBy("line_no").collect()]
    assert lines == ["B/1\tZ", "a/1\tY", "b/2\tX"]


def test_text_model_reloads_to_the_same_model(spark, scratch):
    from tallybayes.operators.model import Model, class_table
    classes = spark.createDataFrame([("A", 2), ("B", 1)], "label string, n_docs long")
    terms = spark.createDataFrame([("A", "x y", 3), ("B", "x", 1)], "label string, term string, n long")
    layouts.write_class_counts(classes, os.path.join(scratch, "cc"))
    layouts.write_term_counts(terms, os.path.join(scratch, "tc"))
    back = layouts.read_text_model(spark, os.path.join(scratch, "cc"), os.path.join(scratch, "tc"))
    assert sorted(class_table(back).collect()) == sorted(class_table(Model(classes, terms)).collect())
    with pytest.raises(Exception):
        layouts.read_text_model(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "tc")).class_counts.count()
