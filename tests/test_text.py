"""Tokenising: the one-term-per-line rule and the prose word rule."""

import pytest
from pyspark.sql import functions as F

from tallybayes.functions.text import line_tokens, tokens, word_tokens

LINE_CASES = [
    ("a\nb\na\n", ["a", "b", "a"]),
    ("a\r\nb\r\n", ["a", "b"]),
    ("Oil\noil", ["Oil", "oil"]),
    ("1,000\n", ["1", "000"]),
    ("a \n", ["a "]),
    ("a\n\nb\n", ["a", "", "b"]),
    ("\na", ["", "a"]),
    ("a\n\n  \n", ["a"]),
    ("a,,\n", ["a"]),
    ("a\nx@y\nb\n", ["a", "x@y", "b"]),
    ("", []),
    ("  \n", []),
    ("new york\n", ["new york"]),
    ("a\rb\r", ["a", "b"]),
    ("a\t \x0b\n", ["a\t \x0b"]),
    (None, []),
]


def test_line_tokens(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(LINE_CASES)], "i int, text string")
    got = {r.i: r.tokens for r in df.select("i", line_tokens("text").alias("tokens")).collect()}
    for i, (_, expected) in enumerate(LINE_CASES):
        assert got[i] == expected, (LINE_CASES[i][0], got[i])


def test_word_tokens_equal_lines_of_words(spark):
    bodies = ["Hello, world. Two  words\n\nnew para", "", "  \t ", None, "a,b\x0cc\rd", "x\x0by z."]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = df.select(word_tokens("body").alias("w")).collect()
    expected = [["Hello", "world.", "Two", "words", "new", "para"], [], [], [], ["a", "b", "c", "d"],
                ["x\x0by", "z."]]
    assert [r.w for r in rows] == expected
    # Writing the words one per line and tokenising by lines gives the same list.
    lines = df.select(line_tokens(F.array_join(word_tokens("body"), "\n")).alias("l")).collect()
    assert [r.l for r in lines] == expected


def test_unknown_mode_is_refused():
    with pytest.raises(ValueError):
        tokens("text", "chars")
