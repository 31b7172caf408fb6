"""Measures equal plain counts, and the verdict doesn't depend on the order of the rules."""

import re

from tallybayes.llm.quality import RULES, TextMeasures, judge, rule_order

from .texts import made_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    text = text or ""
    words, lines = WORD.findall(text), text.split("\n")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines)),
            "n_repeat_words": len(covered)}


def test_measures():
    for text in [*made_texts(), "a b c a b c a", "a a a a", "x y z\nx y z\n \n \n# x"]:
        measured = TextMeasures(text or "")
        assert {k: getattr(measured, k) for k in _plain("")} == _plain(text)


def test_verdicts(spark):
    clean = " ".join(f"word{i} and" for i in range(60))
    made = {"too_short": "only a few words", "repetitive": "the same three words " * 40,
            "symbols": " ".join(f"w{i}x#" for i in range(80)), "few_letters": " ".join(str(i * 997) for i in range(80)),
            "word_length": " ".join("abcdefghijklmnopqrstuvwxyz" + str(i) for i in range(70)), None: clean}
    rows = [(name, text, 1) for name, text in made.items()] + [("too_short", None, 1), ("too_short", "", 2)]
    docs = spark.createDataFrame(rows, "expected string, text string, n_words int")
    found = judge(docs, measures=("n_words",)).collect()
    assert len(found) == len(rows)
    for row in found:
        failing = [r.name for r in RULES if r.rejects(TextMeasures(row.text or ""))]
        assert row.failed_rule == (failing or [None])[0] and (row.failed_rule is None) == (row.expected is None)
        assert row.expected is None or row.expected in failing
        assert row.n_words == len((row.text or "").split())


def test_order_puts_frequent_cheap_rejections_first(spark):
    docs = spark.createDataFrame([("too short",)] * 50, "text string")
    order = rule_order(docs, RULES)
    assert order[0] == "too_short" and sorted(order) == sorted(r.name for r in RULES)


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "text string")).collect() == []
