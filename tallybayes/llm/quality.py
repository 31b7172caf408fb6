"""Quality rules as a cascade that stops at the first rule a text fails.

On a sample, every rule is timed and its rejections are counted.  The rules
then run in the order of rejections per second, so most poor texts cost only
one or two cheap tests.  The order changes the cost, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
ASCII_SPACE = b" \t\n\x0b\x0c\r"
LETTER = re.compile(r"[^\W\d_]")


class TextMeasures:
    """Counts over one whole text, each made when a rule first asks for it.

    Words are runs of characters other than ASCII white space.
    """

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def _bytes(self) -> bytes:
        return self.text.encode()

    @cached_property
    def _words(self) -> list[bytes]:
        return self._bytes.split()

    @cached_property
    def n_words(self) -> int:
        return len(self._words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - (len(self._bytes) - len(self._bytes.translate(None, ASCII_SPACE)))

    @cached_property
    def n_symbols(self) -> int:
        return len(self._bytes) - len(self._bytes.translate(None, SYMBOLS))

    @cached_property
    def _lines(self) -> list[bytes]:
        return [line for line in self._bytes.split(b"\n") if line.strip(ASCII_SPACE)]

    @cached_property
    def n_lines(self) -> int:
        """Lines with a word."""
        return len(self._lines)

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self._lines) - len(set(self._lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in windows of three words that the text has twice or more, the first ones included."""
        if self.n_words < 4:
            return 0
        numbers: dict[bytes, int] = {}
        words = np.array([numbers.setdefault(w, len(numbers)) for w in self._words], np.int64)
        _, pairs = np.unique(words[:-2] * len(numbers) + words[1:-1], return_inverse=True)
        _, windows, counts = np.unique(pairs * len(numbers) + words[2:], return_inverse=True, return_counts=True)
        repeated = np.flatnonzero(counts[windows] > 1)
        covered = np.zeros(self.n_words, bool)
        for i in range(3):
            covered[repeated + i] = True
        return int(covered.sum())

    @cached_property
    def letter_share(self) -> float:
        """Share of code points in words that are letters."""
        return len(LETTER.findall(self.text)) / max(1, self.word_chars)


@dataclass(frozen=True)
class Rule:
    """A named test that tells whether a text is to be rejected."""

    name: str
    rejects: Callable[[TextMeasures], bool]


TOO_SHORT = Rule("too_short", lambda t: t.n_words < 50)
REPETITIVE = Rule("repetitive", lambda t: 100 * t.n_repeat_words > 50 * t.n_words)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > t.n_lines),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words),
    Rule("few_letters", lambda t: t.letter_share < 0.6),
)


def rule_order(docs: DataFrame, rules: tuple[Rule, ...], text: str = "text", sample_rows: int = 2000) -> list[str]:
    """Names of the rules by rejections per second on a sample of about ``sample_rows`` texts.

    The sample is drawn by chance over all rows; only the sums for each rule
    leave the executors.  Without rows the rules keep their order.
    """

    def tried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for rule in rules:
                fresh = [TextMeasures(t) for t in texts]
                began = time.perf_counter()
                rejected = sum(map(rule.rejects, fresh))
                yield pa.RecordBatch.from_pydict({"rule": [rule.name], "rejected": [rejected],
                                                  "seconds": [time.perf_counter() - began]})

    n = docs.count()
    sample = docs.select(text).sample(min(1.0, sample_rows / max(1, n)), seed=1)
    sums = (sample.mapInArrow(tried, "rule string, rejected long, seconds double")
            .groupBy("rule").agg(F.sum("rejected") / F.sum("seconds")).collect())
    rates = dict(map(tuple, sums))
    return sorted((r.name for r in rules), key=lambda name: -(rates.get(name) or 0))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", verdict: str = "failed_rule",
          measures: tuple[str, ...] = (), sample_rows: int = 2000) -> DataFrame:
    """Adds the name of the first of ``rules`` that rejects each whole text, or null if none does.

    They are tried in the measured order until one rejects; the name follows
    the order given, so it never depends on timings.
    ``measures`` names counts of TextMeasures to add as ``bigint`` columns,
    which are then made for every text.  A null text counts as empty.  Columns
    that already have one of these names are replaced; all others stay.
    """
    by_name = {rule.name: rule for rule in rules}
    ordered = [by_name[name] for name in rule_order(docs, rules, text, sample_rows)]
    fields = ", ".join(["failed string", *(f"{m} bigint" for m in measures)])

    @F.arrow_udf(f"struct<{fields}>")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            failed, counts = [], [[] for _ in measures]
            for t in batch:
                measured = TextMeasures(t.as_py())
                rejected = any(rule.rejects(measured) for rule in ordered)
                failed.append(next(rule.name for rule in rules if rule.rejects(measured)) if rejected else None)
                for name, column in zip(measures, counts):
                    column.append(getattr(measured, name))
            yield pa.StructArray.from_arrays(
                [pa.array(failed, pa.string()), *(pa.array(c, pa.int64()) for c in counts)], ["failed", *measures])

    judged = "_judged"
    while judged in docs.columns:
        judged += "_"
    made = docs.withColumn(judged, run(F.coalesce(F.col(text), F.lit(""))))
    return (made.withColumns({verdict: F.col(judged)["failed"]} | {m: F.col(judged)[m] for m in measures})
            .drop(judged))
