"""Ranked search equals scoring every document for every query."""

import math
import random
import re
from collections import Counter

from tallybayes.llm import search

from .texts import made_texts


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, queries, k):
    """Rows of ``(query, rank, document, score)`` by the definition of the score."""
    counts = [(i, Counter(words)) for i, text in docs if i is not None and (words := _words(text))]
    n_docs, total = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(word for _, c in counts for word in c)
    found = []
    for q, text in queries:
        scores = []
        for i, c in counts:
            own = 75 + 25 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 12 * own)) for w in _words(text) if c[w])
            scores += [(-score, i)] * (score > 0)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def _tables(spark, docs, queries):
    return (spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, rank int").repartition(3),
            spark.createDataFrame([(i, t, "x") for i, t in queries], "item_id long, text string, score string"))


def test_equals_scoring_all(spark):
    rng = random.Random(5)
    vocabulary = [f"Wörd{i}" for i in range(300)]
    prose = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=rng.randint(1, 80))) for _ in range(500)]
    texts = prose + prose[:30] + made_texts()
    docs = [(1000 - i, t) for i, t in enumerate(texts)] + [(None, prose[3])]
    queries = [(i, t) for i, t in enumerate([*prose[:40], *made_texts()[-30:], "wörd1 WÖRD1 wörd1", "unheard", None])]
    queries += [(None, "wörd7 wörd9")]
    for k in (1, 5, 20):
        found = search.search(*_tables(spark, docs, queries), k).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_search(docs, queries, k)))


def test_many_queries_are_read_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BYTES", 250)
    docs = [(i, f"a{i % 7} b{i % 3} c") for i in range(50)]
    queries = [(i, f"a{i} b{i % 3}") for i in range(7)]
    assert sorted(map(tuple, search.search(*_tables(spark, docs, queries), 4).collect())) == plain_search(docs, queries, 4)


def test_empty_tables(spark):
    for docs, queries in ([], [(1, "a")]), ([(1, "a")], []), ([], []):
        assert search.search(*_tables(spark, docs, queries)).collect() == []
