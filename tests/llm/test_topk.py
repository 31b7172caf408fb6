"""Search results equal those of sorting all inner products."""

import math
import random

from tallybayes.llm import topk


def _plain(rows, asked, k, scale=256):
    usable = {i: [math.floor(scale * x) for x in v] for i, v in rows
              if v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in asked:
        if q in usable:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items()
                            if i != q and len(v) == len(usable[q]))
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return found


def _check(spark, rows, k):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, rank string")
    exact = [(r.vec_id, r.embedding) for r in table.collect()]
    asked = [i for i, _ in rows if i % 7 == 0]
    found = topk.top_k(table, table.where("vec_id % 7 = 0"), k).collect()
    assert sorted(map(tuple, found)) == sorted(_plain(exact, asked, k))


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 100)
    monkeypatch.setattr(topk, "QUERY_ROWS", 20)
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(16)]) for i in range(400)]
    rows += [(1000 + i, rows[i % 5][1]) for i in range(40)]  # ties
    rows += [(2000, None), (2001, []), (2002, [None] * 16), (2003, [math.nan] * 16), (2009, [math.inf] * 16),
             (2002 + 14, [0.5] * 3), (2002 + 21, [0.25] * 3), (3003, [0.0] * 16), (3010, [100.0] * 16)]
    _check(spark, rows, 5)


def test_blocks_that_come_in_several_batches(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 60)
    rng = random.Random(3)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "17")
    try:
        _check(spark, [(i, [rng.gauss(0, 0.2) for _ in range(4)]) for i in range(300)], 3)
    finally:
        spark.conf.set(size, before)


def test_fewer_rows_than_asked(spark):
    _check(spark, [(0, [0.1, 0.2]), (7, [-0.1, 0.5]), (8, [0.3, -0.9])], 5)
    _check(spark, [(0, [0.1, 0.2])], 5)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.top_k(empty, empty, 5).collect() == []
