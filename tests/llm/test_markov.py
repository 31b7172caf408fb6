"""Likelihoods equal sums over all paths, and the model predicts held-out text better than counts do."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybayes.llm import markov
from tallybayes.llm.markov import Chain, score

from .texts import made_texts


def _over_paths(chain, sequence):
    total = 0.0
    for path in itertools.product(range(len(chain.start)), repeat=len(sequence)):
        p = chain.start[path[0]]
        for t, state in enumerate(path):
            p *= chain.emit[sequence[t], state] * (chain.step[path[t - 1], state] if t else 1)
        total += p
    return math.log10(total)


def test_forward_recursion_sums_all_paths():
    chain = Chain.untrained(np.arange(1, 6), 3)
    sequences = [np.array(s) for s in ([0], [1, 2, 3, 4, 0], [4, 4], [2, 0, 1])]
    assert np.allclose(chain.log10_probabilities(sequences), [_over_paths(chain, s) for s in sequences])


def test_expected_counts_follow_the_paths():
    chain, sequence = Chain.untrained(np.arange(1, 5), 2), [1, 3, 0, 1]
    weights = {path: 10 ** _one(chain, sequence, path) for path in itertools.product(range(2), repeat=4)}
    emit, step = np.zeros((4, 2)), np.zeros((2, 2))
    for path, w in weights.items():
        for t, state in enumerate(path):
            emit[sequence[t], state] += w
            if t:
                step[path[t - 1], state] += w
    found, total = chain.expected(np.array([sequence])), sum(weights.values())
    assert np.allclose(found.emit, emit / total) and np.allclose(found.step, step / total)


def _whole(chain, sequence):
    """Expected first states, steps and emissions of a short enough sequence, without scaling."""
    forward, backward = [chain.start * chain.emit[sequence[0]]], [np.ones(len(chain.start))]
    for c in sequence[1:]:
        forward.append(forward[-1] @ chain.step * chain.emit[c])
    for c in sequence[:0:-1]:
        backward.insert(0, chain.step @ (chain.emit[c] * backward[0]))
    total, emit = forward[-1].sum(), np.zeros_like(chain.emit)
    for c, f, b in zip(sequence, forward, backward, strict=True):
        emit[c] += f * b / total
    step = sum(np.outer(f, chain.emit[c] * b) for f, c, b in zip(forward, sequence[1:], backward[1:], strict=False))
    return forward[0] * backward[0] / total, step * chain.step / total, emit


def _long_sequences():
    rng = np.random.default_rng(4)
    return [rng.integers(0, 4, n) for n in (300, 1, 129, 40, 300, 2)]


@pytest.mark.parametrize("block", [1, 7, 200, 10_000])
def test_expected_counts_in_blocks(monkeypatch, block):
    monkeypatch.setattr(markov, "BLOCK", block, raising=False)
    chain, sequences = Chain.untrained(np.arange(1, 5), 3), _long_sequences()
    start, step, emit = (sum(x) for x in zip(*(_whole(chain, s) for s in sequences), strict=True))
    found = chain.expected(sequences)
    assert np.allclose(found.start, start) and np.allclose(found.step, step) and np.allclose(found.emit, emit)


def test_training_takes_texts_whole(spark):
    chain, sequences = Chain.untrained(np.arange(1, 5), 3), _long_sequences()
    start, step, _ = (sum(x) for x in zip(*(_whole(chain, s) for s in sequences), strict=True))
    coded = spark.createDataFrame([(bytearray(s.astype("<u2").tobytes()),) for s in sequences], "classes binary")
    found = markov._train(coded, chain, 1)
    assert np.allclose(found.start, (start + 0.1) / (start + 0.1).sum())
    assert np.allclose(found.step, (step + 0.1) / (step + 0.1).sum(axis=1, keepdims=True))


def _one(chain, sequence, path):
    return math.log10(chain.start[path[0]]) + sum(
        math.log10(chain.emit[sequence[t], s] * (chain.step[path[t - 1], s] if t else 1)) for t, s in enumerate(path))


@pytest.mark.parametrize("limits", [(5, 20), (8192, 100_000)])
def test_counts_and_base_score(spark, monkeypatch, limits):
    monkeypatch.setattr(markov, "OWN_CLASS", limits[0])
    monkeypatch.setattr(markov, "SHARED_WORDS", limits[1])
    rows = [(i, t, 1.5) for i, t in enumerate(made_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(3)
    found = score(docs, F.col("doc_id") % 4 == 1, passes=2).collect()
    tokens = {i: [w.decode() for w in markov.words(t or "")] for i, t, _ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 4 != 1 for w in ws)
    divisor = sum(counts.values()) + len(counts) + 1
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id % 4 == 1, len(own), sum(counts[w] > 0 for w in own), sum(counts.values()))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / divisor) for w in own), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_predicts_held_out_text_better_than_counts(spark):
    rng = random.Random(6)
    languages = [[f"{c}{i}" for i in range(60)] for c in "abcd"]
    rows = [(i, " ".join(rng.choices(languages[i % 4], k=60))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sums = score(docs, F.col("doc_id") % 5 == 1).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.9 * sums[1]


def test_nothing_to_train_on(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    row = score(docs, F.lit(True)).first()
    assert (row.n_known, row.train_tokens) == (0, 0) and math.isfinite(row.score)
    assert score(docs.limit(0), F.lit(False)).collect() == []
