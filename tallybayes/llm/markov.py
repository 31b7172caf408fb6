"""Scoring text with a hidden Markov model of word classes.

Hidden states follow one another and emit word classes; a class emits its
words by their counts.  The most frequent words are classes of their own, the
others share classes by their endings, so the model stays small while the
counts grow with the corpus.  Baum-Welch training passes over all training
texts: every task adds up expected counts, and Spark adds those of the tasks.
A text's probability comes from the scaled forward recursion over all of it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir

STATES = 8
PASSES = 5
OWN_CLASS = 8_192
SHARED_WORDS = 100_000
ENDINGS = 1_024
#: Training keeps the states of about so many words at a time, however long the texts are.
BLOCK = 262_144
#: The end of a text counts as a word; real words aren't empty.
END = b""


def words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, then the end."""
    return [*text.encode().lower().split(), END]


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


@dataclass
class Chain:
    """Probabilities of the first state, of the next state, and of classes (rows) in states."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    @classmethod
    def untrained(cls, class_counts: np.ndarray, states: int) -> Chain:
        shares = class_counts / class_counts.sum()
        emit = shares[:, None] * np.random.default_rng(1).uniform(0.2, 1.8, (len(shares), states))
        step = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
        return cls(np.full(states, 1 / states), step, emit / emit.sum(axis=0))

    def log10_probabilities(self, classes: list[np.ndarray]) -> np.ndarray:
        """Of each whole sequence, by the forward recursion; all sequences take each step together."""
        order, flat, first, active = _by_length(classes)
        logs, state = np.zeros(len(classes)), np.tile(self.start, (len(classes), 1))
        for t, n in enumerate(active):
            state = (state[:n] @ self.step if t else state[:n]) * self.emit[flat[first[:n] + t]]
            total = state.sum(axis=1)
            logs[:n] += np.log10(total)
            state /= total[:, None]
        found = np.empty_like(logs)
        found[order] = logs
        return found

    def expected(self, classes: Sequence[np.ndarray]) -> Chain:
        """Expected counts over whole sequences; all sequences take each step together.

        The steps are dealt with in blocks.  A first pass keeps the states before each block, then the
        blocks follow from the last to the first, so the states of one block at most are in memory.
        """
        _, flat, first, active = _by_length(classes)
        blocks = np.split(np.arange(len(active)), np.flatnonzero(np.diff(np.cumsum(active) // BLOCK)) + 1)

        def forward(state: np.ndarray, block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for t in block:
                codes = flat[first[:active[t]] + t]
                emitted = self.emit[codes]
                state = (state[:len(codes)] @ self.step if t else state) * emitted
                scale = state.sum(axis=1, keepdims=True)
                state /= scale
                emitted /= scale
                yield codes, emitted, state

        before = [np.tile(self.start, (len(classes), 1))]
        for block in blocks[:-1]:
            for _, _, state in forward(before[-1], block):
                pass
            before.append(state)
        emits, steps, backward = np.zeros_like(self.emit), np.zeros_like(self.step), np.ones_like(before[0])
        start = np.zeros_like(self.start)
        for block in reversed(blocks):
            last = before.pop()
            codes, emitted, states = zip(*forward(last, block), strict=True) if len(block) else ((), (), ())
            for i in range(len(block) - 1, -1, -1):
                n = len(codes[i])
                ahead = emitted[i] * backward[:n]
                states[i][...] *= backward[:n]
                if block[i]:
                    steps += (states[i - 1] if i else last)[:n].T @ ahead
                    backward[:n] = ahead @ self.step.T
                else:
                    start = states[i].sum(axis=0)
            if len(block):
                every = np.concatenate(codes)
                emits += np.stack([np.bincount(every, w, len(emits)) for w in np.concatenate(states).T], axis=1)
        return Chain(start, steps * self.step, emits)


def _by_length(classes: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The order of sequences from long to short, all their items in that order, where each begins, and how many
    sequences reach each step."""
    lengths = np.array([len(c) for c in classes], np.int64)
    order = np.argsort(-lengths, kind="stable")
    lengths, flat = lengths[order], np.concatenate([*[classes[i] for i in order], np.zeros(0, np.int64)]).astype(np.int64)
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    return order, flat, np.cumsum(lengths) - lengths, active


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, ending, n`` over all texts, the end of each included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for t in batch.column(0):
                counts.update(words(t.as_py() or ""))
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts, pa.binary()), pa.array(map(ending, counts), pa.int32()),
                 pa.array(counts.values(), pa.int64())], ["word", "ending", "n"])

    return (docs.select(text).mapInArrow(count, "word binary, ending int, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


def _train(coded: DataFrame, chain: Chain, passes: int) -> Chain:
    """Baum-Welch passes over the class sequences in ``coded``."""
    spark, (size, states) = coded.sparkSession, chain.emit.shape
    prior = chain.emit.mean(axis=1, keepdims=True)  # keeps every class possible in every state
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(chain)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + states + 1, states))
            for batch in batches:
                own = shared.value.expected([np.frombuffer(c.as_buffer(), "<u2") for c in batch.column(0)])
                total += np.concatenate([own.emit, own.step, own.start[None]])
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), *map(pa.array, total[rows].T)],
                                             ["row", *(f"s{i}" for i in range(states))])

        kinds = ", ".join(f"s{i} double" for i in range(states))
        sums = (coded.select("classes").mapInArrow(expect, f"row int, {kinds}")
                .groupBy("row").agg(*(F.sum(f"s{i}") for i in range(states))).toPandas().to_numpy())
        shared.destroy()
        total = np.zeros((size + states + 1, states))
        total[sums[:, 0].astype(int)] = sums[:, 1:]
        emit, step, start = total[:size] + 10 * prior, total[size:-1] + 0.1, total[-1] + 0.1
        chain = Chain(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return chain


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words above a count that at most ``most`` words reach, and the end.

    The count comes from a histogram of a few hundred steps, so no task sends
    its own longest list.
    """
    step = F.floor(8 * F.log2("n"))
    total, least = 0, 0
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += r["count"]
        if total >= most:
            least = r.step + 1
            break
    return counts.where((step >= least) | (F.col("word") == F.lit(END)))


class WordClasses:
    """The most frequent words with their counts, and what is known of all other words by their endings.

    The first ``n_own`` words are classes of their own; a class of an ending holds the rest.
    """

    def __init__(self, counts: DataFrame):
        found = [(bytes(r.word), r.n) for r in _frequent(counts, SHARED_WORDS).select("word", "n").collect()]
        listed = {END: 0} | dict(sorted(found, key=lambda x: (x[0] != END, -x[1], x[0])))
        self.places = {word: i for i, word in enumerate(listed)}
        self.n_own = n_own = min(OWN_CLASS, len(listed))
        self.counts = np.array([*listed.values()], np.int64)
        self.classes = np.array([i if i < n_own else n_own + ending(w) for w, i in self.places.items()], np.int64)
        tokens, distinct = np.zeros(n_own + ENDINGS), np.zeros(n_own + ENDINGS)
        for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
            tokens[n_own + r.ending], distinct[n_own + r.ending] = r.n, r.words
        self.train_tokens, self.train_words = int(tokens.sum()), int(distinct.sum())
        for word, n in [*listed.items()][:n_own]:
            tokens[self.places[word]] = n
            tokens[n_own + ending(word)] -= n
            distinct[n_own + ending(word)] -= n > 0
        self.class_tokens = tokens
        # What a word's count is divided by within its class, with room for unseen words.
        self.log_divisors = np.log10(np.where(np.arange(len(tokens)) < n_own, 1, tokens + distinct + 1))

    def code(self, text: str) -> tuple[np.ndarray, int, float, float, Counter]:
        """A text's classes; then the known among its listed words, and the sums of log10(count + 1) over
        those with classes of their own and over the others; and the words that aren't listed."""
        tokens = words(text)
        places = np.fromiter(map(self.places.get, tokens, repeat(-1)), np.int64, len(tokens))
        classes, unlisted = self.classes[places], Counter()
        for i in np.flatnonzero(places < 0):
            classes[i] = self.n_own + ending(tokens[i])
            unlisted[tokens[i]] += 1
        places = places[places >= 0]
        logs, alone = np.log10(self.counts[places] + 1.0), places < self.n_own
        return classes, int((self.counts[places] > 0).sum()), logs[alone].sum(), logs[~alone].sum(), unlisted


def _coded(docs: DataFrame, table: WordClasses) -> DataFrame:
    """Replaces the text by what WordClasses makes of it, and saves the result."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("struct<classes: binary, known: bigint, own: double, other: double, "
                 "unlisted: array<struct<word: binary, times: int>>>")
    def code(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            made = [shared.value.code(t.as_py()) for t in batch]
            unlisted = [m[4] for m in made]
            pairs = pa.StructArray.from_arrays(
                [pa.array([w for u in unlisted for w in u], pa.binary()),
                 pa.array([n for u in unlisted for n in u.values()], pa.int32())], ["word", "times"])
            ends = pa.array(np.cumsum([0, *map(len, unlisted)]), pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array([m[0].astype("<u2").tobytes() for m in made], pa.binary()),
                 pa.array([m[1] for m in made], pa.int64()), pa.array([m[2] for m in made], pa.float64()),
                 pa.array([m[3] for m in made], pa.float64()), pa.ListArray.from_arrays(ends, pairs)],
                ["classes", "known", "own", "other", "unlisted"])

    path = fresh_dir(spark, "word-classes")
    (docs.select("id", "held_out", code("text").alias("made"))
     .select("id", "held_out", "made.*", F.monotonically_increasing_id().alias("row"))
     .write.option("compression", "zstd").parquet(path))
    return spark.read.parquet(path)


def score(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", states: int = STATES,
          passes: int = PASSES) -> DataFrame:
    """Trains on the rows where ``held_out`` isn't true and scores every whole text.

    One row per text: the ``key`` column, ``held_out``, ``n_tokens`` (words and
    the end), ``n_known`` (those that training texts have), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (by the model).  A null text counts as empty; repeated rows are
    texts of their own.  Without training rows every word is unknown.
    """
    spark = docs.sparkSession
    marked = docs.select(F.col(key).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"))
    path = fresh_dir(spark, "word-counts")
    count_words(marked.where("not held_out")).write.parquet(path)
    counts = spark.read.parquet(path)
    table = WordClasses(counts)
    coded = _coded(marked, table)
    chain = _train(coded.where("not held_out"), Chain.untrained(table.class_tokens + 1, states), passes)
    shared = spark.sparkContext.broadcast((chain, table.log_divisors))

    @F.arrow_udf("double")
    def likelihood(classes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chain, log_divisors = shared.value
        for batch in classes:
            sequences = [np.frombuffer(c.as_buffer(), "<u2") for c in batch]
            yield pa.array(chain.log10_probabilities(sequences) - [log_divisors[s].sum() for s in sequences])

    joined = (coded.select("row", F.explode("unlisted").alias("u")).select("row", "u.*")
              .join(counts.select("word", "n"), "word", "left").groupBy("row")
              .agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("joined"),
                   F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("joined_known")))
    likelihoods = coded.select("row", "id", "held_out", "known", "own", "other",
                               (F.octet_length("classes") / 2).cast("long").alias("n_tokens"),
                               likelihood("classes").alias("likelihood"))
    rare = F.coalesce("joined", F.lit(0.0)) + F.col("other")
    return likelihoods.join(joined, "row", "left").select(
        F.col("id").alias(key), "held_out", "n_tokens",
        (F.col("known") + F.coalesce("joined_known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(table.train_tokens).cast("long").alias("train_tokens"),
        (F.col("own") + rare - F.col("n_tokens") * float(np.log10(table.train_tokens + table.train_words + 1)))
        .alias("base_score"), (F.col("likelihood") + rare).alias("score"))
