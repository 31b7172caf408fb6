"""Ranked search for texts by their words, with exact integer scores.

Documents are reduced to counts of the words that queries use.  Each task then
works through blocks of documents, one query word at a time and the rarest
first.  A document gets an accumulator when one of its words is met.  Once the
words still to come can't lift a new document to the k-th best score so far, no
more accumulators are made, and those that exist are updated exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_dir

# Every ASCII byte but digits and lower-case letters ends a word; other bytes belong to words.
_GAPS = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else 0x20 for b in range(256))

QUERY_BYTES = 16 << 20
PARTS = 256


def terms(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, with only A-Z in lower case."""
    return (text or b"").lower().translate(_GAPS).split()


def _query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[list[tuple]]:
    """The queries as ``(key, terms)``, in blocks of a bounded size."""
    block, size = [], 0
    for row in queries.select(F.col(key), F.col(text).cast("binary")).toLocalIterator():
        block.append((row[0], Counter(terms(row[1]))))
        size += len(row[1] or b"") + 100
        if size > QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _count_terms(docs: DataFrame, key: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its number of words, and how often it holds each of the numbered ones."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    @F.arrow_udf("length long, terms array<int>, counts array<int>")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in texts:
            lengths, ids, counts, ends = [], [], [], [0]
            for value in batch:
                words = terms(value.as_py())
                found = Counter(map(known.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                ids += found.keys()
                counts += found.values()
                ends.append(len(ids))
            yield pa.StructArray.from_arrays(
                [pa.array(lengths, pa.int64()), *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32()))
                                                  for x in (ids, counts))], ["length", "terms", "counts"])

    counted = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"),
                                                        count(F.col(text).cast("binary")).alias("found"))
    return counted.select("key", "found.*")


class Postings:
    """The documents of a block that hold each term, with what one unit of the term's weight adds to their scores."""

    def __init__(self, lengths: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 n_terms: int, n_docs: int, n_words: int):
        own = 75 + 25 * lengths * n_docs // n_words
        docs = np.repeat(np.arange(len(lengths)), np.diff(ends))
        gains = 10**9 * counts // (1000 * counts + 12 * own[docs])
        order = np.argsort(terms, kind="stable")
        self.size, self.docs, self.gains = len(lengths), docs[order], gains[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=n_terms))])
        self.best = np.zeros(n_terms, np.int64)
        np.maximum.at(self.best, terms, gains)

    def top(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them the ``k`` best of at least ``least``; ``terms`` start with the rarest."""
        bounds = weights * self.best[terms]
        rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)
        scores = np.zeros(self.size, np.int64)
        step = 0
        while step < len(terms):
            # A k-th best partial score above ``rest`` needs bounds that add up to more than it.
            if 2 * rest[step] < rest[0] and self.size >= k:
                least = max(least, np.partition(scores, self.size - k)[self.size - k])
            if rest[step] < least:
                break
            span = slice(self.starts[terms[step]], self.starts[terms[step] + 1])
            scores[self.docs[span]] += weights[step] * self.gains[span]
            step += 1
        docs = np.flatnonzero(scores)
        scores = scores[docs]
        for step in range(step, len(terms)):
            able = scores + rest[step] >= least
            docs, scores = docs[able], scores[able]
            span = slice(self.starts[terms[step]], self.starts[terms[step] + 1])
            holders, gains = self.docs[span], self.gains[span]
            if len(holders) and len(docs):
                at = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
                scores = scores + np.where(holders[at] == docs, weights[step] * gains[at], 0)
        able = scores >= max(least, 1)
        return docs[able], scores[able]


def _first(scores: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((keys, -scores))[:k]


def _search_block(docs: DataFrame, queries: list[tuple], k: int, key: str, text: str) -> DataFrame:
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(words for _, words in queries))))}
    path = fresh_dir(spark, "term-counts")
    _count_terms(docs, key, text, numbers).write.parquet(path)
    counted = spark.read.parquet(path).where("length > 0")
    n_docs, n_words = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {i: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for i, n in holders.items()}

    plans = []
    for _, words in queries:
        known = sorted((holders[i], i, n) for word, n in words.items() if (i := numbers[word]) in holders)
        plans.append((np.array([i for _, i, _ in known], np.int64),
                      np.array([n * weight[i] for _, i, n in known], np.int64)))
    shared, n_terms = spark.sparkContext.broadcast(plans), len(numbers)

    def best_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in batches:
            keys, lengths = (batch.column(name).to_numpy() for name in ("key", "length"))
            found, counts = batch.column("terms"), batch.column("counts")
            block = Postings(lengths, found.offsets.to_numpy(), found.flatten().to_numpy(),
                             counts.flatten().to_numpy().astype(np.int64), n_terms, n_docs, n_words)
            for query, (own, weights) in enumerate(shared.value):
                scores, names = best.get(query, (np.zeros(0, np.int64),) * 2)
                rows, new = block.top(own, weights, k, scores[-1] if len(scores) == k else 0)
                if len(rows):
                    scores, names = np.concatenate([scores, new]), np.concatenate([names, keys[rows]])
                    order = _first(scores, names, k)
                    best[query] = scores[order], names[order]
        for query, (scores, names) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(scores), query, np.int32)), pa.array(names), pa.array(scores)],
                ["query", "key", "score"])

    found = counted.mapInArrow(best_of_task, "query int, key long, score long")
    # Ranked within parts first, so that no task gets the rows that all others found for a query.
    ranked = found.withColumn("part", F.spark_partition_id() % PARTS)
    for by in (["query", "part"], ["query"]):
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "key")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query", "rank", "key", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", query_key: str = "item_id",
           text: str = "text") -> DataFrame:
    """The ``k`` documents that match each query's words best: ``query_key, rank, key, score``.

    Both tables have a column ``text``.  A score is the sum, over the query's
    words with repeats, of the word's rarity times its saturated count in the
    document, less for long documents.  All is integer arithmetic; equal
    scores rank by ``key``, a whole number.

    A null or empty text has no words: such a document isn't counted and such
    a query finds nothing.  Documents without a key are left out.  Every row
    counts, repeated ones too: a repeated document is found as often, and a
    repeated query gets its results again.  Other columns don't matter.  Queries
    are read in blocks of about 16 MB of text, and the documents once per block.
    """
    spark = docs.sparkSession
    key_type = queries.schema[query_key].dataType
    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("query_key", key_type)])
    found = [
        _search_block(docs, block, k, key, text)
        .join(F.broadcast(spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], schema)), "query")
        .select(F.col("query_key").alias(query_key), "rank", F.col("key").alias(key), "score")
        for block in _query_blocks(queries, query_key, text)]
    nothing = spark.createDataFrame([], T.StructType([
        T.StructField(query_key, key_type), T.StructField("rank", T.IntegerType()),
        T.StructField(key, T.LongType()), T.StructField("score", T.LongType())]))
    return reduce(DataFrame.union, found) if found else nothing
