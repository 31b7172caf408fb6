"""Exact search for the highest inner products in a bit-sliced index.

A block of integer vectors is stored as bitmaps: one for each component and
binary digit, with a bit per row.  The lowest digits are left out.  A query's
scores are added up for all rows at once by logic on whole bitmaps, and the
best rows are picked from the highest digit of the sums downward.  Only rows so
close to the boundary that the missing digits matter are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows in a block.
BLOCK_ROWS = 1 << 14
#: Queries that one copy of a block answers.
QUERY_ROWS = 1 << 13


class BitSlicedIndex:
    """Vectors as bitmaps of their ``digits`` highest binary digits."""

    def __init__(self, vectors: np.ndarray, digits: int = 6):
        self.vectors = vectors
        shifted = vectors - vectors.min(initial=0)
        self.dropped = max(0, int(shifted.max(initial=0)).bit_length() - digits)
        levels = (shifted >> self.dropped).T
        width = -len(vectors) % 64
        # Of each component: the bitmaps of its digits, and their complements for negative weights.
        planes = np.stack([np.pad(levels >> j & 1, ((0, 0), (0, width))).astype(bool) for j in range(digits)], axis=1)
        self.slices = np.packbits(planes, axis=-1, bitorder="little").view(np.uint64)
        self.rows = np.packbits(np.arange(len(vectors) + width) < len(vectors), bitorder="little").view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the digits of each row's score, lowest first, up to a constant.

        A negative weight counts the complement, which keeps all terms positive.
        """
        planes = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        weights, digits = np.abs(query), self.slices.shape[1]
        columns: list[list[np.ndarray]] = [[] for _ in range(int(weights.max(initial=0)).bit_length() + digits)]
        for k in range(len(columns) - digits):
            chosen = planes[(weights >> k & 1).astype(bool)]
            for j in range(digits):
                columns[k + j].append(chosen[:, j])
        found, carried = [], []
        while columns or carried:
            terms = np.concatenate([*(columns.pop(0) if columns else []), *carried, self.slices[:0, 0]])
            carried = []
            while len(terms) > 1:  # three bitmaps of a digit make one, and one of the next
                third = max(1, len(terms) // 3)
                a, b = terms[:third], terms[third:2 * third]
                c = terms[2 * third:3 * third] if len(terms) > 2 else np.zeros_like(a)
                either = a ^ b
                carried.append(a & b | either & c)
                terms = np.concatenate([either ^ c, terms[3 * third:]])
            found.append(terms[0] if len(terms) else np.zeros_like(self.rows))
        return found

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the ``k`` highest scores."""
        sums = self.sums(query)
        certain, open_, boundary = np.zeros_like(self.rows), self.rows, 0
        for i in range(len(sums) - 1, -1, -1):
            above = certain | open_ & sums[i]
            if np.bitwise_count(above).sum() >= k:
                open_, boundary = open_ & sums[i], boundary | 1 << i
            else:
                certain, open_ = above, open_ & ~sums[i]
        # The digits left out change the difference of two scores by less than this.
        least = boundary - int(np.abs(query).sum())
        if self.dropped == 0:
            least = boundary
        if least <= 0:
            return np.arange(len(self.vectors))
        greater, equal = np.zeros_like(self.rows), self.rows
        for i in range(len(sums) - 1, -1, -1):
            if least >> i & 1:
                equal = equal & sums[i]
            else:
                greater, equal = greater | equal & sums[i], equal & ~sums[i]
        return np.flatnonzero(np.unpackbits((greater | equal).view(np.uint8), bitorder="little"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def quantised(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
          scale: int = 256) -> DataFrame:
    """``query_id, rank, key, score``: for each query the ``k`` rows with the highest integer inner products.

    ``queries`` has the same columns.  Rows with the query's own key take no
    part, ties go to the smaller key, and a query with fewer other rows gets
    all of them.  Vectors without a key, with missing or non-finite components
    or of another length than the query take no part.  Repeated rows are found
    as often as they occur; a key asked twice is asked once, with the smaller
    vector.  Queries pass by the index of each block of rows one batch after
    another, so a task holds one block, however many queries there are.
    """
    usable = lambda df: (df.select(F.col(key).alias("id"), quantised(F.col(vector), scale).alias("v"))
                         .where(F.col("id").isNotNull() & (F.size("v") > 0)).withColumn("size", F.size("v")))
    rows, asked = usable(vectors), usable(queries).groupBy("id", "size").agg(F.min("v").alias("v"))
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    cell = (F.col("block") * groups + F.col("part")).alias("cell")
    left = (rows.select("*", dealt(blocks).alias("block"), every(groups).alias("part"))
            .select("id", "v", "size", cell, F.lit(False).alias("asks")))
    right = (asked.select("*", dealt(groups).alias("part"), every(blocks).alias("block"))
             .select("id", "v", "size", cell, F.lit(True).alias("asks")))
    tasks = min(blocks * groups, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    met = left.union(right).repartitionById(tasks, F.col("cell") % tasks).sortWithinPartitions("cell", "size", "asks")

    def answers(ids: np.ndarray, index: BitSlicedIndex, questions: pa.Table) -> pa.RecordBatch:
        found: list[tuple] = []
        for name, query in zip(questions["id"].to_pylist(), _matrix(questions["v"])):
            near = index.candidates(query, k + int((ids == name).sum()))
            near = near[ids[near] != name]
            scores = index.vectors[near] @ query
            best = np.lexsort((ids[near], -scores))[:k]
            found += [(name, i, s) for i, s in zip(ids[near[best]].tolist(), scores[best].tolist())]
        kind = questions.schema.field("id").type
        columns = zip(*found) if found else ((), (), ())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (kind, kind, pa.int64()))], ["query_id", key, "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, index = None, [], None
        for batch in batches:
            marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "size", "asks")])
            starts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                *found, asks = marks[:, start].tolist()
                piece = batch.slice(start, end - start)
                if found != block:
                    block, waiting, index = found, [], None
                if not asks:
                    waiting.append(piece)
                    continue
                if waiting:  # all rows of the block have come
                    table, waiting = pa.Table.from_batches(waiting), []
                    index = np.array(table["id"].to_pylist()), BitSlicedIndex(_matrix(table["v"]))
                if index:
                    yield answers(*index, pa.Table.from_batches([piece]))

    kind = vectors.schema[key].dataType
    scored = met.mapInArrow(search, T.StructType().add("query_id", kind).add(key, kind).add("score", "long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
