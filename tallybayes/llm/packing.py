"""Packing documents into training sequences along a space-filling curve.

Each document's tokens are hashed into a count vector, which is projected to a
few dimensions.  Its place on a Hilbert curve through them is the sort key, so
documents with similar words share sequences.  Every range of the curve is
packed by one task, without gaps and without waiting for the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_dir
from .vocabulary import SPLIT_PATTERN, ChunkTable, Vocabulary, ordinary_parts

BUCKETS = 1024
DIMENSIONS = 4
BITS = 12


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with integer coordinates below ``2 ** bits``.

    One row per point.  Neighbouring places belong to points one step apart.
    """
    axes = [column.astype(np.int64) for column in points.T]
    for level in range(bits - 1, 0, -1):  # undo the turns and reflections of each level's cells
        bit, below = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            swap = np.where(axis & bit, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(axis & bit, below, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turned) >> level & 1)
    return keys


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Curve places of documents given as arrays of token ids."""
    directions = np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS))
    directions -= directions.mean(axis=0)
    vectors = np.zeros((len(documents), DIMENSIONS))
    for i, ids in enumerate(documents):
        counts = np.log1p(np.bincount(ids % BUCKETS, minlength=BUCKETS))
        vectors[i] = counts @ directions / max(1e-9, np.linalg.norm(counts - counts.mean()))
    places = 1 / (1 + np.exp(-1.7 * vectors))  # about uniform, if the vectors are normal
    return hilbert_keys(np.minimum(places * (1 << BITS), (1 << BITS) - 1).astype(np.int64), BITS)


@lru_cache(maxsize=1)
def _chunks(vocabulary: Vocabulary) -> ChunkTable:
    encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks,
                                 special_tokens={})
    return ChunkTable(lambda chunk: np.array(encoding.encode_ordinary(chunk), "<u4").tobytes())


def _token_ids(vocabulary: Vocabulary, text: str, end: int) -> np.ndarray:
    chunks = _chunks(vocabulary)
    parts, special = ordinary_parts(vocabulary, text)
    found = []
    for part, after in zip(parts, [*special, end]):
        found += [*chunks.of(part), after.to_bytes(4, "little")]
    return np.frombuffer(b"".join(found), "<u4")


class Sequences:
    """Fills sequences of ``length`` tokens with pieces of documents, in the order given."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.waiting: list[tuple[int, int, np.ndarray, int]] = []
        self.tokens = 0

    def add(self, document, ids: np.ndarray) -> Iterator[tuple]:
        """Takes a document's ids; gives the pieces of each sequence that is now full."""
        start = 0
        while start < len(ids):
            piece = ids[start:start + self.length - self.tokens]
            self.waiting.append((document, start, piece, len(ids)))
            start, self.tokens = start + len(piece), self.tokens + len(piece)
            if self.tokens == self.length:
                yield from self._close(self.length)

    def finish(self) -> Iterator[tuple]:
        """Gives the rest in sequences whose lengths are powers of two, which need no padding."""
        while self.tokens:
            yield from self._close(1 << (self.tokens.bit_length() - 1))

    def _close(self, length: int) -> Iterator[tuple]:
        offset, rest = 0, []
        for document, start, ids, total in self.waiting:
            taken = ids[:length - offset]
            if len(taken):
                yield document, start, taken.tobytes(), total, self.next_id, offset
            if len(taken) < len(ids):
                rest.append((document, start + len(taken), ids[len(taken):], total))
            offset += len(taken)
        self.waiting, self.tokens, self.next_id = rest, self.tokens - length, self.next_id + 1


def pack(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text",
         length: int = 2048, end: int = 1) -> DataFrame:
    """Packs whole texts, each followed by the id ``end``, into sequences of at most ``length`` tokens.

    One row per piece: the ``key`` column, ``start`` (the document's tokens
    before it), ``token_bytes`` (its ids as little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    All sequences are full but the last few of each partition, whose lengths
    are powers of two.  A null or empty text is the end id alone; repeated
    rows are documents of their own.  Other columns are left out.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    highest = max([end, *vocabulary.ranks.values(), *vocabulary.special.values()])
    stored = "<u2" if highest < 1 << 16 else "<u4"

    @F.arrow_udf("struct<ids: binary, place: bigint>")
    def tokenize(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            ids = [_token_ids(shared.value, t.as_py(), end) for t in batch]
            yield pa.StructArray.from_arrays([pa.array([x.astype(stored).tobytes() for x in ids], pa.binary()),
                                              pa.array(curve_keys(ids), pa.int64())], ["ids", "place"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences(length, TaskContext.get().partitionId() << 33)
        kinds = []

        def rows(pieces: Iterator[tuple]) -> pa.RecordBatch:
            columns = zip(*pieces) if (pieces := [*pieces]) else [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.binary(), *[pa.int64()] * 3]
            yield rows(piece for document, ids in zip(*map(pa.Array.to_pylist, batch.columns))
                       for piece in sequences.add(document, np.frombuffer(ids, stored).astype("<u4")))
        if kinds:
            yield rows(sequences.finish())

    schema = (T.StructType().add(key, docs.schema[key].dataType).add("start", "long").add("token_bytes", "binary")
              .add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long"))

    # Saved, because sorting by ranges reads its input twice.
    tokens = fresh_dir(spark, "tokens")
    (docs.select(F.col(key), tokenize(F.coalesce(F.col(text), F.lit(""))).alias("made"))
     .select(key, "made.ids", "made.place", F.monotonically_increasing_id().alias("row"))
     .write.option("compression", "zstd").parquet(tokens))
    return (spark.read.parquet(tokens)
            .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "place", key, "row")
            .sortWithinPartitions("place", key, "row")
            .select(key, "ids").mapInArrow(fill, schema))
