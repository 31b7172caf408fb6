"""Encoding text as byte pair tokens by a tree of joins, and decoding it.

Token sequences form a monoid: two neighbours join into the tokens of their
combined bytes.  Only tokens near the seam can change.  A sequence is the
encoding of its bytes exactly if every two adjacent tokens are the encoding of
theirs, so a join re-encodes a window around the seam and widens it until the
pairs at both of its ends hold.  Pieces are halved until they are known, and a
piece of a million characters needs no quadratic scan.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vocabulary import SPLITTER, ChunkTable, Memory, Vocabulary

Tokens = tuple[int, ...]


class TreeEncoder:
    """Encodes pieces of text, each match of the split pattern separately.

    What it has found out about short pieces and pairs of tokens is kept in ``memory``.
    """

    SHORT = 12
    PIECE_BYTES, PAIR_BYTES = 260, 230

    def __init__(self, vocabulary: Vocabulary, memory: Memory | None = None):
        self.ranks = vocabulary.ranks
        self.bytes_of = {i: token for token, i in self.ranks.items()}
        self.memory = memory or Memory()
        self.known: dict[bytes, Tokens] = self.memory.table()
        self.pairs: dict[tuple[int, int], bool] = self.memory.table()
        self.made_of: dict[int, Tokens] = {}

    def merge(self, piece: bytes, below: float = math.inf) -> Tokens:
        """Encodes by merging the adjacent pair of the lowest rank, leftmost first, until none is left.

        Only pairs of a rank under ``below`` are merged.
        """
        ranks = self.ranks
        parts: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap = [(ranks[pair], i, pair) for i in range(len(parts) - 1)
                if (pair := piece[i:i + 2]) in ranks]
        heapq.heapify(heap)
        while heap and heap[0][0] < below:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j], after[i] = pair, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
                if (new := pair + parts[after[i]]) in ranks:
                    heapq.heappush(heap, (ranks[new], i, new))
            if before[i] >= 0 and (new := parts[before[i]] + pair) in ranks:
                heapq.heappush(heap, (ranks[new], before[i], new))
        return tuple(ranks[p] for p in parts if p is not None)

    def halves(self, token: int) -> Tokens:
        """The two tokens whose merge makes a token."""
        found = self.made_of.get(token)
        if found is None:
            found = self.made_of[token] = self.merge(self.bytes_of[token], below=token)
        return found

    def holds(self, left: int, right: int) -> bool:
        """Whether two adjacent tokens are the encoding of their bytes.

        Merges happen in the order of ranks.  Going back in time, the token
        made last is taken apart, and the parts at the seam must never have
        merged with each other before one of them merged on its own side.
        """
        found = self.pairs.get((left, right))
        if found is not None:
            return found
        seam, ranks, bytes_of = (left, right), self.ranks, self.bytes_of
        left_ends = right_ends = math.inf
        while True:
            across = ranks.get(bytes_of[left] + bytes_of[right])
            if across is not None and across < left_ends and across <= right_ends:
                found = False
                break
            singles = len(bytes_of[left]) == 1, len(bytes_of[right]) == 1
            if all(singles):
                found = True
                break
            if singles[1] or not singles[0] and left > right:
                left_ends, left = left, self.halves(left)[1]
            else:
                right_ends, right = right, self.halves(right)[0]
        self.memory.take(self.PAIR_BYTES)
        self.pairs[seam] = found
        return found

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """The tokens of the combined bytes of two encodings."""
        if not left or not right or self.holds(left[-1], right[0]):
            return left + right
        i = j = 1
        while True:
            window = self.window(b"".join(map(self.bytes_of.__getitem__, left[-i:] + right[:j])))
            left_holds = i >= len(left) or self.holds(left[-i - 1], window[0])
            right_holds = j >= len(right) or self.holds(window[-1], right[j])
            if left_holds and right_holds:
                return left[:max(0, len(left) - i)] + window + right[j:]
            i, j = i if left_holds else 2 * i, j if right_holds else 2 * j

    def window(self, piece: bytes) -> Tokens:
        return self.known.get(piece) or self.remember(piece, self.merge(piece))

    def remember(self, piece: bytes, tokens: Tokens) -> Tokens:
        if len(piece) <= self.SHORT:
            self.memory.take(self.PIECE_BYTES)
            self.known[piece] = tokens
        return tokens

    def encode_piece(self, piece: bytes) -> Tokens:
        """The tokens of one piece: its halves are encoded and joined."""
        if (rank := self.ranks.get(piece)) is not None:
            return (rank,)
        if (found := self.known.get(piece)) is not None:
            return found
        middle = len(piece) // 2
        if not middle:
            return ()
        return self.remember(piece, self.join(self.encode_piece(piece[:middle]), self.encode_piece(piece[middle:])))

    def encode(self, text: str) -> bytes:
        """The ids of a text, as the bytes of 32-bit integers."""
        ids = array("i")
        for piece in SPLITTER.findall(text):
            ids.extend(self.encode_piece(piece.encode()))
        return ids.tobytes()


@lru_cache(maxsize=1)
def _chunks(vocabulary: Vocabulary) -> ChunkTable:
    memory = Memory()
    return ChunkTable(TreeEncoder(vocabulary, memory).encode, memory)


def _encoded(texts: pa.Array, chunks: ChunkTable) -> tuple[pa.ListArray, list[bytes]]:
    """The token ids of each text, as lists and as the bytes of 32-bit integers."""
    encoded = [b"".join(chunks.of(t.as_py())) for t in texts]
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    ids = pa.array(np.frombuffer(b"".join(encoded), np.int32))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids), encoded


def _decoded(ids: np.ndarray, token_bytes: list[bytes]) -> bytes:
    return b"".join(map(token_bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _token_bytes(vocabulary: Vocabulary) -> list[bytes]:
    found = [b""] * (1 + max([*vocabulary.ranks.values(), *vocabulary.special.values()], default=0))
    for token, i in vocabulary.ranks.items():
        found[i] = token
    for text, i in vocabulary.special.items():
        found[i] = text.encode()
    return found


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary, text: str = "text",
                   ids: str = "token_ids") -> DataFrame:
    """Adds the token ids (``array<int>``) of each whole text; special strings are ordinary text.

    A null or empty text has no tokens.  A column that already has the name
    ``ids`` is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = _chunks(shared.value)
        for batch in texts:
            yield _encoded(batch, chunks)[0]

    return docs.withColumn(ids, encode(F.coalesce(F.col(text), F.lit(""))))


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary, text: str = "text",
                    tokens: str = "tokens") -> DataFrame:
    """Adds ``tokens``: the token ``ids`` of each whole text and the bytes they are ``decoded`` to.

    Both come from one Python worker per task, which holds the vocabulary
    once.  Null and empty texts, and clashing names, are as in ``with_token_ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks, token_bytes = _chunks(shared.value), _token_bytes(shared.value)
        for batch in texts:
            ids, encoded = _encoded(batch, chunks)
            decoded = pa.array([_decoded(np.frombuffer(x, np.int32), token_bytes) for x in encoded], pa.binary())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return docs.withColumn(tokens, both(F.coalesce(F.col(text), F.lit(""))))


def with_decoded(tokens: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids",
                 decoded: str = "decoded") -> DataFrame:
    """Adds the bytes (``binary``) that token ids stand for.

    Null for null ids; an id outside the vocabulary fails the job.  A column
    that already has the name ``decoded`` is replaced.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = _token_bytes(shared.value)
        for batch in lists:
            yield pa.array([None if x.values is None else _decoded(x.values.to_numpy(), token_bytes)
                            for x in batch], pa.binary())

    return tokens.withColumn(decoded, decode(F.col(ids)))
