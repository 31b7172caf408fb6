"""Counting tokens without encoding most of the text.

Which strings of a vocabulary encode alone as one token is proven once, before
the job.  A piece of text that is such a string counts as one token; only the
other pieces are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe_tree import TreeEncoder
from .vocabulary import SPLITTER, ChunkTable, Vocabulary, ordinary_parts


def whole_tokens(vocabulary: Vocabulary) -> frozenset[str]:
    """The strings of the vocabulary whose bytes merge into exactly their own token."""
    encoder = TreeEncoder(vocabulary)
    found = set()
    for token, i in vocabulary.ranks.items():
        if encoder.merge(token) == (i,):
            try:
                found.add(token.decode())
            except UnicodeDecodeError:  # a part of a character is no piece of a text
                continue
    return frozenset(found)


@lru_cache(maxsize=1)
def _counts(vocabulary: Vocabulary, whole: frozenset[str]) -> ChunkTable:
    encoder = TreeEncoder(vocabulary)
    return ChunkTable(lambda chunk: sum(1 if piece in whole else len(encoder.encode_piece(piece.encode()))
                                        for piece in SPLITTER.findall(chunk)))


def with_token_count(docs: DataFrame, vocabulary: Vocabulary, text: str = "text",
                     count: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens (``bigint``) of each whole text.

    A special string of the vocabulary counts as one token.  A null or empty
    text has none.  A column that already has the name ``count`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, whole_tokens(vocabulary)))

    @F.arrow_udf("bigint")
    def count_tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, whole = shared.value
        counts = _counts(vocabulary, whole)
        for batch in texts:
            found = []
            for t in batch:
                parts, special = ordinary_parts(vocabulary, t.as_py())
                found.append(len(special) + sum(sum(counts.of(part)) for part in parts))
            yield pa.array(found, pa.int64())

    return docs.withColumn(count, count_tokens(F.coalesce(F.col(text), F.lit(""))))
