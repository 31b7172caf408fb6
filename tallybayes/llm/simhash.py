"""Near copies by SimHash fingerprints, found around the words of a covering code.

Fingerprints that differ in at most ``d`` of 64 bits differ in at most one bit
of some block, if there are ``d // 2 + 1`` blocks.  On a block of ``2**r - 1``
bits, the Hamming code covers every value within one bit, so the values are
dealt to its code words as anchors: each value is at home at its nearest anchor
and visits all anchors within two bits (covering radius plus threshold).  Two
values that differ in one bit then meet at the home of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir
from .components import components

SEED = 42
SLICE = 1 << 16


def fingerprint(text: str, words: int = 3) -> int:
    """The signed 64-bit fingerprint of a text's shingles, repeats included.

    Words are split at ASCII white space and A-Z are lower-cased.  A text with
    fewer words is one shingle; without words the fingerprint is zero.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    counts, n = np.zeros(64, np.int64), max(1, len(found) - words + 1)
    for start in range(0, n, SLICE):
        shingles = zip(*(found[start + i:min(n, start + SLICE) + i] for i in range(min(words, len(found)))))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", words: int = 3,
                     column: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint (``bigint``) of each whole text; null counts as empty."""

    @F.arrow_udf("bigint")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([fingerprint(t.as_py(), words) for t in batch], pa.int64())

    return docs.withColumn(column, of(F.coalesce(F.col(text), F.lit(""))))


def _flipped(value: Column, position: Column) -> Column:
    """The value with the bit at a position from 1 changed; position 0 changes nothing."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (position - 1).cast("int"))
    return F.when(position == 0, value).otherwise(value.bitwiseXOR(bit))


def _anchors(value: Column, r: int) -> tuple[Column, Column]:
    """The nearest Hamming code word of ``2**r - 1`` bits, and all code words within two bits."""
    n = (1 << r) - 1
    syndrome = F.lit(0)  # the position of the bit that differs from a code word
    for bit in range(r):
        mask = sum(1 << (i - 1) for i in range(1, n + 1) if i >> bit & 1)
        syndrome = syndrome + (F.bit_count(value.bitwiseAND(F.lit(mask))) % 2) * (1 << bit)
    home = _flipped(value, syndrome)
    # Two changes lead to a code word if their positions combine to the syndrome.
    pairs = F.transform(F.filter(F.sequence(F.lit(1), F.lit(n)), lambda i: i < i.bitwiseXOR(syndrome)),
                        lambda i: _flipped(_flipped(value, i), i.bitwiseXOR(syndrome)))
    return home, F.when(syndrome == 0, F.array(home)).otherwise(F.concat(F.array(home), pairs))


def links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in the one column that differ in 1 to ``distance`` bits."""
    if not 0 <= distance <= 7:
        raise ValueError("the distance must be between 0 and 7")
    blocks = distance // 2 + 1
    width = 64 // blocks
    r = (width + 1).bit_length() - 1
    # A fingerprint becomes dozens of rows, so the small table is spread over a fixed number of tasks first (by another
    # hash than ``distinct`` uses, or Spark would see no need to), and no side of the join is sent to all tasks.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = fingerprints.toDF("f").distinct().repartition(tasks, F.xxhash64("f"))
    block = F.explode(F.array([
        F.struct(F.lit(b).alias("block"),
                 F.shiftrightunsigned("f", b * width).bitwiseAND(F.lit((1 << ((1 << r) - 1)) - 1)).alias("value"))
        for b in range(blocks)]))
    home, near = _anchors(F.col("value"), r)
    dealt = (values.select("f", block.alias("x")).select("f", "x.*")
             .select("f", "block", home.alias("home"), near.alias("near")))
    visits = dealt.select(F.col("f").alias("g"), "block", F.explode("near").alias("anchor"))
    at_home = dealt.select("f", "block", F.col("home").alias("anchor"))
    return (at_home.join(visits.hint("merge"), ["block", "anchor"])
            .where((F.col("f") != F.col("g")) & (F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= distance))
            .select(F.least("f", "g").alias("a"), F.greatest("f", "g").alias("b")).distinct())


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                distance: int = 2) -> DataFrame:
    """``key, fingerprint, component_id`` for every row: the group of near copies that it belongs to.

    Fingerprints link at ``distance`` or fewer differing bits; a group is what
    links reach, named by its smallest key.  Texts without words have the
    fingerprint zero and link like any other.  Rows with a null key keep a
    group, named by its smallest other key or null.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "fingerprints")
    with_fingerprint(docs.select(key, text), text, words).select(key, "fingerprint").write.parquet(path)
    marked = spark.read.parquet(path)
    first = marked.groupBy("fingerprint").agg(F.min(key).alias("first"))
    grouped = components(links(marked.select("fingerprint"), distance))
    # Few fingerprints are in a group of several; the others are groups of their own.
    named = (first.join(grouped, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(key, "fingerprint", "component_id")
