"""Phrases: neighbouring terms that occur together more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A phrase must be seen this often, and its likelihood ratio must reach the 0.1% point of chi-squared.
LEAST_COUNT = 5
LEAST_RATIO = 10.83


def neighbours(docs: DataFrame, *keys: str) -> DataFrame:
    """``keys..., first, second``: every two neighbouring tokens of a document, unless one is empty."""
    following = F.slice("tokens", 2, F.greatest(F.size("tokens"), F.lit(1)))
    return (docs.select(*keys, F.inline(F.arrays_zip(F.col("tokens").alias("first"), following.alias("second"))))
            .where("first != '' AND second != ''"))


def as_term() -> Column:
    """The term that stands for a phrase.  No single term of a line-by-line text has a line end in it."""
    return F.concat_ws("\n", "first", "second").alias("term")


def find_phrases(pairs: DataFrame) -> DataFrame:
    """``first, second, n, ratio``: the phrases among counted pairs of terms (``first, second, n``).

    ``ratio`` is the log-likelihood ratio of the table that counts pairs with
    and without each of the two terms, against independence.  Pairs that occur
    less often than independent terms would aren't phrases.
    """
    pairs = pairs.groupBy("first", "second").agg(F.sum("n").alias("n"))
    total = pairs.select(F.sum("n").cast("double")).scalar()
    of_first = pairs.groupBy("first").agg(F.sum("n").alias("n_first"))
    of_second = pairs.groupBy("second").agg(F.sum("n").alias("n_second"))
    known = (pairs.where(F.col("n") >= LEAST_COUNT).join(of_first, "first").join(of_second, "second")
             .withColumn("total", total))

    def gain(count: Column, row: Column, column: Column) -> Column:
        return F.when(count > 0, count * F.log(count * F.col("total") / (row * column))).otherwise(0.0)

    n, first, second, every = (F.col(c) for c in ("n", "n_first", "n_second", "total"))
    ratio = 2 * (gain(n, first, second) + gain(first - n, first, every - second) + gain(second - n, every - first, second)
                 + gain(every - first - second + n, every - first, every - second))
    return (known.withColumn("ratio", ratio).where((n * every > first * second) & (F.col("ratio") >= LEAST_RATIO))
            .select("first", "second", "n", "ratio"))


def with_phrases(docs: DataFrame, phrases: DataFrame, key: str) -> DataFrame:
    """Adds to each document's ``tokens`` one for every phrase that occurs in it, and their number as ``n_phrases``."""
    found = (neighbours(docs, key).join(phrases, ["first", "second"], "left_semi").select(key, as_term())
             .groupBy(key).agg(F.collect_list("term").alias("found")))
    found_or_none = F.coalesce("found", F.array().cast("array<string>"))
    return (docs.join(found, key, "left").withColumn("tokens", F.concat("tokens", found_or_none))
            .withColumn("n_phrases", F.size(found_or_none).cast("long")).drop("found"))
