"""Per-class sampling and splitting with exact per-class sizes.

A class may hold a large share of all documents, so ranks within a class are
not computed with a window partitioned by class (that would sort the whole
class in one task).  Instead rows get a global position in (class, random key)
order, which range partitioning spreads over many tasks, and a row's rank in
its class is its position minus the position where the class starts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.operators.evaluation import with_position


def random_key(seed: int, *cols: str) -> Column:
    """A pseudo-random sort key that depends only on ``seed`` and the row's values."""
    return F.xxhash64(F.lit(seed), *cols)


def rank_within(df: DataFrame, group: list[str], order: list[str], rank: str = "rank") -> DataFrame:
    """Add the 1-based rank of each row within its group, in ``order`` (must be total)."""
    positioned = with_position(df, [*group, *order], "_pos")
    starts = positioned.groupBy(*group).agg(F.min("_pos").alias("_start"),
                                            F.count(F.lit(1)).alias("_group_size"))
    return (positioned.join(starts, group)
            .withColumn(rank, (F.col("_pos") - F.col("_start") + 1).cast("long"))
            .drop("_pos", "_start"))


def ceil_share(share: float, n: Column) -> Column:
    """``ceil(share * n)`` in exact decimal arithmetic."""
    return F.ceil(F.lit(Decimal(str(share))) * n.cast("decimal(15,0)")).cast("long")


def floor_share(share: float, n: Column) -> Column:
    """``floor(share * n)`` in exact decimal arithmetic."""
    return F.floor(F.lit(Decimal(str(share))) * n.cast("decimal(15,0)")).cast("long")


def stratified_sample(docs: DataFrame, fraction: float, seed: int = 42,
                      key: str = "path", label: str = "label") -> DataFrame:
    """Exactly ``ceil(fraction * n)`` random documents of each class of ``n`` documents."""
    ranked = rank_within(docs.withColumn("_u", random_key(seed, key)), [label], ["_u", key])
    return (ranked.where(F.col("rank") <= ceil_share(fraction, F.col("_group_size")))
            .drop("_u", "rank", "_group_size"))


def holdout_split(docs: DataFrame, validation: float = 0.2, seed: int = 42,
                  key: str = "path", label: str = "label") -> DataFrame:
    """Add ``side``: exactly ``floor(validation * n)`` of each class go to 'validation', the rest to 'fit'."""
    ranked = rank_within(docs.withColumn("_u", random_key(seed, key)), [label], ["_u", key])
    side = F.when(F.col("rank") <= floor_share(validation, F.col("_group_size")),
                  F.lit("validation")).otherwise(F.lit("fit"))
    return ranked.withColumn("side", side).drop("_u", "rank", "_group_size")


def assign_folds(docs: DataFrame, k: int = 5, order: str = "path") -> DataFrame:
    """Add ``rank``, the 1-based position in ``order``, and ``fold = (rank - 1) mod k``.

    ``rank`` is unique, so it also serves as a compact document key.
    """
    positioned = with_position(docs, [order], "rank")
    return positioned.withColumn("fold", ((F.col("rank") - 1) % k).cast("int"))
