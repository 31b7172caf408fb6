"""Evaluating predictions against true classes.

Pairs are ``(actual, predicted)`` rows.  One-vs-rest counts for a class ``c``
need only three per-class tallies and the pair total::

    tp = pairs with actual = c and predicted = c
    fn = (pairs with actual = c) - tp
    fp = (pairs with predicted = c) - tp
    tn = total - tp - fn - fp

so all classes are evaluated in one aggregation over the pairs, without
pairing every class with every row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallybayes.functions.ratios import precision_recall_f1, ratio
from tallybayes.session import fresh_dir

METRIC_COLUMNS = ["label", "tp", "fn", "fp", "tn", "precision", "recall", "f1"]


def current_reviews(reviews: DataFrame) -> DataFrame:
    """The current review per document path.

    Repeated rows count once.  The latest ``reviewed_at`` wins; among reviews
    at the same time, the smallest reviewer, then the smallest actual with
    null last.  Returns ``doc_path, actual, reviewed_at, reviewer,
    n_reviews``.  The result does not depend on the order or batching in
    which reviews arrive, so it can be recomputed from any union of batches.
    """
    distinct = reviews.select("doc_path", "actual", "reviewed_at", "reviewer").distinct()
    order = F.struct(
        (-F.unix_micros("reviewed_at")).alias("t"), F.col("reviewer").alias("who"),
        F.col("actual").isNull().alias("undecided"), F.col("actual").alias("actual"),
        F.col("reviewed_at").alias("reviewed_at"))
    return (distinct.groupBy("doc_path")
            .agg(F.min(order).alias("cur"), F.count(F.lit(1)).alias("n_reviews"))
            .select("doc_path", F.col("cur.actual").alias("actual"),
                    F.col("cur.reviewed_at").alias("reviewed_at"),
                    F.col("cur.who").alias("reviewer"), "n_reviews"))


def attach_truth(predictions: DataFrame, current: DataFrame) -> DataFrame:
    """``doc_id, actual, predicted`` for predictions whose path has a decided review.

    ``predictions`` has ``path, doc_id, predicted``.
    """
    decided = current.where(F.col("actual").isNotNull()).select(
        F.col("doc_path").alias("path"), "actual")
    return predictions.join(decided, "path").select("doc_id", "actual", "predicted")


def class_metrics(pairs: DataFrame) -> DataFrame:
    """One-vs-rest ``tp, fn, fp, tn`` with precision, recall and F1 for every label.

    Labels are every value occurring as actual or predicted; comparison is
    exact.  Ratios are NULL where their denominator is 0, so F1 is NULL
    whenever tp is 0.
    """
    p = pairs.select("actual", "predicted").where(
        F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    hit = (F.col("actual") == F.col("predicted")).cast("long")
    tallies = p.select(
        F.explode(F.array(
            F.struct(F.col("actual").alias("label"), F.lit(1).alias("a"),
                     F.lit(0).alias("p"), hit.alias("d")),
            F.struct(F.col("predicted").alias("label"), F.lit(0).alias("a"),
                     F.lit(1).alias("p"), F.lit(0).cast("long").alias("d")))).alias("x"))
    per_label = tallies.groupBy(F.col("x.label").alias("label")).agg(
        F.sum("x.a").cast("long").alias("n_actual"),
        F.sum("x.p").cast("long").alias("n_predicted"),
        F.sum("x.d").cast("long").alias("tp"))
    # One row per label: the total over labels is a small window.
    total = F.sum("n_actual").over(Window.partitionBy())
    counts = per_label.select(
        "label", "tp",
        (F.col("n_actual") - F.col("tp")).alias("fn"),
        (F.col("n_predicted") - F.col("tp")).alias("fp"),
        (total - F.col("n_actual") - F.col("n_predicted") + F.col("tp")).alias("tn"))
    precision, recall, f1 = precision_recall_f1(F.col("tp"), F.col("fn"), F.col("fp"))
    return counts.select("label", "tp", "fn", "fp", F.col("tn").cast("long").alias("tn"),
                         precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def single_class_metrics(pairs: DataFrame, label: str) -> DataFrame:
    """The metrics row of one named class, present even if it occurs in no pair."""
    c = F.lit(label)
    is_a, is_p = (F.col("actual") == c), (F.col("predicted") == c)
    counts = pairs.agg(
        F.count_if(is_a & is_p).alias("tp"),
        F.count_if(is_a & ~is_p).alias("fn"),
        F.count_if(~is_a & is_p).alias("fp"),
        F.count_if(~is_a & ~is_p).alias("tn"))
    precision, recall, f1 = precision_recall_f1(F.col("tp"), F.col("fn"), F.col("fp"))
    return counts.select(c.alias("label"), "tp", "fn", "fp", "tn",
                         precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def f1_intervals(metrics: DataFrame, resamples: int = 20_000, seed: int = 0) -> DataFrame:
    """``label, f1, f1_low, f1_high``: the middle 95% of each label's F1 when its pairs are drawn anew.

    A resample takes as many pairs as there are, with replacement.  F1 depends
    only on how many of them are hits, misses of either kind and others, so
    these three are drawn for each row of ``class_metrics`` and no pair is read.
    An F1 that is null counts as 0.  The seed and the label fix the draws.
    """
    def draw(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            ends = []
            for row in table.itertuples():
                random = np.random.default_rng([seed, zlib.crc32(row.label.encode())])
                n = row.tp + row.fn + row.fp + row.tn
                hits, misses, _ = random.multinomial(n, np.array([row.tp, row.fn + row.fp, row.tn]) / n, resamples).T
                f1 = 2 * hits / np.maximum(2 * hits + misses, 1)
                ends.append(np.quantile(f1, [0.025, 0.975], method="inverted_cdf"))
            low, high = np.array(ends).reshape(-1, 2).T
            yield table[["label", "f1"]].assign(f1_low=low, f1_high=high)

    return metrics.select("label", "tp", "fn", "fp", "tn", "f1").mapInPandas(
        draw, "label string, f1 double, f1_low double, f1_high double")


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """``actual, predicted, n`` for every combination with at least one pair."""
    return pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def accuracy(pairs: DataFrame) -> DataFrame:
    """One row: ``n_pairs, n_correct, accuracy`` (NULL accuracy without pairs)."""
    return pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("actual") == F.col("predicted")).alias("n_correct")
    ).select("n_pairs", "n_correct", ratio(F.col("n_correct"), F.col("n_pairs")).alias("accuracy"))


def with_position(df: DataFrame, order_by: list[str], position: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based global position in ``order_by`` order, without a one-task window.

    Rows are range-partitioned and sorted on the order, and each row takes a
    monotonically increasing id, which encodes its partition and its index
    within the partition.  The numbered rows are saved as a table below the
    checkpoint folder, so every later pass sees the same ids (and the lineage
    is cut); the position is then the index plus the number of rows in
    earlier partitions (one small row per partition).  The order must be total (unique keys) for the result to be
    deterministic.
    """
    spark = df.sparkSession
    n = int(num_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    saved = fresh_dir(spark, "positions")
    (df.repartitionByRange(n, *order_by)
     .sortWithinPartitions(*order_by)
     .withColumn("_rid", F.monotonically_increasing_id())
     .write.parquet(saved))
    ranged = (spark.read.parquet(saved)
              .withColumn("_part", F.shiftright("_rid", 33))
              .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_off"))
    offset_map = offsets.select(F.map_from_entries(F.collect_list(F.struct("_part", "_off")))).scalar()
    pos = F.col("_idx") + F.lit(1) + F.element_at(offset_map, F.col("_part"))
    return ranged.withColumn(position, pos.cast("long")).drop("_rid", "_part", "_idx")


def truth_by_position(positioned: DataFrame, ranges: list[tuple[str, int, int | None]],
                      position: str = "position") -> DataFrame:
    """Add ``actual`` from inclusive position ranges ``(class, lo, hi)``; ``hi=None`` is open.

    The ranges are a short parameter list, so they become one CASE
    expression; a position in no range gets NULL.
    """
    pos = F.col(position)
    actual = F.lit(None).cast("string")
    for label, lo, hi in reversed(ranges):
        cond = pos >= F.lit(lo)
        if hi is not None:
            cond = cond & (pos <= F.lit(hi))
        actual = F.when(cond, F.lit(label)).otherwise(actual)
    return positioned.withColumn("actual", actual)
