"""Approximate statistics for reporting: distinct counts, heavy terms and quantiles.

They never feed the model: ``V`` in scoring is always an exact distinct count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Relative standard deviation of the HyperLogLog++ distinct counts: a 2%
# tolerance is four standard deviations.
DISTINCT_RSD = 0.005
# Binary logarithm of the size of distinct-count sketches that are saved: a relative standard deviation of 0.4%.
SAVED_SKETCH_SIZE = 16
# Accuracy of the quantile sketch: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Error of the frequent-items sketch times the size of its table, and the share of the table that is filled.
SKETCH_ERROR = 3.5
SKETCH_LOAD = 0.75


def approx_distinct_terms(terms: DataFrame) -> DataFrame:
    """One row: ``vocab_size_estimate`` over the ``term`` column."""
    return terms.agg(F.approx_count_distinct("term", DISTINCT_RSD).cast("double")
                     .alias("vocab_size_estimate"))


def approx_distinct_terms_per_class(terms: DataFrame) -> DataFrame:
    """``label, distinct_terms_estimate`` over ``label, term`` rows."""
    return terms.groupBy("label").agg(
        F.approx_count_distinct("term", DISTINCT_RSD).cast("double").alias("distinct_terms_estimate"))


def term_sketches(terms: DataFrame, batch: str) -> DataFrame:
    """``batch, n_tokens, sketch``: a distinct-count sketch of each batch's terms, to be saved and merged later."""
    return terms.groupBy(batch).agg(F.count("term").alias("n_tokens"),
                                    F.hll_sketch_agg("term", SAVED_SKETCH_SIZE).alias("sketch"))


def merged_sketches(sketched: DataFrame, batch: str) -> DataFrame:
    """One row per batch from several rows of ``term_sketches``."""
    return sketched.groupBy(batch).agg(F.sum("n_tokens").alias("n_tokens"), F.hll_union_agg("sketch").alias("sketch"))


def growth(sketched: DataFrame, batch: str) -> DataFrame:
    """``batch, n_tokens, batch_terms_estimate, total_terms_estimate``: distinct terms in each batch, and up to it.

    Only sketches are read, one row per batch.
    """
    so_far = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    return sketched.select(batch, "n_tokens", F.hll_sketch_estimate("sketch").alias("batch_terms_estimate"),
                           F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("total_terms_estimate"))


def heavy_terms(terms: DataFrame, phi: float, eps: float) -> DataFrame:
    """Terms holding at least ``phi`` of all rows of ``term``: ``term, share_estimate``.

    One pass with a sketch of frequent items per task, and the sketches merge.
    A sketch has a fixed number of counters, however many terms there are; its
    counts exceed the true ones by at most ``SKETCH_ERROR / counters`` of all
    rows.  So every term at or above ``phi`` is kept, none below ``phi - eps``
    is, and each estimate is within ``eps``.
    """
    if not 2 * eps <= phi <= 1:
        raise ValueError(f"eps = {eps} must be at most half of phi = {phi}")
    counters = math.ceil(SKETCH_ERROR * SKETCH_LOAD / eps)
    found = terms.agg(F.expr(f"approx_top_k(term, {math.ceil(1 / (phi - eps))}, {counters})").alias("top"),
                      F.count("term").alias("total"))
    share = F.col("count") / F.col("total")
    return (found.select("total", F.inline("top")).where(share >= phi)
            .select(F.col("item").alias("term"), share.alias("share_estimate")))


def approx_quantiles(values: DataFrame, column: str, qs: list[float]) -> DataFrame:
    """``q, <column>_estimate`` rows from one quantile sketch over ``column``."""
    est = values.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, qs, QUANTILE_ACCURACY).alias("est"))
    return (est.select(F.posexplode("est").alias("i", "v"))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
                    F.col("v").alias(f"{column}_estimate")))
