"""Telling a lasting rise of unseen terms from chance, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallybayes.functions.ratios import ratio

# A day's surplus counts above half a standard deviation.  Normally distributed surpluses pass the limit by chance about
# once in 19,000 days.
SLACK = 0.5
LIMIT = 8.0


def rising_unseen_terms(messages: DataFrame, reference_days: int) -> DataFrame:
    """``day, n_messages, n_tokens, n_unseen, unseen_rate, evidence, changed`` from ``day, n_tokens, n_unseen`` of
    every message.

    The first ``reference_days`` days with messages give the usual rate of
    unseen terms and how much single messages stray from it.  After them, each
    day's surplus in standard deviations, less a slack, is added to
    ``evidence``, which never falls below 0 (a CUSUM test).  ``changed`` says
    whether it is above the limit.  Messages without a day are left out.
    ``evidence`` is 0 in the reference days, and always if these don't vary.
    """
    squares = [F.sum(F.col(a).cast("double") * F.col(b)).alias(name) for name, a, b in
               (("tt", "n_tokens", "n_tokens"), ("tu", "n_tokens", "n_unseen"), ("uu", "n_unseen", "n_unseen"))]
    # From here on there is one row per calendar day, few enough for one task.
    days = (messages.where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.sum("n_tokens").alias("n_tokens"),
                 F.sum("n_unseen").alias("n_unseen"), *squares)
            .withColumn("usual", F.row_number().over(Window.orderBy("day")) <= reference_days))
    over_usual = lambda name: F.sum(F.when(F.col("usual"), F.col(name))).over(Window.partitionBy())
    rate = ratio(over_usual("n_unseen"), over_usual("n_tokens"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    variance = (over_usual("uu") - 2 * F.col("rate") * over_usual("tu")
                + F.col("rate") * F.col("rate") * over_usual("tt")) / over_usual("n_messages")
    surplus = (F.col("n_unseen") - F.col("rate") * F.col("n_tokens")) / F.sqrt(F.col("variance") * F.col("n_messages"))
    counted = ~F.col("usual") & (F.col("variance") > 1e-9)
    return (days.withColumn("rate", rate).withColumn("variance", variance)
            .withColumn("total", F.sum(F.when(counted, surplus - SLACK).otherwise(0.0)).over(so_far))
            .withColumn("evidence", F.col("total") - F.least(F.lit(0.0), F.min("total").over(so_far)))
            .select("day", "n_messages", "n_tokens", "n_unseen", ratio(F.col("n_unseen"), F.col("n_tokens")).alias("unseen_rate"),
                    "evidence", (F.col("evidence") > LIMIT).alias("changed")))
