"""Turning score margins into probabilities that a prediction is right."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARGIN_DECIMALS = 6


def _rounded(margin: Column | str) -> Column:
    return F.round(margin, MARGIN_DECIMALS)


@dataclass(frozen=True)
class Calibration:
    """A step function of the margin: ``values[i]`` from ``starts[i]`` on, and the first value below them."""

    starts: list[float]
    values: list[float]

    def with_confidence(self, docs: DataFrame, margin: str = "margin", confidence: str = "confidence") -> DataFrame:
        """Adds the probability that belongs to each margin; null without a margin or a calibration."""
        if not self.values:
            return docs.withColumn(confidence, F.lit(None).cast("double"))
        steps = [float("-inf"), *self.starts[1:], float("inf")]
        if len(steps) == 2:
            return docs.withColumn(confidence, F.when(F.col(margin).isNotNull(), self.values[0]))
        placed = Bucketizer(splits=steps, inputCol="_margin", outputCol="_step").transform(
            docs.withColumn("_margin", F.coalesce(_rounded(margin), F.lit(0.0))))
        value = F.get(F.lit(self.values), F.col("_step").cast("int"))
        return placed.withColumn(confidence, F.when(F.col(margin).isNotNull(), value)).drop("_margin", "_step")


def calibrate(judged: DataFrame) -> Calibration:
    """The non-decreasing function of ``margin`` that fits ``hit`` (1 if the prediction was right, else 0) best.

    Rows without a margin don't count.  Equal margins are added up first.  Of n
    rows, the fit has at most about n^(2/3) steps, usually a few hundred.
    """
    points = (judged.where(F.col("margin").isNotNull()).groupBy(_rounded("margin").alias("margin"))
              .agg(F.avg("hit").alias("hit"), F.count(F.lit(1)).cast("double").alias("weight")))
    if points.isEmpty():
        return Calibration([], [])
    fitted = IsotonicRegression(featuresCol="margin", labelCol="hit", weightCol="weight").fit(points)
    starts, values = [], []
    for start, value in zip(fitted.boundaries.tolist(), fitted.predictions.tolist()):
        if not values or value != values[-1]:
            starts.append(start)
            values.append(value)
    return Calibration(starts, values)
