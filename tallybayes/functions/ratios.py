"""Ratios that are NULL, not NaN or an error, when undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def precision_recall_f1(tp: Column, fn: Column, fp: Column) -> tuple[Column, Column, Column]:
    """One-vs-rest precision, recall and F1; each NULL where its denominator is 0."""
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    f1 = ratio(F.lit(2.0) * precision * recall, precision + recall)
    return precision, recall, f1
