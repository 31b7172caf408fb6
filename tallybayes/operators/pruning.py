"""Smaller models that keep only the terms which tell most about a document's class.

Terms are ranked once per model.  Every smaller model keeps the first ones of
that ranking, so documents meet the terms once for all sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.operators.model import Model, class_stats, information
from tallybayes.operators.sampling import rank_within
from tallybayes.operators.scoring import classify_sizes


def ranked_terms(model: Model, holders: Model, percents: list[int]) -> DataFrame:
    """``group..., term, percent, counts``: the smallest of ``percents`` at which a term stays, and its class counts.

    A model of ``V`` terms keeps ``ceil(percent * V / 100)`` of them: those
    with the most information (to 10 decimals), then the first in byte order.
    ``holders`` counts the documents that hold each term.  ``percent`` is null
    for terms that no size keeps.
    """
    g = list(model.group)
    order = information(holders).select(*g, "term", (0.0 - F.round("information", 10)).alias("order"))
    stays = lambda p: 100 * (F.col("rank") - 1) < p * F.col("_group_size")
    least = F.array_min(F.array(*(F.when(stays(p), F.lit(p)) for p in percents)))
    ranked = rank_within(order, g, ["order", "term"]).select(*g, "term", least.alias("percent"))
    counts = model.term_counts.groupBy(*g, "term").agg(F.collect_list(F.struct("label", "n")).alias("counts"))
    return ranked.join(counts, [*g, "term"])


def pruned_models(terms: DataFrame, model: Model, percents: list[int]) -> Model:
    """The models of all sizes at once, grouped by ``percent`` too; document counts stay as they are."""
    sizes = F.array(*map(F.lit, percents))
    staying = F.explode(F.filter(sizes, lambda p: p >= F.col("percent"))).alias("percent")
    return Model(model.class_counts.withColumn("percent", F.explode(sizes)),
                 terms.select(*model.group, "term", "counts", staying).select("*", F.inline("counts")).drop("counts"),
                 (*model.group, "percent"))


def classify_by_size(docs: DataFrame, terms: DataFrame, models: Model, key: list[str], percents: list[int]) -> DataFrame:
    """``key..., group..., percent, predicted``: the best class of every document under each size of the model.

    Terms that a size drops are dropped from the documents too; empty tokens
    and those that the full model never saw stay and are scored as unseen.
    """
    group = tuple(g for g in models.group if g != "percent")
    never = F.lit(max(percents) + 1)
    counts = terms.select(*group, "term", F.coalesce("percent", never).alias("size"), F.inline("counts"))
    sizes = Model(class_stats(models).withColumnRenamed("percent", "size"), counts, group)
    return classify_sizes(docs, sizes, key, percents).withColumnRenamed("size", "percent")
