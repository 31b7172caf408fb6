"""Training on labelled and unlabelled documents together, by expectation-maximisation.

The model of the pass before gives every unlabelled document its class
probabilities, and the document then counts for each class by that share.  A
count table may therefore hold fractions; all formulas of the model stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybayes.functions.text import term_rows
from tallybayes.operators import scoring
from tallybayes.operators.model import Model, fit_tokens

# Shares below this can't change a count: even those of 10^12 documents vanish when 1 is added.
LEAST_SHARE = 1e-30


def labelled_model(docs: DataFrame) -> Model:
    """The model of the labelled documents (``label, tokens``) over the vocabulary of all of them.

    Terms of unlabelled documents alone have a count of 0, under any one label.
    """
    known = fit_tokens(docs.where(F.col("label").isNotNull()))
    some_label = known.class_counts.select(F.min("label")).scalar()
    others = (docs.where(F.col("label").isNull()).select(term_rows("tokens")).where(F.col("term") != "").distinct()
              .join(known.term_counts.select("term"), "term", "left_anti"))
    return Model(known.class_counts, known.term_counts.unionByName(
        others.select(some_label.alias("label"), "term", F.lit(0).cast("long").alias("n")).where("label IS NOT NULL")))


def _shares(found: scoring.Scored) -> np.ndarray:
    """Class probabilities of documents by classes; those that can't change a count are 0."""
    if not len(found.labels):
        return np.empty((len(found.lengths), 0))
    ranks = found.ranks()
    parts = np.exp(ranks - ranks.max(axis=1, keepdims=True))
    shares = parts / parts.sum(axis=1, keepdims=True)
    return np.where(shares >= LEAST_SHARE, shares, 0.0)


def class_shares(docs: DataFrame, model: Model, key: str) -> DataFrame:
    """``key, label, share``: each document's class probabilities that can change a count."""
    def listed(found: scoring.Scored) -> list:
        shares = _shares(found)
        doc, label = np.nonzero(shares)
        return [found.named[key].take(pa.array(doc)), found.labels.take(pa.array(label)), pa.array(shares[doc, label])]

    return scoring.score_blocks(docs, model, key, listed, [docs.schema[key], *StructType.fromDDL("label string, share double")])


def shared_counts(docs: DataFrame, model: Model, key: str) -> DataFrame:
    """``label, term, n``: the documents' terms, dealt to the classes by the shares that ``model`` gives them.

    Rows without a term deal out the documents themselves.  Each row sums up
    some documents, so a term may have several per class.
    """
    def dealt(found: scoring.Scored) -> list:
        shares, owner = _shares(found), np.repeat(np.arange(len(found.lengths)), found.lengths)
        labels, terms, sums = [], [], []
        for c in np.flatnonzero(shares.any(axis=0)):
            counted = shares[owner, c] > 0
            n = np.bincount(found.ids[counted], shares[owner[counted], c], len(found.terms))
            used = np.flatnonzero(n)
            terms += [found.terms.take(pa.array(used)), pa.nulls(1, pa.string())]
            sums += [n[used], [shares[:, c].sum()]]
            labels.append(np.full(len(used) + 1, c))
        if not labels:
            return [pa.array([], pa.string()), pa.array([], pa.string()), pa.array([], pa.float64())]
        return [found.labels.take(pa.array(np.concatenate(labels))), pa.concat_arrays(terms), pa.array(np.concatenate(sums))]

    return scoring.score_blocks(docs, model, key, dealt, list(StructType.fromDDL("label string, term string, n double")))


def shared_model(labelled: Model, shared: DataFrame) -> Model:
    """The labelled model plus the ``shared_counts`` of other documents, which should be saved: they are read twice."""
    counts = shared.where("term != ''").select("label", "term", "n")
    classes = shared.where("term IS NULL").select("label", F.col("n").alias("n_docs"))

    def added(counts: DataFrame, more: DataFrame, value: str, *keys: str) -> DataFrame:
        return (counts.withColumn(value, F.col(value).cast("double")).unionByName(more)
                .groupBy(*keys).agg(F.sum(value).alias(value)))

    return Model(added(labelled.class_counts, classes, "n_docs", "label"),
                 added(labelled.term_counts, counts, "n", "label", "term"))
