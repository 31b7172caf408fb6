"""Multinomial Naive Bayes model statistics.

The model is two tables, the state a training run saves:

* ``class_counts(label, n_docs)``: ``N_c``, training documents per class;
* ``term_counts(label, term, n)``: ``n(c, t)``, occurrences of term ``t`` in
  the training documents of class ``c`` (occurrences, not documents).

Everything else is derived from them: ``N`` (all documents), ``T_c`` (the
class's token total), ``V`` (distinct terms over all classes),

* ``log_prior(c) = ln(N_c / N)`` (not smoothed),
* ``log_likelihood(c, t) = ln((n(c,t) + alpha) / (T_c + alpha * V))``,
* ``log_unseen(c) = ln(alpha / (T_c + alpha * V))``, the weight of a term the
  class never saw, vocabulary terms and unknown terms alike.

``alpha = 1`` is add-one smoothing.  Per-model constants such as ``N`` and
``V`` are one-row aggregates attached as scalar subqueries, never joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from tallybayes.functions.text import tokens as token_expr
from tallybayes.functions.text import term_rows, term_rows_with_position, with_line_tokens

# Tokens that a task counts at a time.
TOKENS_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class Model:
    """A trained model: the two count tables it is saved as.

    ``group`` names columns that both tables carry when they hold several
    models at once (one per cross-validation fold, say); every statistic is
    then computed per group, and a document is scored by the model of its
    own group.
    """

    class_counts: DataFrame
    term_counts: DataFrame
    group: tuple[str, ...] = ()


def tokenized(docs: DataFrame, mode: str = "lines", text_col: str = "text") -> DataFrame:
    """Add ``tokens`` to every document (an empty array for null text)."""
    if mode == "lines":
        return with_line_tokens(docs, text_col)
    return docs.withColumn("tokens", token_expr(text_col, mode))


def explode_terms(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per token occurrence: ``keys..., pos, term`` with 1-based ``pos``.

    Documents without tokens give no rows.
    """
    return docs.select(*keys, term_rows_with_position("tokens"))


def class_doc_counts(docs: DataFrame) -> DataFrame:
    """``N_c``: one row per label with ``n_docs``.  Expects one row per document."""
    return docs.where(F.col("label").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_docs"))


def partial_term_counts(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., term, n`` from tokenised documents, for a sum by keys and term; empty-string terms are dropped.

    A task counts the tokens of many documents at a time, so no row stands for
    a single token.
    """
    counts = StructType([*(docs.schema[k] for k in keys), StructField("term", StringType()), StructField("n", LongType())])
    return docs.select(*keys, "tokens").mapInArrow(_counted(keys), counts).where(F.col("term") != "")


def _counted(keys: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from documents (``keys..., tokens``) to the counts of their terms by keys."""
    def counts(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        docs = pa.Table.from_batches(held).combine_chunks()
        group = np.zeros(docs.num_rows, np.int64)
        for key in keys:
            codes = docs[key].combine_chunks().dictionary_encode("encode")
            group = np.unique(group * len(codes.dictionary) + codes.indices.to_numpy(), return_inverse=True)[1]
        firsts = np.unique(group, return_index=True)[1]
        terms = pa.concat_arrays([b["tokens"].flatten() for b in held]).dictionary_encode("encode")
        lengths = np.concatenate([b["tokens"].value_lengths().fill_null(0).to_numpy() for b in held])
        pairs, n = np.unique(terms.indices.to_numpy().astype(np.int64) * len(firsts) + np.repeat(group, lengths), return_counts=True)
        named = docs.select(keys).take(pa.array(firsts[pairs % len(firsts)])).combine_chunks()
        return pa.RecordBatch.from_arrays([*(named[k].combine_chunks() for k in keys), terms.dictionary.take(pa.array(pairs // len(firsts))),
                                           pa.array(n, pa.int64())], names=[*keys, "term", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_tokens = [], 0
        for batch in batches:
            if len(tokens := batch["tokens"].flatten()):
                held.append(batch)
                n_tokens += len(tokens)
            if n_tokens >= TOKENS_AT_ONCE:
                yield counts(held)
                held, n_tokens = [], 0
        if held:
            yield counts(held)

    return count


def class_term_counts(docs: DataFrame) -> DataFrame:
    """``n(c, t)`` from tokenised documents; empty-string terms are dropped.

    Each task ships one row per (label, term) it saw rather than one per
    occurrence; a very frequent term or a very large class does not load one
    reducer.
    """
    return (partial_term_counts(docs.where(F.col("label").isNotNull()), ["label"])
            .groupBy("label", "term").agg(F.sum("n").alias("n")))


def fit(docs: DataFrame, mode: str = "lines") -> Model:
    """Train on documents ``(label, text)``, one row per document."""
    tok = tokenized(docs.select("label", "text"), mode)
    return Model(class_doc_counts(tok), class_term_counts(tok))


def fit_tokens(docs: DataFrame) -> Model:
    """Train on documents that already carry ``label`` and ``tokens``."""
    return Model(class_doc_counts(docs), class_term_counts(docs))


def vocabulary(model: Model) -> DataFrame:
    """Distinct terms over all classes."""
    return model.term_counts.select("term").distinct()


def vocabulary_size(model: Model) -> DataFrame:
    """One row: ``vocab_size``, the exact ``V``."""
    return model.term_counts.agg(F.count_distinct("term").alias("vocab_size"))


def vocabulary_size_value(model: Model):
    """``V`` as a scalar-subquery column."""
    return model.term_counts.select(F.count_distinct("term")).scalar()


def class_stats(model: Model) -> DataFrame:
    """One row per class: ``group..., label, n_docs, n_tokens, vocab_size, log_prior``.

    ``N`` is a sum over the class rows of a group (one row per class, a
    small window) and ``V`` a distinct count per group, attached as a scalar
    subquery when there is a single model.
    """
    g = list(model.group)
    totals = model.term_counts.groupBy(*g, "label").agg(F.sum("n").alias("n_tokens"))
    classes = (model.class_counts.join(totals, [*g, "label"], "left")
               .select(*g, "label", "n_docs", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens")))
    if g:
        sizes = model.term_counts.groupBy(*g).agg(F.count_distinct("term").alias("vocab_size"))
        classes = (classes.join(sizes, g, "left")
                   .withColumn("vocab_size", F.coalesce("vocab_size", F.lit(0))))
    else:
        classes = classes.withColumn("vocab_size", vocabulary_size_value(model))
    per_group = Window.partitionBy(*g)
    share = F.col("n_docs") / F.sum("n_docs").over(per_group)
    # A class without documents can't be the source of one.
    return classes.withColumn(
        "log_prior", F.when(F.col("n_docs") == 0, F.lit(float("-inf"))).otherwise(F.log(share)))


def log_unseen_expr(alpha: float, n_tokens="n_tokens", vocab_size="vocab_size"):
    """``ln(alpha / (T_c + alpha * V))``."""
    return F.lit(math.log(alpha)) - F.log(F.col(n_tokens) + F.lit(alpha) * F.col(vocab_size))


def class_table(model: Model, alpha: float = 1.0) -> DataFrame:
    """One row per class: ``group..., label, n_docs, n_tokens, log_prior, log_unseen``."""
    g = list(model.group)
    return class_stats(model).select(*g, "label", "n_docs", "n_tokens", "log_prior",
                                     log_unseen_expr(alpha).alias("log_unseen"))


# The per-class constants travel as one value (an array or map with one
# entry per class), computed once and attached to the rows that need it after
# their last shuffle.  Classes are few next to documents and terms.


def class_list(model: Model, alpha: float = 1.0):
    """All classes with their constants, as one scalar column.

    An array of ``struct(label, log_prior, log_unseen, n_tokens, vocab_size, at)``,
    where ``at`` is the label's place, from 0, among all labels in byte order;
    with a grouped model, a map from the group struct to that array, for
    ``element_at(class_list, struct(group...))``.
    """
    g = list(model.group)
    entry = F.struct("label", "log_prior", "log_unseen", "n_tokens", "vocab_size", "at")
    # A few rows, one per class and group.
    place = F.dense_rank().over(Window.orderBy(F.col("label").asc_nulls_last())) - 1
    table = class_stats(model).withColumn("log_unseen", log_unseen_expr(alpha)).withColumn("at", place)
    if g:
        per = table.groupBy(*g).agg(F.collect_list(entry).alias("classes"))
        value = per.select(F.map_from_entries(F.collect_list(
            F.struct(F.struct(*g).alias("k"), "classes")))).scalar()
    else:
        value = table.select(F.collect_list(entry)).scalar()
    return value


def class_constant_map(model: Model, field: str, alpha: float = 1.0):
    """One class constant (``log_prior``, ``log_unseen``, ...) as a label-keyed map column."""
    return class_table(model, alpha).select(
        F.map_from_entries(F.collect_list(F.struct("label", field)))).scalar()


def term_likelihoods(model: Model, alpha: float = 1.0) -> DataFrame:
    """Dense likelihoods: one row per (class, vocabulary term), ``V`` rows per class.

    ``label, term, n, log_likelihood``; absent counts are 0.  The dense table
    is for inspecting a model; scoring joins the sparse counts.  The
    class side is a bounded list attached to each vocabulary term as an
    array and exploded, so no join pairs the two sides.
    """
    classes = class_list(model, alpha)
    per_term = model.term_counts.groupBy("term").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("counts"))
    dense = per_term.select("term", "counts", F.explode(classes).alias("c"))
    n = F.coalesce(F.element_at("counts", F.col("c.label")), F.lit(0)).cast("long")
    return dense.select(
        F.col("c.label").alias("label"), "term", n.alias("n"),
        (F.col("c.log_unseen") + F.log((n + F.lit(alpha)) / F.lit(alpha))).alias("log_likelihood"))


def top_terms(model: Model, k: int = 20) -> DataFrame:
    """Each class's ``k`` most frequent terms: ``label, rank, term, n, log_likelihood``.

    Ranked by ``n`` descending, then term in byte order.  The window is
    partitioned by class; a class's terms are sorted once.
    """
    w = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("term").asc())
    unseen = class_constant_map(model, "log_unseen")
    ranked = (model.term_counts.where(F.col("n") > 0)
              .withColumn("rank", F.row_number().over(w).cast("int"))
              .where(F.col("rank") <= k))
    return ranked.select(
        "label", "rank", "term", "n",
        (F.element_at(unseen, F.col("label")) + F.log1p(F.col("n"))).alias("log_likelihood"))


def term_information(docs: DataFrame, class_counts: DataFrame) -> DataFrame:
    """Mutual information, in nats, of a document's class and whether it holds a term.

    ``term, n_docs, information`` from tokenised documents with a ``label``
    and the number of documents per class.
    """
    held = (docs.select("label", term_rows(F.array_distinct("tokens"))).where(F.col("term") != "")
            .groupBy("label", "term").agg(F.count(F.lit(1)).alias("n")))
    return information(Model(class_counts, held))


def information(holders: Model) -> DataFrame:
    """``group..., term, n_docs, information`` from counts of the documents that hold a term, not of occurrences.

    Information is the entropy of holding the term minus the entropy left
    within the classes, where classes without the term have none, so only
    (class, term) pairs that occur are summed.
    """
    def spread(part: Column, whole: Column) -> Column:
        """``whole`` times the entropy of a share ``part / whole``."""
        rest = whole - part
        return -(F.when(part > 0, part * F.log(part / whole)).otherwise(0.0)
                 + F.when(rest > 0, rest * F.log(rest / whole)).otherwise(0.0))

    g = list(holders.group)
    total = F.sum("n_docs").over(Window.partitionBy(*g))
    sizes = holders.class_counts.withColumn("total", total).select(F.map_from_entries(F.collect_list(
        F.struct(F.struct(*g, "label"), F.struct("n_docs", "total"))))).scalar()
    terms = (holders.term_counts.withColumn("size", F.element_at(sizes, F.struct(*g, "label")))
             .withColumn("within", spread(F.col("n"), F.col("size.n_docs")))
             .groupBy(*g, "term").agg(F.sum("n").alias("n_docs"), F.sum("within").alias("within"),
                                      F.max("size.total").alias("total")))
    found = (spread(F.col("n_docs"), F.col("total")) - F.col("within")) / F.col("total")
    return (terms.withColumn("information", found)
            .select(*g, "term", "n_docs", F.when(F.col("information") < 1e-12, 0.0).otherwise(F.col("information"))
                    .alias("information")))


def merge_counts(a: DataFrame, b: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add two count tables key by key; a key missing on one side counts 0."""
    return (a.select(*keys, value).unionByName(b.select(*keys, value))
            .groupBy(*keys).agg(F.sum(value).cast("long").alias(value)))


def merge_models(a: Model, b: Model) -> Model:
    """Merge two models by adding their counts (associative and commutative)."""
    return Model(merge_counts(a.class_counts, b.class_counts, ["label"], "n_docs"),
                 merge_counts(a.term_counts, b.term_counts, ["label", "term"], "n"))


def diff_term_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Term counts that differ: ``label, term, old_n, new_n, change``."""
    both = (old.select("label", "term", F.col("n").alias("old_n"))
            .join(new.select("label", "term", F.col("n").alias("new_n")),
                  ["label", "term"], "full_outer"))
    change = (F.when(F.col("old_n").isNull(), F.lit("added"))
              .when(F.col("new_n").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return (both.where(~F.col("old_n").eqNullSafe(F.col("new_n")))
            .select("label", "term", "old_n", "new_n", change.alias("change")))
