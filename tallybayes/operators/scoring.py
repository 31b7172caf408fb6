"""Scoring documents against a model and choosing the best class.

For a document ``d`` with ``L_d`` tokens (unknown and empty tokens included)
and term frequencies ``tf(d, t)``::

    score(d, c) = log_prior(c) + sum over tokens of log_likelihood(c, t)
                = log_prior(c) + L_d * log_unseen(c)
                  + sum over t with n(c, t) > 0 of tf(d, t) * ln((n(c, t) + alpha) / alpha)

because a term the class never saw weighs ``log_unseen(c)`` whether or not it
is in the vocabulary.  Only the sparse ``term_counts`` rows that share a term
with the document are joined; the rest of the score is a per-class constant.

Plan shape: documents are dealt into blocks of bounded size, whole.  They, the
class constants and one copy of the sparse counts per block meet in a single
shuffle by block.  Counts travel in packets of many at a time, which are
compressed once for all blocks.  A task keeps the
counts of its block's own terms only, however large the model is.  It scores some
documents at a time and gives back what was asked of the scores: the best class,
say, or all of them.  Nothing is a cross join of documents, and no row stands for
a single token.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, StringType, StructField, StructType
from pyspark.sql.window import Window

from tallybayes.functions.text import term_rows
from tallybayes.operators.model import Model, class_constant_map, class_list, class_stats, vocabulary

# A task sums up one block at a time and keeps the numbers of its tokens' terms in memory.
BLOCK_DOCS = 131_072
# Smaller blocks only serve to keep all cores busy; each one costs a copy of the counts.
LEAST_BLOCK_DOCS = 16_384
# Classes whose weights a task holds side by side.
ROW_SUMS = 64
# Tokens whose weights are added up at a time; they should fit into a core's cache.
TOKENS_AT_ONCE = 1024
# Counts that travel in one row.
COUNTS_AT_ONCE = 1 << 19


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def term_frequencies(docs: DataFrame, key: str | list[str]) -> DataFrame:
    """``keys..., term, tf``: one row per distinct token of each document."""
    keys = _keys(key)
    return (docs.select(*keys, term_rows("tokens"))
            .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf")))


def _class_entries(model: Model, alpha: float) -> Column:
    classes = class_list(model, alpha)
    if model.group:
        return F.element_at(classes, F.struct(*model.group))
    return classes


def candidate_classes(docs: DataFrame, model: Model, key: str | list[str],
                      alpha: float = 1.0) -> DataFrame:
    """Every document with every class: ``keys..., doc_len, label, log_prior, log_unseen``.

    ``doc_len`` counts all tokens, empty and unknown ones included.  Each
    document row gets the class list (of its group's model) and explodes it,
    so the frame is built where the document already is, without a shuffle.
    """
    keys = [*_keys(key), *model.group]
    return (docs.select(*keys, F.size("tokens").cast("long").alias("doc_len"),
                        F.explode(_class_entries(model, alpha)).alias("c"))
            .select(*keys, "doc_len", "c.label", "c.log_prior", "c.log_unseen"))


def _block_count(docs: DataFrame, group: tuple[str, ...]) -> Column:
    """How many blocks the documents of each model are dealt into, as a scalar column."""
    models = F.greatest(F.count_distinct(*group), F.lit(1)) if group else F.lit(1)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    sizes = docs.select(F.count(F.lit(1)).alias("n"), models.alias("models"))
    busy = F.least(F.ceil(F.col("n") / F.lit(LEAST_BLOCK_DOCS)), F.lit(2 * cores))
    blocks = F.greatest(F.ceil(F.col("n") / F.lit(BLOCK_DOCS)), busy, F.lit(1)) / F.col("models")
    return sizes.select(F.ceil(blocks).cast("int")).scalar()


@dataclass(frozen=True)
class Scored:
    """Some documents of a block with their scores.

    ``scores`` has an array of documents by classes for each smoothing strength
    or model size.  The classes are in byte order of ``labels``; there are none
    without a model.  ``ids`` are the places in ``terms`` of all tokens, of which
    each document has ``lengths``.
    """

    named: pa.RecordBatch
    labels: pa.Array
    scores: list[np.ndarray]
    terms: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    def ranks(self, i: int = 0) -> np.ndarray:
        """The scores to choose by: unknown ones come last."""
        return np.where(np.isnan(self.scores[i]), -np.inf, self.scores[i])

    def best(self, i: int = 0) -> pa.Array:
        """Each document's class of the highest score, the smallest label of equals; null without classes."""
        if not len(self.labels):
            return pa.nulls(len(self.lengths), pa.string())
        return self.labels.take(pa.array(self.ranks(i).argmax(axis=1)))


def score_blocks(docs: DataFrame, model: Model, key: str | list[str], answer: Callable[[Scored], list], answers: list[StructField],
                 alphas: tuple[float, ...] = (1.0,), sizes: tuple[int, ...] = ()) -> DataFrame:
    """Score whole documents in blocks; ``answer`` turns some of them into the columns ``answers``.

    With ``sizes``, both tables of the model have a column ``size``.  There is
    a row per class for each size, and a term belongs to the models from its
    size on; the others drop it from documents too.
    """
    g, n_blocks = list(model.group), _block_count(docs, model.group)
    keys = list(dict.fromkeys([*_keys(key), *g]))
    place = [*g, "block"]
    every_block = F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block")
    size = F.col("size") if sizes else F.lit(0)
    entry = F.struct("label", size.alias("size"), "log_prior", F.col("n_tokens").cast("double").alias("n_tokens"),
                     F.col("vocab_size").cast("double").alias("vocab_size"))
    stats = model.class_counts if sizes else class_stats(model)
    classes = (stats.groupBy(*g).agg(F.array_sort(F.collect_list(entry)).alias("classes"))
               .select(*g, F.lit(1).alias("part"), "classes", every_block))
    counts = (model.term_counts.where("term IS NOT NULL AND label IS NOT NULL")
              .select(*g, "term", "label", F.col("n").cast("double").alias("n"), size.cast("int").alias("size"))
              .repartition(*g, "term"))
    packet = StructType([*(counts.schema[c] for c in g), StructField("packet", BinaryType())])
    packets = counts.mapInArrow(_packed(g), packet).select("*", F.lit(2).alias("part"), every_block)
    asked = docs.select(*keys, "tokens", F.pmod(F.xxhash64(*keys), n_blocks).cast("int").alias("block"), F.lit(0).alias("part"))
    rows = asked.unionByName(classes, allowMissingColumns=True).unionByName(packets, allowMissingColumns=True)
    # Lists are empty rather than null where they don't apply: null ones slow down the way into Python.
    lists = {f.name: F.coalesce(f.name, F.array().cast(f.dataType)) for f in rows.schema if f.dataType.typeName() == "array"
             and f.name not in keys}
    # A block's documents come before its classes and counts.
    rows = rows.withColumns(lists).repartition(*place).sortWithinPartitions(*place, "part")
    variants = [(a, s) for a in alphas for s in (sizes or (0,))]
    return rows.groupBy(*place).applyInArrow(
        _scored_block(keys, variants, answer, [f.name for f in answers]), StructType(answers))


def _list_of(values: pa.Array) -> pa.Array:
    """One list that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _packed(group: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from counts (``group..., term, label, n, size``) to rows of many counts of one group each.

    A row's ``packet`` lists its terms and labels once, each term with how many
    counts it has, and the counts in the order of the terms with the places of
    their labels.
    """
    def packets(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        parts = (table.select(group).to_pandas().groupby(group, dropna=False, sort=False).indices.values() if group
                 else [np.arange(table.num_rows)])
        for part in parts:
            rows = table.take(pa.array(part)).combine_chunks().to_batches()[0]
            terms, labels = rows["term"].dictionary_encode(), rows["label"].dictionary_encode()
            sizes = np.zeros(len(terms.dictionary), np.int32)
            sizes[terms.indices.to_numpy()] = rows["size"].to_numpy()
            order = pa.array(np.argsort(terms.indices.to_numpy(), kind="stable"))
            lists = {"terms": terms.dictionary, "sizes": pa.array(sizes), "lengths": pa.array(np.bincount(terms.indices.to_numpy())),
                     "labels": labels.dictionary, "ats": labels.indices.take(order), "ns": rows["n"].take(order)}
            packet = pa.RecordBatch.from_arrays([*map(_list_of, lists.values())], names=[*lists])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, packet.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(packet)
            yield pa.RecordBatch.from_arrays([*(rows[g].slice(0, 1) for g in group), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                             names=[*group, "packet"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= COUNTS_AT_ONCE:
                yield from packets(held)
                held = []
        if held:
            yield from packets(held)

    return pack


class _Counts:
    """The counts ``n(c, t)`` of a block's own terms, sorted by term."""

    def __init__(self, terms: pa.Array, names: pa.Array):
        self.terms, self.names, self.found = terms, names, []
        self.sizes = np.zeros(len(terms), np.int32)

    def add(self, packed: pa.Buffer) -> None:
        lists = pa.ipc.open_stream(packed).read_next_batch()
        packet = {name: lists[name].values for name in lists.schema.names}
        row = pc.fill_null(pc.index_in(packet["terms"], self.terms), -1).to_numpy()
        at = pc.fill_null(pc.index_in(packet["labels"], self.names), -1).to_numpy()
        self.sizes[row[row >= 0]] = packet["sizes"].to_numpy()[row >= 0]
        row, at = np.repeat(row, packet["lengths"].to_numpy()), at[packet["ats"].to_numpy()]
        known = (row >= 0) & (at >= 0)
        self.found.append((row[known], at[known], packet["ns"].to_numpy()[known]))

    def sort(self) -> None:
        row, self.at, self.n = map(np.concatenate, zip(*self.found)) if self.found else (np.empty(0, np.int32),) * 3
        self.found = []
        order = np.argsort(row, kind="stable")
        self.at, self.n = self.at[order], self.n[order]
        self.ends = np.cumsum(np.bincount(row, minlength=len(self.terms)))

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The counts of some terms: the place in ``rows``, the class and ``n`` of each."""
        ends = self.ends[rows]
        lengths = ends - np.where(rows > 0, self.ends[rows - 1], 0)
        at = np.arange(lengths.sum()) + np.repeat(ends - np.cumsum(lengths), lengths)
        return np.repeat(np.arange(len(rows)), lengths), self.at[at], self.n[at]


def _scored_block(keys: list[str], variants: list[tuple[float, int]], answer: Callable[[Scored], list],
                  names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from one block, its documents first, to the answers for its documents."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, tokens, classes, packets, counts = [], [], None, [], None
        for batch in batches:
            asked = pc.equal(batch["part"], 0)
            named = batch.select(keys).filter(asked)
            if named.num_rows:
                texts = batch["tokens"].slice(0, named.num_rows)
                docs.append((named, pc.fill_null(texts.value_lengths(), 0).to_numpy()))
                tokens.append(texts.flatten().dictionary_encode())
            if not docs:
                return
            for row in range(named.num_rows, batch.num_rows):
                if batch["part"][row].as_py() == 1:
                    classes = batch["classes"][row].values
                elif classes is not None:
                    if counts is None:
                        tokens = pa.chunked_array(tokens).unify_dictionaries().chunks
                        counts = _Counts(tokens[0].dictionary, classes.field("label").unique())
                    counts.add(batch["packet"][row].as_buffer())
        if counts is None:
            tokens = pa.chunked_array(tokens).unify_dictionaries().chunks
            counts = _Counts(tokens[0].dictionary, pa.array([], pa.string()) if classes is None else classes.field("label").unique())
        counts.sort()
        while docs:
            (named, lengths), ids = docs.pop(), tokens.pop().indices.to_numpy()
            labels, scores = _scores(counts, classes, ids, lengths, variants)
            columns = answer(Scored(named, labels, scores, counts.terms, ids, lengths))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return score


def _scores(counts: _Counts, classes: pa.StructArray | None, ids: np.ndarray, lengths: np.ndarray,
            variants: list[tuple[float, int]]) -> tuple[pa.Array, list[np.ndarray]]:
    """The labels of all classes, and the documents' scores under each smoothing strength and model size."""
    if classes is None or not len(classes):
        return pa.array([], pa.string()), [np.empty((len(lengths), 0))] * len(variants)
    seen = np.zeros(len(counts.terms), np.int32)
    seen[ids] = 1
    rows = np.flatnonzero(seen)
    seen[rows] = np.arange(len(rows))
    ids = seen[ids]
    row, at, n = counts.of(rows)
    found = []
    for alpha, size in variants:
        own = classes.filter(pc.equal(classes.field("size"), size))
        labels = own.field("label")
        prior, n_tokens, vocab = (pc.fill_null(own.field(c), np.nan).to_numpy() for c in ("log_prior", "n_tokens", "vocab_size"))
        dropped = counts.sizes[rows] > size
        kept = lengths - _sums(dropped[:, None].astype(float), ids, lengths)[:, 0] if dropped.any() else lengths
        stays = ~dropped[row]
        matched = np.zeros((len(lengths), len(counts.names)))
        for start in range(0, len(counts.names), ROW_SUMS):
            here = stays & (at >= start) & (at < start + ROW_SUMS)
            weights = np.zeros((len(rows), min(ROW_SUMS, len(counts.names) - start)))
            weights[row[here], at[here] - start] = np.log((n[here] + alpha) / alpha)
            matched[:, start:start + ROW_SUMS] = _sums(weights, ids, lengths)
        places = pc.index_in(labels, counts.names).to_numpy()
        total = n_tokens + alpha * vocab
        unseen = math.log(alpha) - np.log(np.where(total > 0, total, np.nan))
        text = np.where(kept[:, None] == 0, 0.0, kept[:, None] * unseen + matched[:, places])
        found.append(prior + text)
    return labels, found


def _sums(weights: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of the ``weights`` rows of each document's tokens; ``lengths`` deals out the ``ids``."""
    sums = np.zeros((len(lengths), weights.shape[1]))
    owner = np.repeat(np.arange(len(lengths)), lengths)
    for start in range(0, len(ids), TOKENS_AT_ONCE):
        own = owner[start:start + TOKENS_AT_ONCE]
        firsts = np.flatnonzero(np.diff(own, prepend=-1))
        sums[own[firsts]] += np.add.reduceat(weights[ids[start:start + TOKENS_AT_ONCE]], firsts, axis=0)
    return sums


def best_first(score: Column, label: Column) -> Column:
    """A value whose minimum has the highest score, then the smallest label; unknown scores come last."""
    return F.struct((-F.coalesce(score, F.lit(float("-inf")))).alias("neg"), label.alias("label"))


def _fields(docs: DataFrame, keys: list[str], **types: str) -> list[StructField]:
    """The columns of an answer: the documents' keys, then strings and numbers."""
    kinds = {"string": StringType(), "double": DoubleType(), "int": IntegerType()}
    return [*(docs.schema[k] for k in keys), *(StructField(name, kinds[kind]) for name, kind in types.items())]


def score_documents_alphas(docs: DataFrame, model: Model, key: str | list[str],
                           alphas: list[float]) -> DataFrame:
    """Scores under several smoothing strengths at once: ``keys..., group..., alpha, label, score``."""
    keys = [*_keys(key), *model.group]

    def every_score(found: Scored) -> list:
        n_docs, n_classes = len(found.lengths), len(found.labels)
        doc = np.tile(np.repeat(np.arange(n_docs), n_classes), len(alphas))
        label = np.tile(np.arange(n_classes), n_docs * len(alphas))
        scores = np.concatenate([s.ravel() for s in found.scores])
        return [*found.named.take(pa.array(doc)).columns, pa.array(np.repeat(np.array(alphas, float), n_docs * n_classes)),
                found.labels.take(pa.array(label)), pa.array(scores, from_pandas=True)]

    return score_blocks(docs, model, keys, every_score, _fields(docs, keys, alpha="double", label="string", score="double"),
                        tuple(alphas))


def classify_alphas(docs: DataFrame, model: Model, key: str | list[str],
                    alphas: list[float]) -> DataFrame:
    """The best class under each smoothing strength: ``keys..., group..., alpha, predicted``."""
    keys = [*_keys(key), *model.group]
    return score_blocks(docs, model, keys, _best_of_each([float(a) for a in alphas]),
                        _fields(docs, keys, alpha="double", predicted="string"), tuple(alphas))


def classify_sizes(docs: DataFrame, model: Model, key: str | list[str], sizes: list[int]) -> DataFrame:
    """The best class under each size of a model (see ``score_blocks``): ``keys..., group..., size, predicted``."""
    keys = [*_keys(key), *model.group]
    return score_blocks(docs, model, keys, _best_of_each(sizes), _fields(docs, keys, size="int", predicted="string"),
                        sizes=tuple(sizes))


def _best_of_each(variants: list) -> Callable[[Scored], list]:
    """Every document's best class under each of the ``variants``, which come before it."""
    def best(found: Scored) -> list:
        docs = np.tile(np.arange(len(found.lengths)), len(variants))
        kind = pa.float64() if isinstance(variants[0], float) else pa.int32()
        return [*found.named.take(pa.array(docs)).columns, pa.array(np.repeat(variants, len(found.lengths))).cast(kind),
                pa.concat_arrays([found.best(i) for i in range(len(variants))])]

    return best


def score_documents(docs: DataFrame, model: Model, key: str | list[str], alpha: float = 1.0) -> DataFrame:
    """Log joint probability of every document under every class: ``keys..., label, score``.

    ``docs`` has the key columns (and the model's group columns) and
    ``tokens``, one row per document.
    """
    return score_documents_alphas(docs, model, key, [alpha]).drop("alpha")


def classify(docs: DataFrame, model: Model, key: str | list[str], alpha: float = 1.0) -> DataFrame:
    """The best class of every document: ``keys..., group..., predicted``.

    It has the highest score; ties go to the smallest label in byte order.  No
    documents-by-classes rows are formed.
    """
    keys = [*_keys(key), *model.group]
    return score_blocks(docs, model, keys, lambda found: [*found.named.columns, found.best()],
                        _fields(docs, keys, predicted="string"), (alpha,))


def two_best(docs: DataFrame, model: Model, key: str | list[str]) -> DataFrame:
    """``keys..., group..., predicted, runner_up, margin``: the best two classes and how far their scores are apart.

    The last two are null for a model of one class.
    """
    keys = [*_keys(key), *model.group]

    def best_two(found: Scored) -> list:
        if len(found.labels) < 2:
            n = len(found.lengths)
            return [*found.named.columns, found.best(), pa.nulls(n, pa.string()), pa.nulls(n, pa.float64())]
        ranks = found.ranks()
        order = np.argsort(-ranks, axis=1, kind="stable")[:, :2]
        first, second = np.take_along_axis(ranks, order, axis=1).T
        return [*found.named.columns, *(found.labels.take(pa.array(o)) for o in order.T), pa.array(first - second)]

    return score_blocks(docs, model, keys, best_two,
                        _fields(docs, keys, predicted="string", runner_up="string", margin="double"))


def term_contributions(docs: DataFrame, model: Model, key: str, k: int) -> DataFrame:
    """The ``k`` terms of each document that spoke most for its class and against the runner-up.

    ``key, rank, term, tf, contribution, predicted, runner_up``, where a
    contribution is the term's part of the difference of the two scores.
    Unseen terms take part.  Documents without tokens give no rows, and neither
    does a model of one class.
    """
    best = two_best(docs, model, key).where(F.col("runner_up").isNotNull()).drop("margin")
    counts = model.term_counts.groupBy("term").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("counts"))
    unseen = class_constant_map(model, "log_unseen")

    def weight(label: str) -> Column:
        n = F.coalesce(F.element_at("counts", F.col(label)), F.lit(0))
        return F.log1p(n) + F.element_at(unseen, F.col(label))

    terms = (term_frequencies(docs, key).join(best, key).join(counts, "term", "left")
             .withColumn("contribution", F.col("tf") * (weight("predicted") - weight("runner_up"))))
    order = Window.partitionBy(key).orderBy(F.round("contribution", 9).desc(), "term")
    return (terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(key, "rank", "term", "tf", "contribution", "predicted", "runner_up"))


def classify_against(docs: DataFrame, model: Model, key: str, own: str) -> DataFrame:
    """``key, own, group..., predicted, margin``: the best class against the class named in the column ``own``.

    ``margin`` is the best score minus that of the own class, null if the
    model lacks it.
    """
    keys = [key, own, *model.group]

    def against(found: Scored) -> list:
        if not len(found.labels):
            return [*found.named.columns, found.best(), pa.nulls(len(found.lengths), pa.float64())]
        at, ranks = pc.index_in(found.named[own], found.labels, skip_nulls=True), found.ranks()
        other = ranks[np.arange(len(ranks)), pc.fill_null(at, 0).to_numpy()]
        margin = pc.if_else(pc.is_valid(at), pa.array(ranks.max(axis=1) - other), None)
        return [*found.named.columns, found.best(), margin]

    return score_blocks(docs, model, keys, against, _fields(docs, keys, predicted="string", margin="double"))


def _ranked(scores: DataFrame, keys: list[str]) -> DataFrame:
    # Ascending order of (-score, label): highest score first, ties to the
    # smallest label in byte order.
    return scores.select(*keys, best_first(F.col("score"), F.col("label")).alias("r"))


def score_margin(scores: DataFrame, key: str | list[str]) -> DataFrame:
    """``keys..., predicted, runner_up, margin``: the two best classes and their gap.

    Each document holds one score per class, so the per-document list is
    bounded by the number of classes.
    """
    keys = _keys(key)
    top = (_ranked(scores, keys).groupBy(*keys)
           .agg(F.array_sort(F.collect_list("r")).alias("rs")))
    first, second = F.element_at("rs", 1), F.try_element_at("rs", F.lit(2))
    return top.select(*keys, first["label"].alias("predicted"),
                      second["label"].alias("runner_up"),
                      (second["neg"] - first["neg"]).alias("margin"))


def class_posteriors(scores: DataFrame, key: str | list[str]) -> DataFrame:
    """``keys..., label, posterior``: scores normalised per document (a softmax).

    The document's best score is subtracted first, so huge negative scores
    neither overflow nor all underflow to 0.
    """
    keys = _keys(key)
    per_doc = Window.partitionBy(*keys)
    shifted = scores.withColumn("e", F.exp(F.col("score") - F.max("score").over(per_doc)))
    return shifted.select(*keys, "label", (F.col("e") / F.sum("e").over(per_doc)).alias("posterior"))


def flag_unseen(terms: DataFrame, model: Model) -> DataFrame:
    """Add ``in_vocab`` to token-occurrence rows (``term`` column) by exact comparison."""
    vocab = vocabulary(model).select("term", F.lit(True).alias("in_vocab"))
    return (terms.join(vocab, "term", "left")
            .withColumn("in_vocab", F.coalesce("in_vocab", F.lit(False))))


def unseen_rate(docs: DataFrame, model: Model, key: str | list[str]) -> DataFrame:
    """``keys..., n_tokens, n_unseen, oov_rate`` per document.

    Known tokens are counted by a semi-join of the term frequencies to the
    vocabulary; documents without tokens keep a row with a null rate.
    """
    keys = _keys(key)
    known = (term_frequencies(docs, keys).join(vocabulary(model), "term", "left_semi")
             .groupBy(*keys).agg(F.sum("tf").alias("known")))
    lens = docs.select(*keys, F.size("tokens").cast("long").alias("n_tokens"))
    n_unseen = F.col("n_tokens") - F.coalesce("known", F.lit(0))
    return (lens.join(known, keys, "left")
            .select(*keys, "n_tokens", n_unseen.cast("long").alias("n_unseen"),
                    F.try_divide(n_unseen.cast("double"), F.col("n_tokens").cast("double"))
                    .alias("oov_rate")))
