"""Training jobs: class and term counts, the model table and model inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybayes.operators import model as model_op
from tallybayes.operators import scoring
from tallybayes.operators.model import Model
from tallybayes.plans.common import (NEWSWIRE_ROOT, listing, test_documents,
                                     train_and_save, training_documents)
from tallybayes.session import fresh_dir
from tallybayes.sources import corpus as corpus_src
from tallybayes.sources import layouts


def _trained(spark: SparkSession, tables_dir: str) -> Model:
    return train_and_save(spark, tables_dir, fresh_dir(spark, "model"))


def count_class_documents(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Training documents per class, saved as a table, which holds any label.

    Only the path column of the listing is read.  An existing folder is
    refused.  ``write_class_counts`` saves the counts as text.
    """
    out = out or fresh_dir(spark, "class_counts")
    docs = corpus_src.list_corpus(listing(spark, tables_dir), NEWSWIRE_ROOT, ("train",))
    layouts.save_table(model_op.class_doc_counts(docs), f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def count_class_terms(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Occurrences of every term per class, saved as a table, which holds any label and term."""
    out = out or fresh_dir(spark, "term_counts")
    counts = model_op.class_term_counts(training_documents(spark, tables_dir))
    layouts.save_table(counts, f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def train_model(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Train and save the model; returns its class table.

    ``label, n_docs, n_tokens, log_prior, log_unseen``.  The saved pair of
    count tables reloads to the same model.
    """
    out = out or fresh_dir(spark, "model")
    model = train_and_save(spark, tables_dir, out)
    return model_op.class_table(model)


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct training terms."""
    return model_op.vocabulary(model_op.fit_tokens(training_documents(spark, tables_dir)))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vocab_size``: the exact number of distinct training terms."""
    return model_op.vocabulary_size(model_op.fit_tokens(training_documents(spark, tables_dir)))


def term_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed log likelihood of every vocabulary term in every class."""
    return model_op.term_likelihoods(_trained(spark, tables_dir))


def top_terms_per_class(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent terms of each class with their log likelihoods."""
    return model_op.top_terms(_trained(spark, tables_dir), k)


def flag_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test token occurrence with ``in_vocab``: ``path, pos, term, in_vocab``."""
    model = _trained(spark, tables_dir)
    terms = model_op.explode_terms(test_documents(spark, tables_dir), ["path"])
    return scoring.flag_unseen(terms, model).select("path", "pos", "term", "in_vocab")


def candidate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test document with every class and the class's constants."""
    model = _trained(spark, tables_dir)
    return scoring.candidate_classes(test_documents(spark, tables_dir), model, "doc_id")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log joint probability of every test document under every class."""
    model = _trained(spark, tables_dir)
    return scoring.score_documents(test_documents(spark, tables_dir), model, "doc_id")


def oov_rate_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test document, how many tokens the vocabulary has never seen."""
    model = _trained(spark, tables_dir)
    return scoring.unseen_rate(test_documents(spark, tables_dir), model, "doc_id")


def _saved_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _trained(spark, tables_dir)
    path = fresh_dir(spark, "scores")
    layouts.save_table(scoring.score_documents(test_documents(spark, tables_dir), model, "doc_id"),
                       path)
    return spark.read.parquet(path)


def score_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning class, runner-up and score gap per test document."""
    return scoring.score_margin(_saved_scores(spark, tables_dir), "doc_id")


def class_posteriors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised class probabilities of each test document."""
    return scoring.class_posteriors(_saved_scores(spark, tables_dir), "doc_id")
