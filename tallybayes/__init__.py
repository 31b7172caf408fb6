"""tallybayes: multinomial Naive Bayes text classification as Spark DataFrame jobs.

A model is two tables, ``class_counts(label, n_docs)`` and
``term_counts(label, term, n)``. Every step -- reading corpora, tokenising,
counting, scoring, picking the best class and evaluating -- is a function from
DataFrames to DataFrames built from Spark's own expressions, so neither the
corpus nor the vocabulary has to fit on one machine.
"""

__version__ = "0.1.0"
