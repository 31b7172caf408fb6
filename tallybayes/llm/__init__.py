"""Preparing training data for language models: search, tokens, filters, near copies, packing.

Every module holds one operator as functions from DataFrames to DataFrames;
``jobs`` applies them to tables in a folder.  Nothing else in the library
imports this subpackage.
"""
