"""Preparation of text and embedding tables for training language models.

Every operator takes and returns DataFrames.  Spark reads, shuffles and joins; the
per-row work runs in Arrow batches with numpy, or in SQL expressions where the
module says so.  ``jobs`` applies the operators to the tables of one folder.
"""
