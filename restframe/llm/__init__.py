"""Operators that turn crawled documents into training data for language models.

Spark handles partitioning and shuffling; within a task, NumPy processes a few hundred kilobytes of text at a
time. Nothing else in the library depends on this package. See `queries` for an example of each operator.
"""
