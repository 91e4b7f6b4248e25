"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface over DataFrames and a
``run_...`` function that applies it to a whole table folder.
"""
