"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface and, where a job needs
one, a function of ``(spark, folder)`` that applies it to a whole table.
"""
