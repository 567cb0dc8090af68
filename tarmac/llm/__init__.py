"""Operators that prepare text collections for training language models.

Nothing else in the library imports this package.  Every module holds one
operator with a general interface and, at its end, a job of
``(spark, tables_dir)`` that applies it to the stored tables.
"""
