"""Operators that prepare text and vector tables for training language models.

Each module holds one operator with its own interface, and a function of
``(spark, tables_dir)`` that applies it to a whole table.  Nothing else in the
library imports this package.
"""
