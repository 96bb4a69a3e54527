"""Operators for preparing language-model training text from document tables.

Each module holds one operator with a general interface and, at its end, the thin
job ``name(spark, root)`` that applies it to a table below ``root``. Nothing else in
the library imports this package.
"""
