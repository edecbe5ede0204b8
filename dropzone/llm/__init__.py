"""Operators that turn a crawl into a training corpus.

Each module holds one operator with a general interface (DataFrames in,
DataFrames or columns out) and, at its end, the report that applies it to the
``documents`` or ``pages`` table of a data folder.  Nothing else in the library
imports this package.
"""
