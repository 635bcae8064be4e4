"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function over DataFrames with its own
parameters, and a job of (session, folder) that applies it to the folder's
``documents`` table.  Nothing outside this subpackage imports it.
"""
