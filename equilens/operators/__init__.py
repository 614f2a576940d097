"""Generic DataFrame operators.

Each takes DataFrames plus column names or ``Column`` predicates and returns
a lazy DataFrame, so they chain with ``DataFrame.transform``.  They know
nothing about any particular study.
"""
