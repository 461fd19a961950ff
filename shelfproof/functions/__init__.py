"""Spark SQL expression builders.

Each takes column names or SQL expressions and returns a SQL string, so the result can be used in a
rule's condition as well as in ``where``, ``selectExpr`` and ``expr``.
"""
