"""Builders for scalar Spark SQL expressions.

Each function takes and returns SQL strings for ``selectExpr``, ``where`` or ``F.expr``, so a
projection over hundreds of columns needs one JVM call instead of thousands.
"""
