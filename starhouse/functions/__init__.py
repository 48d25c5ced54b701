"""Scalar functions that build Spark SQL expression strings.

Each function takes SQL expressions (such as column names) and returns a SQL expression. The same
logic can therefore be used in ``selectExpr``, ``where`` and view definitions, and it is sent to
the JVM in a single call regardless of its size.
"""
