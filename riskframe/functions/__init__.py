"""Scalar expression helpers.

Expressions are Spark SQL strings for use with `selectExpr`, `where` or `F.expr`. Feature tables have hundreds of
columns, and a SQL string needs one JVM call per column whereas `Column` objects need dozens.
"""
