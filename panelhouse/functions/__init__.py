"""Scalar expressions that use only Spark built-in functions.

Each helper takes and returns SQL strings, so it works with ``selectExpr``, ``where``, ``F.expr``
and ``spark.sql``, and the whole expression is sent to the JVM in a single call.
"""
