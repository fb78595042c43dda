"""Spark SQL expression builders for the ledger's scalar and aggregate logic.

Every function takes SQL expression strings (usually column names) and returns one, so they can be
composed and used in ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``. All of them compile to
built-in expressions; the library has no Python UDFs.

They use strings rather than ``Column`` objects because a plan contains thousands of operators, and PySpark
calls into the JVM several times for each ``Column`` operator but only once for a whole expression.
Python values are embedded in expressions only through ``expressions.literal``, which escapes them.
"""
