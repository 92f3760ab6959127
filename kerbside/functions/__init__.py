"""Builders for scalar Spark SQL expressions.

Each function takes SQL expression strings and returns one, for use in ``selectExpr``, ``where``
and ``expr``. The whole expression is sent to the JVM in a single call, which matters for jobs
that rebuild their query plans every minute. Python values are embedded only through ``literal``.

No function raises on bad data, and none depends on the session time zone or ANSI mode.
"""
