"""Kerbside: bus arrival analytics on Apache Spark, from raw polls to answers for riders."""

__version__ = "0.1.0"
