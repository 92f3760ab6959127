"""Queries that run a stream to completion on an extract and return its output table."""
