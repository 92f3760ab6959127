"""Queries that build the serving tables and run lookups against them."""
