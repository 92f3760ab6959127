"""Serving tables and lookups for rider queries."""
