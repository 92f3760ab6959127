"""Queries over raw API responses, derived poll facts and polling health."""
