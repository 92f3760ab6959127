"""Queries over historical poll facts."""
