"""Queries over assistant chat transcripts and user feedback."""
