"""Transformations for the travel assistant's transcripts and answer feedback.

Rows with the same ``message_id`` are duplicates. Deduplication runs after the fields a job needs
have been extracted from the text, so full message texts are rarely shuffled.
"""
