"""Batch jobs. Each writes lakehouse tables, returns a summary report and is safe to rerun."""
