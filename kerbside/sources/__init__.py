"""Data sources and sinks: raw input files, schedule feeds and lake tables."""
