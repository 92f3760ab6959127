"""Queries over stops, lines, calendars and route shapes."""
