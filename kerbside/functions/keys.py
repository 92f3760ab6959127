"""Surrogate row keys: the SHA-256 hash of an entity key concatenated with a timestamp.

Two rows share a row key exactly when their entity keys and timestamps match, so jobs deduplicate
on those two short values and hash only the remaining rows.
"""

from kerbside.functions.times import utc_text


def _concat_with_separator(*columns: str) -> str:
    fields = (f"coalesce(CAST({column} AS STRING), ''), '|'" for column in columns)
    return f"concat({', '.join(fields)})"


# Observation keys have no separators, so line '12', bus 'B3' collides with line '12B', bus '3'.
OBSERVATION_ENTITY_KEY = "concat(CAST(stop_id AS STRING), line_id, bus_id)"
POLL_FACT_ENTITY_KEY = _concat_with_separator(
    "stop_id", "line_id", "direction_id", "bus_id"
)
ALERT_ENTITY_KEY = _concat_with_separator("alert_id", "line_id")


def row_key(entity_key: str, timestamp: str) -> str:
    """Return the SHA-256 hash of the entity key and timestamp as lowercase hex."""
    return f"sha2(concat({entity_key}, {utc_text(timestamp)}), 256)"
