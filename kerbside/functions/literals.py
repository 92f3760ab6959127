"""Conversion of Python values to Spark SQL literals."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

LiteralValue = str | int | float | bool | date | datetime | None


def literal(value: LiteralValue) -> str:
    """Format a value as a SQL literal, quoting strings and typing floats as doubles."""
    match value:
        case None:
            return "NULL"
        case str():
            # Also escape '$', since Spark substitutes '${...}' variables before parsing.
            escaped = (
                value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("${", "\\u0024{")
            )
            return f"'{escaped}'"
        case datetime():
            return f"TIMESTAMP '{value.astimezone(UTC).isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case float():
            return f"{value!r}D"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def literals(values: Iterable[LiteralValue]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))
