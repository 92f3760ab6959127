"""Timestamp and date expressions, based on epoch values to be session time zone independent."""

from kerbside.functions.literals import literal
from kerbside.functions.text import matches, replace_matches
from kerbside.settings import SERVICE_TIME_ZONE, Settings

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = MINUTE_S * MICROS_PER_SECOND

# The first second of the year 1 and the last of the year 9999.
_FIRST_EPOCH_S = -62_135_596_800
_LAST_EPOCH_S = 253_402_300_799

_YEAR = r"(?!0000)\d{4}"
_POLL_TIME = (
    rf"^\s*({_YEAR}-\d\d-\d\d[T ]\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:\d\d|)\s*\z"
)
_ZONE_SUFFIX = r"(?:Z|[+-]\d\d:\d\d)\s*\z"
_OFFSET_TIME = (
    rf"^\s*{_YEAR}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\s*\z"
)
_WITHOUT_SECONDS = r"[T ]\d\d:\d\d(?!:)"
_DAY_FIRST_DATE = rf"^(\d\d)/(\d\d)/({_YEAR})\z"
_COMPACT_DATE = rf"^({_YEAR})(\d\d)(\d\d)\z"


def poll_time(text: str) -> str:
    """Parse the timestamp of an arrivals API reply, dropping fractional seconds.

    Values without an offset use the service time zone. Ambiguous DST times resolve to the earlier
    instant, and times in a DST gap shift forward one hour.
    """
    zone_suffix = f"if({matches(text, _ZONE_SUFFIX)}, '', {literal(SERVICE_TIME_ZONE)})"
    instant = f"try_cast(concat({replace_matches(text, _POLL_TIME, '$1$2')}, {zone_suffix}) AS TIMESTAMP)"
    return f"if({matches(text, _POLL_TIME)}, {instant}, NULL)"


def offset_time(text: str) -> str:
    """Parse an ISO 8601 timestamp with an explicit offset; null outside the years 1970 to 9999."""
    instant = (
        f"try_cast({replace_matches(text, _WITHOUT_SECONDS, '$0:00')} AS TIMESTAMP)"
    )
    in_range = f"unix_seconds({instant}) BETWEEN 0 AND {_LAST_EPOCH_S}"
    return f"if({matches(text, _OFFSET_TIME)} AND {in_range}, {instant}, NULL)"


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp; null outside the years 1 to 9999."""
    in_range = f"{seconds} BETWEEN {_FIRST_EPOCH_S} AND {_LAST_EPOCH_S}"
    return f"timestamp_seconds(if({in_range}, {seconds}, NULL))"


def from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp; null outside the years 1970 to 9999."""
    in_range = f"{millis} BETWEEN 0 AND {_LAST_EPOCH_S * 1000 + 999}"
    return f"timestamp_millis(if({in_range}, {millis}, NULL))"


def parse_day_first_date(text: str) -> str:
    """Parse a date in strict dd/MM/yyyy format; null if invalid."""
    return _parse_date(text, _DAY_FIRST_DATE, "$3-$2-$1")


def parse_compact_date(text: str) -> str:
    """Parse a date in strict yyyyMMdd format; null if invalid."""
    return _parse_date(text, _COMPACT_DATE, "$1-$2-$3")


def _parse_date(text: str, pattern: str, iso_replacement: str) -> str:
    parsed = f"try_cast({replace_matches(text, pattern, iso_replacement)} AS DATE)"
    return f"if({matches(text, pattern)}, {parsed}, NULL)"


def utc_date(instant: str) -> str:
    """Return the timestamp's date in UTC."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({instant}) / {DAY_S}) AS INT))"


def local_date(instant: str) -> str:
    """Return the timestamp's date in the service time zone."""
    return utc_date(_to_local_time(instant))


def local_hour(instant: str) -> str:
    """Return the timestamp's hour of day in the service time zone."""
    return f"CAST(pmod(unix_seconds({_to_local_time(instant)}), {DAY_S}) DIV {HOUR_S} AS INT)"


def _to_local_time(instant: str) -> str:
    return f"from_utc_timestamp({instant}, {literal(SERVICE_TIME_ZONE)})"


def time_bucket_start(instant: str, bucket_s: int) -> str:
    """Floor the timestamp to the start of its epoch-aligned bucket of ``bucket_s`` seconds."""
    return f"timestamp_seconds(unix_seconds({instant}) - pmod(unix_seconds({instant}), {bucket_s}))"


def add_seconds(instant: str, seconds: str | int) -> str:
    """Add the given number of seconds to the timestamp."""
    return (
        f"timestamp_micros(unix_micros({instant}) + {seconds} * {MICROS_PER_SECOND}L)"
    )


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from start to end."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the number of whole seconds from start to end."""
    return f"({micros_between(start, end)} DIV {MICROS_PER_SECOND})"


def utc_text(instant: str) -> str:
    """Format the timestamp in UTC as yyyy-MM-ddTHH:mm:ss."""
    utc_ntz = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '1' SECOND * unix_seconds({instant})"
    return f"replace(CAST({utc_ntz} AS STRING), ' ', 'T')"


def is_stale(updated_at: str, settings: Settings) -> str:
    """Check whether ``updated_at`` is older than the staleness threshold; null counts as stale."""
    age_micros = micros_between(updated_at, literal(settings.now()))
    return (
        f"coalesce({age_micros} > {settings.stale_after_s * MICROS_PER_SECOND}, true)"
    )
