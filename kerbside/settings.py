"""Configuration shared by all jobs."""

from dataclasses import dataclass
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

SERVICE_TIME_ZONE = "Europe/Madrid"


@dataclass(frozen=True)
class Zone:
    """Circular service area with a radius for polling stops and a wider one for drawing routes."""

    lat: float = 40.416729
    lon: float = -3.703339
    radius_m: float = 600.0
    map_radius_m: float = 1200.0


@dataclass(frozen=True)
class Settings:
    """Configuration for a job run.

    Attributes:
        as_of: Reference time for evaluating freshness and alerts. None uses the current time.
        catalog_date: Load date for catalog rows. None uses the local date of the run.
        zone: Service area.
        poll_interval_s: Expected polling interval per stop, in seconds.
        stale_multiplier: Number of poll intervals after which data is considered stale.
        min_headway_samples: Minimum number of samples required to report a line's frequency.
    """

    as_of: datetime | None = None
    catalog_date: date | None = None
    zone: Zone = Zone()
    poll_interval_s: int = 60
    stale_multiplier: int = 3
    min_headway_samples: int = 20

    def __post_init__(self) -> None:
        if self.as_of is not None and self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")

    @property
    def stale_after_s(self) -> int:
        """Staleness threshold for polls, in seconds."""
        return self.poll_interval_s * self.stale_multiplier

    def now(self) -> datetime:
        """Return ``as_of`` if set, otherwise the current UTC time."""
        return self.as_of or datetime.now(UTC)

    def service_date(self) -> date:
        """Return the run date in the service time zone."""
        return self.now().astimezone(ZoneInfo(SERVICE_TIME_ZONE)).date()

    def loaded_on(self) -> date:
        """Return the load date for catalog rows."""
        return self.catalog_date or self.service_date()
