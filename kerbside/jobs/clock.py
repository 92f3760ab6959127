"""Refresh the time-dependent columns of the serving tables when no new data arrives."""

from pyspark.sql import DataFrame

from kerbside.operators.polls import monitoring
from kerbside.operators.serving import alerts, next_bus, stop_line
from kerbside.settings import Settings
from kerbside.sources import tables
from kerbside.sources.lakehouse import Lakehouse


def refresh_clock(lake: Lakehouse, settings: Settings) -> list[str]:
    """Recompute staleness, alerts and day type in existing serving tables and return their names.

    No replies are read, and ETAs are neither decremented nor cleared. The result depends only on
    the as-of time, not on previous refreshes.
    """

    def refresh_alerts(df: DataFrame) -> DataFrame:
        base_df = df.drop("listed_alerts", "active_alerts", *alerts.ALERT_COLUMNS)
        return alerts.with_alerts(base_df, lake.read(tables.ALERTS), settings)

    def refresh_service(df: DataFrame) -> DataFrame:
        refreshed_df = next_bus.refresh_staleness(refresh_alerts(df), settings)
        return stop_line.with_day_type(
            refreshed_df, lake.read(tables.SERVICE_CALENDAR), settings
        )

    transforms = {
        tables.STOP_LINE_SERVICE: refresh_service,
        tables.NEXT_BUS: lambda df: next_bus.refresh_staleness(df, settings),
        tables.STOP_FRESHNESS: lambda df: monitoring.with_staleness(df, settings),
        tables.LINE_ALERTS: refresh_alerts,
    }
    existing_tables = [table for table in transforms if lake.is_written(table)]
    for table in existing_tables:
        lake.update(table, transforms[table])
    return [table.name for table in existing_tables]
