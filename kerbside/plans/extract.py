"""Access to the input tables in an extract folder and the tables derived from them."""

from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.chat.intents import (
    select_chat_questions,
    select_inbox_questions,
)
from kerbside.operators.history import headways
from kerbside.operators.network.catalog import (
    Catalog,
    derive_line_names,
    build_stop_dimension,
    build_stop_line_graph,
)
from kerbside.operators.network.served import build_served_stops
from kerbside.operators.network.service_calendar import (
    build_service_calendar,
    with_day_types,
)
from kerbside.operators.polls.facts import build_polled_services, get_zone_arrivals
from kerbside.operators.polls.latest import drop_superseded_polls, get_latest_poll_times
from kerbside.operators.polls.observations import resolve_poll_rows
from kerbside.operators.polls.replies import filter_accepted_polls
from kerbside.operators.serving import alerts, stop_line
from kerbside.session import run_concurrently
from kerbside.settings import Settings
from kerbside.sources import landing
from kerbside.sources.gtfs import GtfsFeed
from kerbside.sources.lakehouse import Lakehouse
from kerbside.sources.scratch import create_scratch_dir, staged

# Queries default to a fixed as-of time so that results are reproducible.
REPLAY_SETTINGS = Settings(as_of=datetime(2026, 10, 26, 9, tzinfo=UTC))
# When a per-minute job runs twice, the first run is this long before the as-of time.
EARLIER_RUN_OFFSET = timedelta(minutes=5)

SCHEMAS = {
    "raw_arrivals": landing.REPLIES_DDL,
    "raw_feeds": landing.REPLIES_DDL,
    "arrival_history": landing.HISTORY_DDL,
    "rider_requests": landing.REQUESTS_DDL,
    "chat_messages": landing.MESSAGES_DDL,
    "rider_questions": landing.QUESTIONS_DDL,
    "feedback_log": landing.VOTE_LOG_DDL,
}


class Extract:
    """Per-query access to an extract. Each DataFrame is built lazily on first access."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.settings = settings

    def read(self, table_name: str) -> DataFrame:
        """Read an input table."""
        return self._landing(table_name).read(self.spark)

    def read_texts(self, table_name: str) -> DataFrame:
        """Read an input table, repartitioning small scans to parallelize text parsing."""
        return landing.repartition_small_scan(self.read(table_name))

    def stream(self, table_name: str) -> DataFrame:
        """Read an input table as a file stream."""
        return self._landing(table_name).stream(self.spark)

    def _landing(self, table_name: str) -> landing.Landing:
        return landing.Landing(
            f"{self.folder}/{table_name}.parquet", SCHEMAS[table_name]
        )

    @cached_property
    def lake(self) -> Lakehouse:
        """An initially empty scratch lakehouse for the jobs that the query runs."""
        return Lakehouse(self.spark, create_scratch_dir(self.spark))

    @cached_property
    def feed(self) -> GtfsFeed:
        """The GTFS schedule feed."""
        return GtfsFeed(self.spark, self.folder)

    @cached_property
    def feed_replies(self) -> DataFrame:
        """Raw API responses containing stop lists, calendars and alert snapshots."""
        return self.read_texts("raw_feeds")

    @cached_property
    def messages(self) -> DataFrame:
        """The chat transcripts."""
        return self.read_texts("chat_messages")

    @cached_property
    def questions(self) -> DataFrame:
        """Free-text chat and inbox questions, including duplicates."""
        inbox_questions = select_inbox_questions(self.read_texts("rider_questions"))
        return select_chat_questions(self.messages).union(inbox_questions)

    @cached_property
    def vote_log(self) -> DataFrame:
        """The raw lines of the vote log."""
        return self.read_texts("feedback_log")

    @cached_property
    def polls(self) -> DataFrame:
        """Successful polls, including duplicates."""
        return filter_accepted_polls(self.read_texts("raw_arrivals"))

    @cached_property
    def unparsed_polls(self) -> DataFrame:
        """Successful polls without repartitioning, for selective filtering before parsing."""
        return filter_accepted_polls(self.read("raw_arrivals"))

    @cached_property
    def stops(self) -> DataFrame:
        """The stop dimension."""
        return build_stop_dimension(self.feed.stops, self.settings)

    @cached_property
    def lines(self) -> DataFrame:
        """The lines with their labels and headsigns."""
        return derive_line_names(self.feed.routes, self.feed.trips)

    @cached_property
    def stop_lines(self) -> DataFrame:
        """The scheduled combinations of stop, line and direction."""
        return build_stop_line_graph(self.feed, self.settings)

    @cached_property
    def served(self) -> DataFrame:
        """The in-scope combinations of stop, line and direction served by the operator."""
        return build_served_stops(self.feed_replies, self.stops, self.lines)

    @cached_property
    def catalog(self) -> Catalog:
        """The catalog of stops, lines and stop-line mappings."""
        return Catalog(self.stops, self.lines, self.stop_lines)

    @cached_property
    def stored_catalog(self) -> Catalog:
        """The catalog materialized to storage, matching how the jobs read it.

        This gives Spark size statistics before it reads any polls, so it can plan a broadcast join
        up front instead of switching to one after shuffling the arrivals.
        """
        return Catalog(
            *run_concurrently(
                self.spark,
                lambda: staged(self.stops),
                lambda: staged(self.lines),
                lambda: staged(self.stop_lines),
            )
        )

    @cached_property
    def stored_served(self) -> DataFrame:
        """The served stops, materialized so that Spark can plan broadcast joins up front."""
        return staged(self.served)

    @cached_property
    def calendar(self) -> DataFrame:
        """The service calendar, mapping dates to day types."""
        return build_service_calendar(self.feed_replies, self.feed.calendar)

    @cached_property
    def stored_calendar(self) -> DataFrame:
        """The service calendar, materialized to avoid shuffling arrivals on a low-cardinality date key."""
        return staged(self.calendar)

    @cached_property
    def resolved(self) -> DataFrame:
        """All polls and arrivals with their resolved lines."""
        return resolve_poll_rows(self.polls, self.stored_catalog)

    @cached_property
    def latest_alerts(self) -> DataFrame:
        """The alerts from each feed's latest snapshot."""
        latest_snapshots = alerts.get_latest_snapshots(
            alerts.parse_snapshots(self.feed_replies)
        )
        return alerts.explode_alerts(
            latest_snapshots, alerts.get_known_line_ids(self.feed.routes)
        )

    def latest_times(self, predicate: str = "true") -> DataFrame:
        """Return each stop's latest poll time among polls matching the SQL predicate."""
        return staged(get_latest_poll_times(self.unparsed_polls.filter(predicate)))

    def current_facts(self, with_positions: bool = False) -> DataFrame:
        """Return poll facts that include the latest for each served stop, line and direction."""
        latest_times, *_ = run_concurrently(
            self.spark,
            self.latest_times,
            lambda: self.stored_catalog,
            lambda: self.stored_served,
        )
        polls = drop_superseded_polls(self.polls, latest_times)
        return build_polled_services(
            polls, self.stored_catalog, self.stored_served, with_positions
        )

    def frequencies(self) -> DataFrame:
        """Compute each line's observed frequency from the arrival history and recent polls."""
        catalog, calendar = run_concurrently(
            self.spark, lambda: self.stored_catalog, lambda: self.stored_calendar
        )
        recent_arrivals = with_day_types(
            get_zone_arrivals(self.polls, catalog), calendar
        )
        sightings = headways.sightings(recent_arrivals).union(
            headways.sightings(self.read("arrival_history"))
        )
        return headways.compute_observed_frequencies(sightings, self.settings)

    def served_with_buses(self) -> DataFrame:
        """Return each served stop, line and direction with its next two buses."""
        top_facts = stop_line.select_top_facts(self.current_facts())
        return stop_line.with_arrivals(self.stored_served, top_facts, self.settings)

    def with_frequencies(self, df: DataFrame) -> DataFrame:
        """Add line frequencies and the service date's day type to the serving rows."""
        enriched_df = stop_line.with_frequencies(df, self.frequencies())
        return stop_line.with_day_type(enriched_df, self.stored_calendar, self.settings)

    def with_alerts(self, df: DataFrame) -> DataFrame:
        """Add each line's active alert to the serving rows."""
        return alerts.with_alerts(df, self.latest_alerts, self.settings)

    def full_service(self) -> DataFrame:
        """Build the serving table with all of its columns."""
        return self.with_alerts(self.with_frequencies(self.served_with_buses()))
