"""Command-line interface with one subcommand per job. Each prints its report as a line of JSON."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.errors import KerbsideError
from kerbside.jobs import (
    answers,
    catalog,
    clock,
    exports,
    frequencies,
    ingest,
    next_bus,
    scoring,
    stop_line,
)
from kerbside.operators.chat.intents import (
    select_chat_questions,
    select_inbox_questions,
)
from kerbside.operators.network.catalog import Catalog
from kerbside.operators.network.feed_checks import build_feed_report
from kerbside.operators.network.stop_names import build_map_markers
from kerbside.operators.serving.alert_feeds import decode_snapshots
from kerbside.operators.serving.stop_line import diff_served_stops
from kerbside.plans.registry import QUERIES, run_query
from kerbside.session import build_session
from kerbside.settings import Settings, Zone
from kerbside.sources import landing, tables
from kerbside.sources.gtfs import GtfsFeed
from kerbside.sources.lakehouse import Lakehouse
from kerbside.streaming import alerts, arrivals, monitors


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_SETTING_OPTIONS = {
    "--as-of": {
        "type": _instant,
        "help": "judge at this ISO time (UTC unless given), not now",
    },
    "--catalog-date": {
        "type": date.fromisoformat,
        "help": "date to stamp on catalogue rows",
    },
    "--centre": {
        "type": float,
        "nargs": 2,
        "default": (Zone.lat, Zone.lon),
        "help": "lat and lon",
    },
    "--radius": {
        "type": float,
        "default": Zone.radius_m,
        "help": "radius of the zone in metres",
    },
    "--poll-interval": {
        "type": int,
        "default": Settings.poll_interval_s,
        "help": "in seconds",
    },
    "--stale-multiplier": {"type": int, "default": Settings.stale_multiplier},
    "--min-samples": {"type": int, "default": Settings.min_headway_samples},
}
_APPEND_ONLY_TABLES = [
    name for name, table in tables.TABLES_BY_NAME.items() if table.append_only
]
_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the stored tables"},
    "--feed": {"required": True, "help": "GTFS zip or folder"},
    "--landing": {"required": True, "help": "file or folder of landed rows"},
    "--landings": {
        "required": True,
        "nargs": "+",
        "help": "files or folders of landed replies",
    },
    "--format": {
        "choices": ("parquet", "json"),
        "default": "parquet",
        "help": "of landed files",
    },
    "--history": {
        "help": "Parquet poll facts from earlier systems, to count toward frequencies"
    },
    "--full": {
        "action": "store_true",
        "help": "read all of bronze, not only what is new",
    },
    "--by-stop": {
        "action": "store_true",
        "help": "stops without a usable poll keep their rows",
    },
    "--answers": {"required": True, "help": "new folder for the answers"},
    "--inbox": {
        "action": "store_true",
        "help": "the rows are single questions, not transcripts",
    },
    "--table": {"required": True, "choices": _APPEND_ONLY_TABLES},
    "--keep-versions": {
        "type": int,
        "help": "how many versions of a table count as still in use",
    },
    "--override": {"default": "", "help": "comma-separated stops to poll instead"},
    "--channel": {"help": "read plain JSON lines that this front end wrote"},
    "--train-before": {
        "type": _instant,
        "required": True,
        "help": "later rows are held out",
    },
    "--every": {"help": "keep running at this interval, such as '60 seconds'"},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "statement": {"help": "a Spark SQL query"},
    "--extract": {"required": True, "help": "folder with one Parquet table per input"},
    "--output": {
        "help": "new folder for the result; without it the first rows are shown"
    },
}
_LANDING_OPTIONS = ("--lake", "--landing", "--format")
_STREAM_OPTIONS = ("--every", "--keep-versions")


@dataclass(frozen=True)
class Run:
    """Parsed command arguments, with accessors for the resources they refer to."""

    args: argparse.Namespace
    spark: SparkSession

    @property
    def settings(self) -> Settings:
        """Job settings built from the command-line arguments."""
        return Settings(
            as_of=self.args.as_of,
            catalog_date=self.args.catalog_date,
            zone=Zone(*self.args.centre, self.args.radius),
            poll_interval_s=self.args.poll_interval,
            stale_multiplier=self.args.stale_multiplier,
            min_headway_samples=self.args.min_samples,
        )

    @cached_property
    def lake(self) -> Lakehouse:
        """The lakehouse rooted at ``--lake``."""
        return Lakehouse(
            self.spark, self.args.lake, getattr(self.args, "keep_versions", None)
        )

    def stored_catalog(self) -> Catalog:
        """Read the most recently loaded catalogue."""
        return catalog.stored_catalog(self.lake)

    def feed(self) -> GtfsFeed:
        """Return the GTFS schedule feed."""
        return GtfsFeed(self.spark, self.args.feed)

    def landed(self, schema: str, path: str | None = None) -> DataFrame:
        """Read the landing files as a batch DataFrame."""
        return landing.Landing(
            path or self.args.landing, schema, self.args.format
        ).read(self.spark)

    def landing_stream(self, schema: str) -> DataFrame:
        """Read the landing files as a streaming DataFrame."""
        return landing.Landing(self.args.landing, schema, self.args.format).stream(
            self.spark
        )

    def landed_replies(self) -> dict[str, DataFrame]:
        """Read the replies from each landing source, keyed by path."""
        return {
            path: self.landed(landing.REPLIES_DDL, path) for path in self.args.landings
        }

    def history(self) -> DataFrame | None:
        """Read poll facts from legacy systems, or return None if ``--history`` is not set."""
        path = self.args.history
        return (
            landing.Landing(path, landing.HISTORY_DDL).read(self.spark)
            if path
            else None
        )


Handler = Callable[[Run], dict | StreamingQuery]
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(*options: str) -> Callable[[Handler], Handler]:
    """Register a function as the subcommand of the same name, using its docstring as help text."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


@_register_command("--lake")
def create_tables(run: Run) -> dict:
    """Create any missing next-bus pipeline tables and report row counts."""
    next_bus.create_tables(run.lake)
    return {
        row.table_name: row.row_count
        for row in next_bus.get_table_sizes(run.lake).collect()
    }


@_register_command("--feed")
def check_feed(run: Run) -> dict:
    """Count the GTFS feed rows that a catalogue load would skip or drop."""
    return {
        row.check_name: row.asDict() for row in build_feed_report(run.feed()).collect()
    }


@_register_command("--lake", "--feed")
def load_catalog(run: Run) -> dict:
    """Load stops, lines and the list of stops to poll from a GTFS feed."""
    return catalog.load_catalog(run.lake, run.feed(), run.settings)


@_register_command("--lake", "--feed")
def load_shapes(run: Run) -> dict:
    """Load the valid points of every route shape from a GTFS feed."""
    return {"points": catalog.load_shape_points(run.lake, run.feed())}


@_register_command(*_LANDING_OPTIONS)
def ingest_polls(run: Run) -> dict:
    """Append successful polls to bronze and record the failed calls."""
    return ingest.ingest_polls(run.lake, run.landed(landing.REPLIES_DDL))


@_register_command("--lake", "--full", "--by-stop")
def transform(run: Run) -> dict:
    """Transform new bronze polls into observations and rebuild the next-bus table."""
    incremental = not run.args.full
    by_stop = run.args.by_stop
    return asdict(next_bus.transform(run.lake, run.settings, incremental, by_stop))


@_register_command(*_LANDING_OPTIONS, "--feed")
def build_next_bus(run: Run) -> dict:
    """Run the full next-bus pipeline on a GTFS feed and landed polls."""
    next_bus.run_pipeline(
        run.lake, run.feed(), run.landed(landing.REPLIES_DDL), run.settings
    )
    return dict(next_bus.summarize_pipeline(run.lake).collect())


@_register_command("--lake", "--landings", "--format")
def ingest_replies(run: Run) -> dict:
    """Append the replies from all sources to bronze."""
    return ingest.ingest_replies(run.lake, *run.landed_replies().values())


@_register_command("--lake", "--landing")
def ingest_alert_downloads(run: Run) -> dict:
    """Decode binary GTFS-Realtime snapshots and append them to bronze."""
    downloads = landing.read_alert_downloads(run.spark, run.args.landing)
    return ingest.ingest_replies(run.lake, decode_snapshots(downloads))


@_register_command("--lake", "--feed")
def daily(run: Run) -> dict:
    """Reload the catalogue, served stops and calendar, and sync the serving table with them."""
    previous_service = run.lake.read(tables.STOP_LINE_SERVICE)
    report = stop_line.run_daily(run.lake, run.feed(), run.settings)
    changes = diff_served_stops(
        previous_service, run.lake.read(tables.STOP_LINE_SERVICE)
    )
    return report | dict(changes.groupBy("change").count().collect())


@_register_command("--lake", "--full", "--history")
def merge_arrivals(run: Run) -> dict:
    """Store new poll facts and merge arrivals and frequencies into the serving table."""
    if not run.args.full:
        return stop_line.run_arrivals_incremental(run.lake, run.settings, run.history())
    replies = run.lake.read(tables.BRONZE_REPLIES)
    return stop_line.run_arrivals(run.lake, replies, run.settings, run.history())


@_register_command("--lake", "--full")
def merge_alerts(run: Run) -> dict:
    """Store the latest alerts and merge them into the serving table."""
    if not run.args.full:
        return stop_line.run_alerts_incremental(run.lake, run.settings)
    replies = run.lake.read(tables.BRONZE_REPLIES)
    lines = run.stored_catalog().lines
    return stop_line.run_alerts(run.lake, replies, lines, run.settings)


@_register_command("--lake")
def refresh_clock(run: Run) -> dict:
    """Recompute staleness, active alerts and the day type without reading any replies."""
    return {"refreshed": clock.refresh_clock(run.lake, run.settings)}


@_register_command("--lake", "--history")
def measure_headways(run: Run) -> dict:
    """Compute the headways (minutes between buses) used to answer riders' questions."""
    return {
        "headways": frequencies.measure_headways(run.lake, run.settings, run.history())
    }


@_register_command("--lake", "--feed", "--landings", "--format", "--history")
def build_stop_lines(run: Run) -> dict:
    """Run the ingest, daily, arrivals and alert jobs in order."""
    reply_dfs = run.landed_replies().values()
    return stop_line.run_all(
        run.lake, run.feed(), reply_dfs, run.settings, run.history()
    )


@_register_command(*_LANDING_OPTIONS, "--answers")
def answer_requests(run: Run) -> dict:
    """Answer riders' lookup requests from the stored tables."""
    return answers.answer_requests(
        run.lake, run.landed(landing.REQUESTS_DDL), run.args.answers
    )


@_register_command(*_LANDING_OPTIONS, "--answers", "--inbox")
def answer_questions(run: Run) -> dict:
    """Answer riders' free-text questions from the stored tables."""
    if run.args.inbox:
        questions = select_inbox_questions(run.landed(landing.QUESTIONS_DDL))
    else:
        questions = select_chat_questions(run.landed(landing.MESSAGES_DDL))
    return answers.answer_questions(run.lake, questions, run.args.answers)


@_register_command(*_LANDING_OPTIONS, "--channel")
def ingest_votes(run: Run) -> dict:
    """Store valid votes and quarantine invalid records."""
    if run.args.channel:
        return ingest.ingest_vote_lines(run.lake, run.args.landing, run.args.channel)
    return ingest.ingest_votes(run.lake, run.landed(landing.VOTE_LOG_DDL))


@_register_command("--lake", "--table")
def compact(run: Run) -> dict:
    """Compact the small files in each daily partition of an append-only table."""
    days = run.lake.compact(tables.TABLES_BY_NAME[run.args.table])
    return {"compacted_days": [day.isoformat() for day in days]}


@_register_command("--lake", "--keep-versions")
def list_superseded(run: Run) -> dict:
    """List the folders superseded by newer versions or compaction, without deleting them."""
    keep_versions = run.args.keep_versions or 1
    superseded = {
        name: run.lake.superseded(table, keep_versions)
        for name, table in tables.TABLES_BY_NAME.items()
    }
    return {name: folders for name, folders in superseded.items() if folders}


@_register_command("--lake", "--override")
def export_poll_list(run: Run) -> dict:
    """Write the stops to poll as one line of text."""
    exports.export_poll_list(run.lake, run.lake.read(tables.STOPS), run.args.override)
    return {"folders": run.lake.locations(tables.POLL_LIST)}


@_register_command("--lake", "--feed")
def export_map(run: Run) -> dict:
    """Write the stop markers and route polylines for the map."""
    current_catalog = run.stored_catalog()
    markers = build_map_markers(current_catalog.stops, current_catalog.stop_lines)
    return {
        "markers": exports.export_stop_markers(run.lake, markers),
        "shapes": exports.export_route_shapes(
            run.lake, run.feed(), current_catalog.lines, run.settings
        ),
    }


@_register_command("--lake", "--landings", "--format")
def export_payloads(run: Run) -> dict:
    """Write the landed payloads with credentials redacted."""
    return {
        "payloads": exports.export_redacted_payloads(run.lake, run.landed_replies())
    }


@_register_command("--lake", "--train-before")
def correct_etas(run: Run) -> dict:
    """Train the ETA correction model on the stored poll facts."""
    return scoring.correct_etas(
        run.lake, run.lake.read(tables.POLL_FACTS), run.args.train_before
    )


@_register_command(*_LANDING_OPTIONS, "--train-before")
def score_answers(run: Run) -> dict:
    """Train on labelled answers and score the rest by failure risk."""
    return scoring.score_answers(
        run.lake, run.landed(landing.MESSAGES_DDL), run.args.train_before
    )


@_register_command(*_LANDING_OPTIONS, *_STREAM_OPTIONS)
def stream_polls(run: Run) -> StreamingQuery:
    """Stream landed polls into bronze."""
    return arrivals.ingest_polls(
        run.lake, run.landing_stream(landing.REPLIES_DDL), run.args.every
    )


@_register_command("--lake", *_STREAM_OPTIONS)
def stream_bus_facts(run: Run) -> StreamingQuery:
    """Stream bronze polls into bus facts."""
    polls = run.lake.stream(tables.BRONZE_POLLS)
    return arrivals.store_bus_facts(run.lake, polls, run.stored_catalog, run.args.every)


@_register_command("--lake", *_STREAM_OPTIONS)
def stream_next_bus(run: Run) -> StreamingQuery:
    """Stream bronze polls into the next-bus table."""
    polls = run.lake.stream(tables.BRONZE_POLLS)
    return arrivals.serve_next_bus(
        run.lake, polls, run.stored_catalog, run.settings, run.args.every
    )


@_register_command("--lake", *_STREAM_OPTIONS)
def stream_stop_lines(run: Run) -> StreamingQuery:
    """Stream bronze replies through the arrivals and alert jobs into the serving table."""
    replies = run.lake.stream(tables.BRONZE_REPLIES)
    return arrivals.serve_stop_lines(run.lake, replies, run.settings, run.args.every)


@_register_command(*_LANDING_OPTIONS, *_STREAM_OPTIONS)
def stream_frequencies(run: Run) -> StreamingQuery:
    """Stream landed poll facts into per-line frequencies."""
    facts = run.landing_stream(landing.HISTORY_DDL)
    return arrivals.track_frequencies(run.lake, facts, run.settings, run.args.every)


@_register_command("--lake", *_STREAM_OPTIONS)
def stream_alerts(run: Run) -> StreamingQuery:
    """Stream bronze replies into the alerts table and track the active alert per line."""
    replies = run.lake.stream(tables.BRONZE_REPLIES)
    return alerts.track_alerts(
        run.lake,
        replies,
        lambda: run.stored_catalog().lines,
        run.settings,
        run.args.every,
    )


@_register_command("--lake", *_STREAM_OPTIONS)
def stream_minute_counts(run: Run) -> StreamingQuery:
    """Stream bronze polls into counts per stop and minute."""
    return monitors.count_arrivals(
        run.lake, run.lake.stream(tables.BRONZE_POLLS), run.args.every
    )


@_register_command("--lake", *_STREAM_OPTIONS)
def stream_freshness(run: Run) -> StreamingQuery:
    """Stream bronze polls to monitor data freshness per stop."""
    polls = run.lake.stream(tables.BRONZE_POLLS)
    return monitors.watch_freshness(
        run.lake,
        polls,
        lambda: run.stored_catalog().stops,
        run.settings,
        run.args.every,
    )


@_register_command(*_LANDING_OPTIONS, *_STREAM_OPTIONS)
def stream_votes(run: Run) -> StreamingQuery:
    """Stream the vote log into counts per channel and hour."""
    return monitors.count_votes(
        run.lake, run.landing_stream(landing.VOTE_LOG_DDL), run.args.every
    )


@_register_command("name", "--extract", "--output")
def query(run: Run) -> dict:
    """Run a named query over an extract."""
    _write_or_show(
        run_query(run.args.name, run.spark, run.args.extract, run.settings),
        run.args.output,
    )
    return {"query": run.args.name, "output": run.args.output}


@_register_command("statement", "--lake", "--output")
def sql(run: Run) -> dict:
    """Run a SQL query against the current version of the stored tables, referenced by name."""
    run.lake.name_in_sql(tables.TABLES_BY_NAME.values())
    _write_or_show(run.spark.sql(run.args.statement), run.args.output)
    return {"output": run.args.output}


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        settings_group = subparser.add_argument_group("settings")
        for option, definition in _SETTING_OPTIONS.items():
            settings_group.add_argument(option, **definition)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    try:
        result = args.handler(
            Run(args, SparkSession.getActiveSession() or build_session())
        )
    except (KerbsideError, AnalysisException) as error:
        print(f"kerbside: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        result = {"stream": result.id}
    print(json.dumps(result))
    return 0
