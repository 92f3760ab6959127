"""Jobs that answer riders' requests and questions from the stored tables."""

from functools import partial

from pyspark.sql import DataFrame

from kerbside.jobs.catalog import stored_catalog
from kerbside.jobs.integrity import require_tables_exist
from kerbside.operators.chat import answering
from kerbside.operators.serving import lookups, stop_search
from kerbside.session import run_concurrently
from kerbside.sources import tables
from kerbside.sources.lakehouse import Lakehouse


def answer_requests(
    lake: Lakehouse, requests: DataFrame, output_dir: str
) -> dict[str, str]:
    """Write each lookup type's answers to a new folder under ``output_dir`` and return the paths.

    Stop boards come from the next-bus table and polylines from the map export. If those jobs have
    not run, the corresponding requests return no results.
    """
    require_tables_exist(lake, tables.STOP_LINE_SERVICE)
    service = lake.read(tables.STOP_LINE_SERVICE)
    catalog = stored_catalog(lake)
    answers = {
        "line_etas": lookups.line_etas(requests, service),
        "line_alerts": lookups.line_alerts(requests, service),
        "line_frequencies": lookups.line_frequencies(requests, service),
        "stop_boards": lookups.stop_boards(requests, lake.read(tables.NEXT_BUS)),
        "stop_lines": lookups.get_scheduled_lines(requests, catalog),
        "route_polylines": lookups.route_polylines(
            requests, lake.read(tables.ROUTE_SHAPES)
        ),
        "stops_by_name": stop_search.find_matching_stops(requests, catalog.stops),
        "lines_by_name": stop_search.find_lines_by_stop_name(requests, catalog),
    }
    output_paths = {kind: f"{output_dir}/{kind}" for kind in answers}
    write_tasks = (
        partial(answers[kind].write.parquet, path)
        for kind, path in output_paths.items()
    )
    run_concurrently(lake.spark, *write_tasks)
    return output_paths


def answer_questions(
    lake: Lakehouse, questions: DataFrame, output_dir: str
) -> dict[str, str]:
    """Write a reply for each free-text question to the new folder ``output_dir``.

    Until headways have been computed, replies report the frequency as not yet known.
    """
    require_tables_exist(lake, tables.STOP_LINE_SERVICE)
    service = lake.read(tables.STOP_LINE_SERVICE)
    stops = stored_catalog(lake).stops
    headways = lake.read(tables.PASSAGE_HEADWAYS)
    answering.answer_questions(questions, service, stops, headways).write.parquet(
        output_dir
    )
    return {"replies": output_dir}
