"""Helpers for running streaming queries that write to the lakehouse."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.sources.lakehouse import Lakehouse


def start(
    name: str,
    lake: Lakehouse,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``process_batch``.

    With a trigger ``interval`` such as '60 seconds', the query runs until it is stopped. Without
    one, it processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        process_batch(batch_df)

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
        .start(checkpointLocation=lake.checkpoint(name))
    )


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even with no new data, without adding any rows.

    Time-dependent results such as staleness change most when no data arrives, as in an outage.
    """
    heartbeat_df = stream_df.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    return stream_df.unionByName(
        heartbeat_df.filter("false").select(), allowMissingColumns=True
    )


def run_incremental[Report](
    name: str,
    lake: Lakehouse,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], Report],
) -> list[Report]:
    """Run a scheduled job on all unprocessed input and return each micro-batch's report.

    Progress is tracked by file rather than by timestamp, so late-arriving rows are never missed.
    """
    reports: list[Report] = []
    failures: list[Exception] = []

    def handle_batch(batch_df: DataFrame) -> None:
        try:
            reports.append(process_batch(batch_df))
        except Exception as error:
            failures.append(error)
            raise

    try:
        start(name, lake, stream_df, handle_batch).awaitTermination()
    except StreamingQueryException as query_error:
        raise next(iter(failures), query_error) from None
    return reports
