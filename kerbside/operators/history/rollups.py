"""Audits, history reconstruction and aggregations over the stored poll facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.keys import POLL_FACT_ENTITY_KEY, row_key
from kerbside.functions.times import MINUTE_S, time_bucket_start, utc_date
from kerbside.operators.common.sizing import estimate_num_partitions
from kerbside.operators.history.headways import QUANTILE_ACCURACY
from kerbside.operators.network.served import STOP_LINE_KEY

STATUS_WINDOW_S = 5 * MINUTE_S

_IS_MAPPED = "map_ok AND line_id IS NOT NULL"


def duplicate_keys(facts: DataFrame) -> DataFrame:
    """Return duplicate row keys, flagging those with conflicting ETAs."""
    return (
        facts.groupBy(
            expr(f"{POLL_FACT_ENTITY_KEY} AS subject"),
            expr(f"{time_bucket_start('datetime_polling', 1)} AS second"),
        )
        .agg(
            expr("count(*) AS copies"),
            expr("min(ingested_at) AS first_ingested_at"),
            expr("max(ingested_at) AS last_ingested_at"),
            expr("""count(eta_seconds) > 0
                AND (count(eta_seconds) < count(*) OR min(eta_seconds) < max(eta_seconds))
                AS eta_conflict"""),
        )
        .filter("copies > 1")
        .selectExpr(
            f"{row_key('subject', 'second')} AS _rk", "* EXCEPT (subject, second)"
        )
    )


def build_slot_history(facts: DataFrame) -> DataFrame:
    """Return the next two buses for each stop, line and direction at each poll time."""
    poll_keys = ["datetime_polling", *STOP_LINE_KEY]
    eta_window = f"PARTITION BY {', '.join(poll_keys)} ORDER BY eta NULLS LAST, bus_id"
    unbounded_window = (
        f"{eta_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        facts.filter(f"{_IS_MAPPED} AND direction_id IS NOT NULL")
        .groupBy(*poll_keys, expr("if(eta_seconds IS NULL, NULL, bus_id) AS bus_id"))
        .agg(expr("min(if(bus_id IS NULL, NULL, eta_seconds)) AS eta"))
        .selectExpr(
            *STOP_LINE_KEY,
            "datetime_polling",
            "eta AS eta_seconds_1",
            "bus_id AS bus_id_1",
            f"lead(eta) OVER ({eta_window}) AS eta_seconds_2",
            f"lead(bus_id) OVER ({eta_window}) AS bus_id_2",
            f"CAST(greatest(count(eta) OVER ({unbounded_window}) - 2, 0) AS INT) AS dropped_buses",
            f"row_number() OVER ({eta_window}) AS slot",
        )
        .filter("slot = 1")
        .drop("slot")
    )


def aggregate_line_status(facts: DataFrame) -> DataFrame:
    """Aggregate service metrics per line and five-minute window. A check is one poll of a stop."""
    group_keys = ["line_id", "window_start"]
    mapped_facts = facts.filter(_IS_MAPPED).selectExpr(
        "*", f"{time_bucket_start('datetime_polling', STATUS_WINDOW_S)} AS window_start"
    )
    checks = mapped_facts.groupBy(*group_keys, "stop_id", "datetime_polling").agg(
        expr("min(if(bus_id IS NULL, NULL, eta_seconds)) AS wait")
    )
    # Union stop rows (null bus_id) with bus rows (null stop_id) so one groupBy deduplicates both.
    return (
        checks.unionByName(
            mapped_facts.selectExpr(*group_keys, "bus_id"), allowMissingColumns=True
        )
        .groupBy(*group_keys, "stop_id", "bus_id")
        .agg(
            expr("count(datetime_polling) AS checks"),
            expr("count(wait) AS waits"),
            expr("sum(wait) AS waited"),
        )
        .groupBy(*group_keys)
        .agg(
            expr("sum(checks) AS checks"),
            expr("sum(waits) AS checks_with_bus"),
            expr("count(stop_id) AS stops"),
            expr("count(bus_id) AS buses"),
            expr("try_divide(sum(waited), sum(waits)) AS mean_wait_seconds"),
        )
    )


def compute_wait_percentiles(facts: DataFrame) -> DataFrame:
    """Compute the approximate p50 and p90 wait for the next bus per line and day type."""
    has_required_fields = (
        "bus_id IS NOT NULL AND eta_seconds IS NOT NULL AND day_type IS NOT NULL"
    )
    return (
        facts.filter(f"{_IS_MAPPED} AND {has_required_fields}")
        .groupBy("line_id", "day_type", "stop_id", "datetime_polling")
        .agg(expr("CAST(min(eta_seconds) AS DOUBLE) AS wait"))
        .groupBy("line_id", "day_type")
        .agg(
            expr("count(*) AS waits"),
            expr(
                f"percentile_approx(wait, array(0.5, 0.9), {QUANTILE_ACCURACY}) AS at"
            ),
        )
        .selectExpr("* EXCEPT (at)", "at[0] AS p50_seconds", "at[1] AS p90_seconds")
    )


def compute_daily_control_totals(facts: DataFrame) -> DataFrame:
    """Compute control totals per UTC poll date to detect missing, duplicate or modified rows.

    Nearly all rows are distinct, so they are repartitioned before grouping. Otherwise partial
    aggregation would make each scan task hold every row of its input files.
    """
    return (
        facts.repartition(estimate_num_partitions(facts), *facts.columns)
        .groupBy(*facts.columns)
        .agg(expr("count(*) AS copies"))
        .groupBy(expr(f"{utc_date('datetime_polling')} AS poll_date"))
        .agg(
            expr("sum(copies) AS row_count"),
            expr("count(*) AS distinct_rows"),
            expr("sum(copies * eta_seconds) AS eta_sum"),
            expr("max(ingested_at) AS last_ingested_at"),
        )
    )
