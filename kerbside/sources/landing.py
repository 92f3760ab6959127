"""Readers and explicit schemas for landing files delivered by upstream systems."""

from dataclasses import dataclass
from posixpath import split

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.literals import literal
from kerbside.functions.text import is_not_blank

REPLIES_DDL = """
    ingest_id STRING, ingested_at TIMESTAMP, resource_kind STRING, resource_key STRING,
    http_status INT, api_code STRING, api_description STRING, payload STRING"""
HISTORY_DDL = """
    stop_id STRING, line_id STRING, line_label STRING, direction_id INT, bus_id STRING,
    destination STRING, eta_seconds INT, datetime_polling TIMESTAMP, ingested_at TIMESTAMP,
    day_type STRING, map_ok BOOLEAN"""
REQUESTS_DDL = """
    request_id BIGINT, asked_at TIMESTAMP, intent STRING, stop_id STRING, line_ref STRING,
    direction_id INT, stop_text STRING, day_window STRING"""
MESSAGES_DDL = """
    message_id STRING, conv_id BIGINT, turn INT, speaker STRING, message_text STRING,
    lang STRING, sent_at TIMESTAMP, reply_to STRING, backend STRING, review STRING"""
QUESTIONS_DDL = (
    "question_id BIGINT, asked_at TIMESTAMP, question_text STRING, lang STRING"
)
VOTE_LOG_DDL = (
    "entry_id BIGINT, received_at TIMESTAMP, channel STRING, entry_json STRING"
)


@dataclass(frozen=True)
class Landing:
    """A Parquet or JSON Lines source: a single file or a directory that receives new files."""

    path: str
    schema: str
    format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available rows as a batch DataFrame."""
        return spark.read.load(self.path, self.format, self.schema)

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        # File stream sources reject a single file path, but accept a glob that matches it.
        parent, name = split(self.path.rstrip("/"))
        pattern = f"{parent or '.'}/{{{name}}}"
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return spark.readStream.load(pattern, self.format, self.schema, **options)


def read_vote_lines(spark: SparkSession, path: str, channel: str) -> DataFrame:
    """Read one front end's JSON Lines logs into the vote log schema, skipping blank lines.

    ``entry_id`` hashes the file path, the line text and its occurrence number within the file, so
    it stays stable as the file grows. ``received_at`` is unknown and set to null.
    """
    return (
        spark.read.text(path)
        .filter(is_not_blank("value"))
        .selectExpr("_metadata.file_path AS file", "value AS entry_json")
        .groupBy("file", "entry_json")
        .count()
        .selectExpr("*", "explode(sequence(1, count)) AS occurrence")
        .selectExpr(
            "xxhash64(file, entry_json, occurrence) AS entry_id",
            "CAST(NULL AS TIMESTAMP) AS received_at",
            f"{literal(channel)} AS channel",
            "entry_json",
        )
    )


def read_alert_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read binary alert snapshots (one directory per feed) as replies with a ``content`` payload."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        "sha2(concat(path, unix_micros(modificationTime)), 256) AS ingest_id",
        "modificationTime AS ingested_at",
        "split_part(path, '/', -2) AS resource_key",
        "'servicealerts' AS resource_kind",
        "200 AS http_status",
        "CAST(NULL AS STRING) AS api_code",
        "CAST(NULL AS STRING) AS api_description",
        "content",
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores before parsing.

    JSON and chat text compress so well that one split can take minutes to process. A scan that
    already uses at least half of the cores is returned as is, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
