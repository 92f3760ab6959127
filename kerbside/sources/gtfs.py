"""Reader for GTFS schedule feeds."""

import csv
from collections import defaultdict
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from kerbside.errors import InvalidFeedError
from kerbside.sources.files import Files
from kerbside.sources.scratch import create_scratch_dir

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
COLUMNS = {
    "stops": ("stop_id", "stop_name", "stop_lat", "stop_lon"),
    "routes": ("route_id", "route_short_name"),
    "trips": ("trip_id", "route_id", "direction_id", "trip_headsign", "shape_id"),
    "stop_times": ("trip_id", "stop_id", "stop_sequence"),
    "shapes": ("shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence"),
    "calendar": ("service_id", *WEEKDAYS, "start_date", "end_date"),
}
OPTIONAL_COLUMNS = {"route_short_name", "direction_id", "trip_headsign", "shape_id"}


class GtfsFeed:
    """A GTFS feed read from a zip archive or a directory of CSV files or gtfs_NAME.parquet tables.

    All columns are read as strings. Accessing a missing table raises ``InvalidFeedError``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = (
            _extract_archive(spark, path) if path.lower().endswith(".zip") else path
        )
        self._files = Files(spark, self._folder)

    @cached_property
    def stops(self) -> DataFrame:
        """Stops with their names and coordinates."""
        return self._read("stops")

    @cached_property
    def routes(self) -> DataFrame:
        """Lines with their rider-facing labels."""
        return self._read("routes")

    @cached_property
    def trips(self) -> DataFrame:
        """Scheduled trips for each line."""
        return self._read("trips")

    @cached_property
    def stop_times(self) -> DataFrame:
        """Stop sequence for each trip."""
        return self._read("stop_times")

    @cached_property
    def shapes(self) -> DataFrame:
        """Shape points along each route."""
        return self._read("shapes")

    @cached_property
    def calendar(self) -> DataFrame:
        """Operating days for each service."""
        return self._read("calendar")

    def _read(self, name: str) -> DataFrame:
        parquet_path = f"{self._folder}/gtfs_{name}.parquet"
        csv_path = f"{self._folder}/{name}.txt"
        if self._files.exists(parquet_path):
            schema = ", ".join(f"{column} STRING" for column in COLUMNS[name])
            return self._spark.read.load(parquet_path, "parquet", schema)
        if self._files.exists(csv_path):
            return _read_csv(self._spark, csv_path, COLUMNS[name])
        raise InvalidFeedError(f"the feed has no {name}.txt")


def _read_csv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Read columns using each file's header, since GTFS does not guarantee column order or count."""
    fs = Files(spark, path)
    paths_by_header = defaultdict(list)
    for file_path in fs.matching(f"{path}/[^_.]*") or [path]:
        column_names = next(csv.reader([fs.first_line(file_path)]), [])
        paths_by_header[tuple(name.strip() for name in column_names)].append(file_path)
    # multiLine prevents Spark from splitting large files, so enable it only if a field spans lines.
    unbalanced_quote_lines = spark.read.text(path).filter(
        """regexp_count(value, '"') % 2 = 1"""
    )
    options = {
        "header": True,
        "escape": '"',
        "multiLine": not unbalanced_quote_lines.isEmpty(),
    }

    def read_file_group(header: tuple[str, ...]) -> DataFrame:
        missing_columns = set(columns) - set(header) - OPTIONAL_COLUMNS
        if missing_columns:
            raise InvalidFeedError(
                f"{path} lacks the columns {', '.join(sorted(missing_columns))}"
            )
        fields = (
            f"{name if name in columns and header.index(name) == index else f'_{index}'} STRING"
            for index, name in enumerate(header)
        )
        return spark.read.csv(
            paths_by_header[header], ", ".join(fields), **options
        ).selectExpr(
            *(
                name if name in header else f"CAST(NULL AS STRING) AS {name}"
                for name in columns
            )
        )

    return reduce(DataFrame.union, map(read_file_group, paths_by_header))


def _extract_archive(spark: SparkSession, archive: str) -> str:
    """Extract the archive to shared storage so executors can read the files in parallel."""
    source_fs = Files(spark, archive)
    if not source_fs.exists(archive):
        raise InvalidFeedError(f"there is no feed at {archive}")
    scratch_dir = create_scratch_dir(spark)
    source_fs.unzip(
        archive,
        {f"{name}.txt" for name in COLUMNS},
        Files(spark, scratch_dir),
        scratch_dir,
    )
    return scratch_dir
