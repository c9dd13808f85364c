"""Bronze: delivered flight records stored in batches of N distinct flight days.

Batch rules: a batch is N *observed* days in ascending order, rows with a
NULL ``FlightDate`` belong to no batch and are not written, nothing is
de-duplicated, and an unparseable date fails the load.

Batches are counted anew for every load, or for every run where a run brings many small loads such as files. A run writes all loads
that the table lacks to one new folder, ``run=<number>.<id>/load=<name>/batch_id=<n>``, in a single Spark job. Readers see only folders whose write has
committed, so a stop at any point leaves whole loads, and a restart writes the
others again in full. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.parsing import strict_iso_date
from tarmac.operators.batching import batch_sizes, day_batch_calendar
from tarmac.session import new_run_dir
from tarmac.sources.flights import read_flight_csv, read_flight_records
from tarmac.sources.schemas import BRONZE_SCHEMA, FLIGHT_RECORD_COLUMNS
from tarmac.sources.tables import child_names, committed_folders, create_table, staged_loads

DEFAULT_BATCH_SIZE_DAYS = 7
# Up to this many days of loads are sent to every task, so that finding a record's batch takes no shuffle of its own.
BROADCAST_DAYS = 100_000
BRONZE_COLUMNS = FLIGHT_RECORD_COLUMNS + ["Date"]
BRONZE_TABLE_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [T.StructField("batch_id", T.LongType(), True)])


def bronze_rows(records: DataFrame) -> DataFrame:
    """Records with a flight date, every column unchanged, plus the parsed ``Date``."""
    return records.where(F.col("FlightDate").isNotNull()).withColumn("Date", strict_iso_date(F.col("FlightDate")))


def read_bronze(spark: SparkSession, path: str, load: str | None = None) -> DataFrame:
    """The stored rows, of one load when it is named; other loads' folders are then not read."""
    stored = read_bronze_runs(spark, path)
    return (stored if load is None else stored.where(F.col("load") == load)).select(*BRONZE_COLUMNS, "batch_id")


def read_bronze_runs(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with their ``load`` and with ``load_no``, the number of the run that stored them, from 0."""
    runs = committed_folders(spark, path)
    schema = T.StructType([*BRONZE_TABLE_SCHEMA.fields, T.StructField("load", T.StringType()), T.StructField("run", T.StringType())])
    stored = spark.read.schema(schema).option("basePath", path).parquet(*runs) if runs else spark.createDataFrame([], schema)
    return stored.withColumn("load_no", F.substring_index("run", ".", 1).cast("long")).drop("run")


def load_name(load: Column) -> Column:
    return F.coalesce(load.cast("string"), F.lit("unnamed"))


def observed_days(records: DataFrame, load: Column) -> list[tuple[str, str]]:
    """Every load's flight dates: bounded by the calendar, not by the number of records."""
    return [tuple(r) for r in records.where("FlightDate is not null").select(load_name(load), "FlightDate").distinct().collect()]


class BronzeIngest:
    """Append loads to bronze, each in batches of ``batch_size_days`` of its distinct days."""

    def __init__(self, spark: SparkSession, bronze_path: str, batch_size_days: int = DEFAULT_BATCH_SIZE_DAYS):
        self.spark = spark
        self.bronze_path = bronze_path
        self.batch_size_days = batch_size_days

    def stored_loads(self) -> set[str]:
        """Names of the loads that the table holds."""
        folders = [name for run in committed_folders(self.spark, self.bronze_path) for name in child_names(self.spark, run)]
        return {unquote(name.removeprefix("load=")) for name in folders if name.startswith("load=")}

    def run(
        self, records: DataFrame, load: Column, batches_by_load: bool = True, days: list[tuple[str, str]] | None = None, gather: bool = True
    ) -> list[tuple[str, int]]:
        """Store the loads the table lacks; returns their (load, batch) pairs.

        ``load`` names each record's load; records without a name share the load ``unnamed``. A name that is already stored is
        skipped whole, so a new delivery needs a name of its own. Without ``batches_by_load``, all loads of the run share their batches.
        ``days``, when known, lists the loads' flight dates as of :func:`observed_days` and saves computing them.
        Without ``gather``, rows aren't shuffled into one file per batch, which suits a load of few batches and files.
        """
        named = records.withColumn("load", load_name(load))
        stored = self.stored_loads()
        pending = sorted(d for d in (observed_days(records, load) if days is None else days) if d[0] not in stored)
        if not pending:
            return []
        places: dict = {}
        for name, day in sorted(pending, key=lambda p: p[1]):
            of_load = places.setdefault(name if batches_by_load else None, {})
            of_load.setdefault(day, len(of_load) // self.batch_size_days)
        pending = [(name, day, places[name if batches_by_load else None][day]) for name, day in pending]
        calendar = self.spark.createDataFrame(pending, "load string, FlightDate string, batch_id bigint")
        if len(pending) <= BROADCAST_DAYS:
            calendar = F.broadcast(calendar)
        rows = bronze_rows(named).join(calendar, ["load", "FlightDate"]).select(*BRONZE_COLUMNS, "load", "batch_id")
        number = len(committed_folders(self.spark, self.bronze_path))
        create_table(rows, f"{self.bronze_path}/run={number:06d}.{uuid.uuid4().hex}", ["load", "batch_id"], gather)
        return sorted({(name, number) for name, _, number in pending})


def ingest_summary(records: DataFrame, batch_size_days: int = DEFAULT_BATCH_SIZE_DAYS) -> DataFrame:
    """Batch size, input rows, whole batches (rounded down) and batches written (rounded up)."""
    counted = records.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.col("FlightDate")).alias("days"),
    )
    n = F.lit(batch_size_days)
    return counted.select(
        F.lit(batch_size_days).cast("bigint").alias("batch_size_days"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.floor(F.col("days") / n).cast("bigint").alias("total_batches"),
        F.ceil(F.col("days") / n).cast("bigint").alias("batches_written"),
    )


# Jobs over the delivered records -------------------------------------------------


def lateness_profile(records: DataFrame) -> DataFrame:
    """Rows per delivery and days between flight date and delivery (NULL for a missing or invalid date).

    A delivery's lateness range is how many past ``FlightDate`` partitions an
    insert-only merge of that delivery has to read. One grouped count.
    """
    late = F.datediff(F.to_date(F.col("delivered_at")), F.try_to_date(F.col("FlightDate"), "yyyy-MM-dd"))
    return records.groupBy("delivered_at", late.cast("int").alias("lateness_days")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def delivery_lateness_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """How late each delivery's records are, in days after their flight date."""
    return lateness_profile(read_flight_records(spark, input_dir))


def bronze_day_batch_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load all records into an empty bronze location; return the stored bronze rows."""
    run = new_run_dir(spark, "bronze_day_batch_ingest")
    ingest = BronzeIngest(spark, f"{run}/bronze")
    ingest.run(read_flight_records(spark, input_dir), F.lit("all"))
    return read_bronze(spark, ingest.bronze_path)


def bronze_successive_loads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append every delivery to the table the earlier ones left, in batches of its own; return the stored bronze rows."""
    run = new_run_dir(spark, "bronze_successive_loads")
    ingest = BronzeIngest(spark, f"{run}/bronze")
    load_deliveries(ingest, read_flight_records(spark, input_dir), f"{run}/deliveries")
    return read_bronze(spark, ingest.bronze_path)


def load_deliveries(ingest: BronzeIngest, records: DataFrame, staged: str) -> None:
    """Load one delivery after another, oldest first. After a stop, a new call skips the stored ones."""
    days: dict = {}
    for delivered_at, day in records.where("FlightDate is not null").select("delivered_at", "FlightDate").distinct().collect():
        days.setdefault(delivered_at, []).append(day)
    for delivered_at, rows in staged_loads(records, "delivered_at", staged):
        name = "unnamed" if delivered_at is None else str(delivered_at)
        ingest.run(rows, F.lit(name), days=[(name, day) for day in days.get(delivered_at, [])], gather=False)


def load_csv_export(spark: SparkSession, export: str, bronze_path: str) -> DataFrame:
    """Append the CSV files under ``export`` that bronze lacks, whatever their column orders; return all stored rows.

    A file is known by its path below the folder, so the folder may grow between calls. The files of a call share their batches.
    """
    ingest = BronzeIngest(spark, bronze_path)
    new = read_flight_csv(spark, export, ingest.stored_loads(), "file")
    ingest.run(new, F.col("file"), batches_by_load=False)
    return read_bronze_runs(spark, bronze_path).select(*BRONZE_COLUMNS, "load_no", "batch_id")


def ingest_batch_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row describing the bronze load: batch size, input rows, whole and written batches."""
    return ingest_summary(read_flight_records(spark, input_dir))


def day_batch_calendar_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct flight day with its batch number and delivered row count."""
    cal = day_batch_calendar(read_flight_records(spark, input_dir), DEFAULT_BATCH_SIZE_DAYS)
    return cal.select("Date", "batch_id", "day_rows")


def bronze_batch_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each ingest batch's first and last day, number of days and rows."""
    cal = day_batch_calendar(read_flight_records(spark, input_dir), DEFAULT_BATCH_SIZE_DAYS)
    return batch_sizes(cal).select("batch_id", "first_day", "last_day", "days", "rows")


# Reference SQL (DuckDB, over the delivered records as ``flight_records``) ------------

# Each observed day with its 7-day batch number and row count.
DAY_BATCH_CALENDAR_SQL = """
WITH d AS (SELECT FlightDate, count(*) AS day_rows FROM flight_records WHERE FlightDate IS NOT NULL GROUP BY 1)
SELECT CAST(FlightDate AS DATE) AS Date,
       CAST((row_number() OVER (ORDER BY CAST(FlightDate AS DATE)) - 1) // 7 AS BIGINT) AS batch_id,
       CAST(day_rows AS BIGINT) AS day_rows
FROM d
"""

BRONZE_BATCH_SIZES_SQL = f"""
WITH c AS ({DAY_BATCH_CALENDAR_SQL})
SELECT batch_id, min(Date) AS first_day, max(Date) AS last_day, count(*) AS days, CAST(sum(day_rows) AS BIGINT) AS rows
FROM c GROUP BY batch_id
"""

INGEST_BATCH_SUMMARY_SQL = """
SELECT CAST(7 AS BIGINT) AS batch_size_days,
       count(*) AS total_rows,
       CAST(count(DISTINCT FlightDate) // 7 AS BIGINT) AS total_batches,
       CAST(ceil(count(DISTINCT FlightDate) / 7.0) AS BIGINT) AS batches_written
FROM flight_records
"""

BRONZE_DAY_BATCH_INGEST_SQL = f"""
WITH c AS ({DAY_BATCH_CALENDAR_SQL})
SELECT r.*, CAST(r.FlightDate AS DATE) AS Date, c.batch_id
FROM flight_records r JOIN c ON CAST(r.FlightDate AS DATE) = c.Date
"""

# Bronze after one delivery was loaded after another, each in batches of its own.
SUCCESSIVE_LOADS_SQL = """
WITH d AS (SELECT delivered_at, FlightDate, CAST((row_number() OVER (PARTITION BY delivered_at ORDER BY FlightDate) - 1) // 7 AS BIGINT) AS batch_id
           FROM (SELECT DISTINCT delivered_at, FlightDate FROM flight_records WHERE FlightDate IS NOT NULL))
SELECT r.*, CAST(r.FlightDate AS DATE) AS Date, batch_id
FROM flight_records r JOIN d ON r.FlightDate = d.FlightDate AND r.delivered_at IS NOT DISTINCT FROM d.delivered_at
"""

# Rows per delivery by days between flight date and delivery.
DELIVERY_LATENESS_PROFILE_SQL = """
SELECT delivered_at,
       CAST(date_diff('day', TRY_CAST(FlightDate AS DATE), CAST(delivered_at AS DATE)) AS INTEGER) AS lateness_days,
       count(*) AS rows
FROM flight_records GROUP BY 1, 2
"""

# Bronze after streaming every record: each dated record once, with its parsed date.
BRONZE_APPEND_SQL = """
SELECT *, CAST(FlightDate AS DATE) AS Date FROM flight_records WHERE FlightDate IS NOT NULL
"""

# Bronze as loaded from CSV files, which don't tell empty text from missing text.
CSV_EXPORT_BRONZE_SQL = f"""
WITH b AS ({BRONZE_DAY_BATCH_INGEST_SQL})
SELECT * REPLACE (nullif(DepTime, '') AS DepTime, nullif(ArrTime, '') AS ArrTime) FROM b
"""

# Bronze after an export folder was loaded after every seventh file and once more at the end. Every run has batches of its own.
GROWING_EXPORT_SQL = """
WITH files AS (
  SELECT source_file, CAST((row_number() OVER (ORDER BY source_file) - 1) // 7 AS BIGINT) AS load_no
  FROM (SELECT DISTINCT source_file FROM flight_records)),
r AS (SELECT * FROM flight_records JOIN files USING (source_file) WHERE FlightDate IS NOT NULL),
d AS (SELECT load_no, FlightDate, CAST((row_number() OVER (PARTITION BY load_no ORDER BY FlightDate) - 1) // 7 AS BIGINT) AS batch_id
      FROM (SELECT DISTINCT load_no, FlightDate FROM r))
SELECT r.* EXCLUDE (load_no) REPLACE (nullif(DepTime, '') AS DepTime, nullif(ArrTime, '') AS ArrTime), CAST(FlightDate AS DATE) AS Date, load_no, batch_id
FROM r JOIN d USING (load_no, FlightDate)
"""
