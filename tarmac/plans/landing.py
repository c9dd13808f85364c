"""Jobs over raw landed CSV files: ingest, quarantine, audit and merge into silver."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parsing import strict_iso_date
from tarmac.plans.bronze import bronze_rows
from tarmac.plans.silver import merge_into_silver, refresh_silver, silver_rows
from tarmac.session import new_run_dir
from tarmac.sources.csv_drops import (
    CSV_COLUMNS,
    accepted_rows,
    file_audit,
    parse_landed_lines,
    read_csv_drops,
    rejected_lines,
)
from tarmac.sources.flights import read_flight_records
from tarmac.sources.schemas import SILVER_COLUMNS
from tarmac.sources.tables import VersionedTable, append_table, read_table


def ingest_landed_files(parsed: DataFrame, bronze_path: str, quarantine_path: str) -> None:
    """Append accepted rows (with the parsed ``Date``) to bronze and rejected lines to quarantine.

    The parsed lines are persisted so both writes share one parse.
    """
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = accepted_rows(parsed).withColumn("Date", strict_iso_date(F.col("FlightDate")))
        append_table(accepted, bronze_path)
        append_table(rejected_lines(parsed), quarantine_path)
    finally:
        parsed.unpersist()


def land_files(spark: SparkSession, input_dir: str, run: str) -> str:
    """Ingest the landed files into ``run``; returns the landed bronze table's path."""
    ingest_landed_files(parse_landed_lines(read_csv_drops(spark, input_dir)), f"{run}/bronze", f"{run}/quarantine")
    return f"{run}/bronze"


def landed_silver_rows(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Stored landed rows that pass the silver cleaning, derived as in silver."""
    return silver_rows(read_table(spark, bronze_path), keep=["file_name", "line_no"])


# Jobs over the landed files ------------------------------------------------------


def csv_drop_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse landed files into typed rows; accepted rows go to bronze, rejected ones to quarantine."""
    run = new_run_dir(spark, "csv_drop_ingest")
    ingest_landed_files(parse_landed_lines(read_csv_drops(spark, input_dir)), f"{run}/bronze", f"{run}/quarantine")
    return read_table(spark, f"{run}/bronze").select("file_name", "line_no", *CSV_COLUMNS)


def csv_drop_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rejected landed lines with the first reason each fails."""
    return rejected_lines(parse_landed_lines(read_csv_drops(spark, input_dir)))


def csv_drop_file_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per landed file: header shape, byte-order mark, line endings and line counts."""
    return file_audit(parse_landed_lines(read_csv_drops(spark, input_dir)))


def csv_drop_silver_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge cleaned landed rows insert-only into silver built from the delivered records.

    Returns the rows the merge inserted.
    """
    run = new_run_dir(spark, "csv_drop_silver_merge")
    refresh_silver(spark, bronze_rows(read_flight_records(spark, input_dir)), f"{run}/silver")
    table = VersionedTable(spark, f"{run}/silver")
    source = landed_silver_rows(spark, land_files(spark, input_dir, f"{run}/landed")).select(*SILVER_COLUMNS)
    inserted = merge_into_silver(spark, source, table, keep_inserted=True)
    return inserted.select(*SILVER_COLUMNS)
