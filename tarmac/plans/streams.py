"""Jobs that run the streaming queries over the delivered records until the stream is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.bronze import BRONZE_COLUMNS
from tarmac.plans.silver import read_silver
from tarmac.session import new_run_dir
from tarmac.sources.schemas import BRONZE_SCHEMA
from tarmac.sources.flights import flight_records_path
from tarmac.sources.tables import child_names, read_current, read_table
from tarmac.streaming.flights import BATCH_BYTES, StreamingSilverMerge, record_stream, start_bronze_append, start_route_mart


def stored_record_stream(spark: SparkSession, input_dir: str, bytes_per_trigger: int | None = BATCH_BYTES) -> DataFrame:
    """The delivered records as a stream, whether the table is one file or a folder of files; with None, all of them in one micro-batch."""
    table = flight_records_path(input_dir)
    if child_names(spark, table) == [table.rsplit("/", 1)[1]]:
        return record_stream(spark, input_dir.rstrip("/"), "flight_records*.parquet", None, bytes_per_trigger)
    return record_stream(spark, table, files_per_trigger=None, bytes_per_trigger=bytes_per_trigger)


def streaming_bronze_append(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append records to bronze as a stream; return bronze after the whole stream."""
    run = new_run_dir(spark, "streaming_bronze_append")
    query = start_bronze_append(stored_record_stream(spark, input_dir), f"{run}/bronze", f"{run}/checkpoint")
    query.awaitTermination()
    return read_table(spark, f"{run}/bronze", BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


def streaming_route_mart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Maintain the route mart from the record stream; return the mart after the whole stream."""
    run = new_run_dir(spark, "streaming_route_mart")
    query = start_route_mart(spark, stored_record_stream(spark, input_dir), f"{run}/route_mart", f"{run}/checkpoint")
    query.awaitTermination()
    return read_current(spark, f"{run}/route_mart").select("route", "dep_hour", "avg_arr_delay", "avg_dep_delay")


def streaming_silver_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Maintain silver from the record stream with the insert-only merge; return final silver."""
    run = new_run_dir(spark, "streaming_silver_merge")
    merger = StreamingSilverMerge(spark, f"{run}/silver", f"{run}/applied_batches")
    query = merger.start(stored_record_stream(spark, input_dir, None), f"{run}/checkpoint")
    query.awaitTermination()
    return read_silver(spark, merger.table.current_path())
