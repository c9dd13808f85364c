"""Structured Streaming versions of the bronze append, the route mart and the silver merge.

The record table is read as a file stream; every query keeps its progress in
a checkpoint location, so a restart after a stop resumes where it left off.

* Bronze append: a Parquet file sink, whose commit log makes every row land
  exactly once.
* Route mart: a streaming aggregation (state keeps sum and count per route
  and hour); every micro-batch writes the complete mart as a new table
  version, so a replayed batch rewrites the same result.
* Silver merge: ``foreachBatch`` applies each micro-batch's deliveries in
  ascending ``delivered_at`` with the one-pass load replay against the stored
  silver, and records each applied batch so a replay does not apply it twice. A
  delivery may span micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.merge import replay_insert_only_loads
from tarmac.plans.bronze import bronze_rows
from tarmac.plans.gold import MART_MEASURES
from tarmac.plans.silver import add_merged_rows, load_dates, merged_loads, read_silver, silver_rows, started_version
from tarmac.sources.schemas import FLIGHT_RECORD_SCHEMA, SILVER_MERGE_KEYS
from tarmac.sources.tables import VersionedTable, append_table, path_exists, replace_table


# What a micro-batch takes of a backlog. Every batch costs a fixed number of tasks, so small ones would make many files slow.
BATCH_BYTES = 1 << 30


def record_stream(
    spark: SparkSession, directory: str, file_glob: str = "*.parquet", files_per_trigger: int | None = 1, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Delivered records read as a stream of the Parquet files landing in ``directory``.

    Files whose names match ``file_glob`` are picked up in arrival order, one
    per micro-batch by default; with ``files_per_trigger`` None, all that have landed. With ``bytes_per_trigger``, a
    micro-batch instead takes files up to that size together, and always at least one.
    """
    reader = spark.readStream.schema(FLIGHT_RECORD_SCHEMA).option("pathGlobFilter", file_glob)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    elif files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(directory)


def start_bronze_append(records: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every dated record, plus its parsed ``Date``, to bronze exactly once."""
    writer = (
        bronze_rows(records)
        .writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_route_mart(spark: SparkSession, records: DataFrame, mart_base: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the route and departure-hour delay mart current as records arrive."""
    silver = silver_rows(bronze_rows(records))
    mart = silver.groupBy("route", "dep_hour").agg(
        *[F.avg(F.col(src)).cast("double").alias(out) for out, src in MART_MEASURES.items()]
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        replace_table(spark, batch, mart_base)

    writer = (
        mart.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class StreamingSilverMerge:
    """Merge each micro-batch of deliveries into silver insert-only, loads in ``delivered_at`` order.

    Deliveries must arrive in that order across micro-batches, but one may span several: its rows are stored with their
    ``delivered_at``, so later rows of a key's first delivery still come in. A layout rewrite drops that column, so run it between deliveries.
    """

    def __init__(self, spark: SparkSession, silver_base: str, log_path: str, load_col: str = "delivered_at"):
        self.spark = spark
        self.table = VersionedTable(spark, silver_base)
        self.log_path = log_path
        self.load_col = load_col

    def _applied(self, epoch: int) -> bool:
        current = self.table.current_path()
        if current and f"batch{epoch}" in merged_loads(self.spark, current):
            return True
        if not path_exists(self.spark, self.log_path):
            return False
        return self.spark.read.schema("epoch bigint").parquet(self.log_path).where(F.col("epoch") == epoch).limit(1).count() > 0

    def apply_batch(self, batch: DataFrame, epoch: int) -> None:
        if self._applied(epoch):
            return
        rows = silver_rows(bronze_rows(batch), keep=[self.load_col])
        current = started_version(rows, self.table)
        target = read_silver(self.spark, current, self.load_col).where(F.col("FlightDate").isin(load_dates(rows)))
        add_merged_rows(replay_insert_only_loads(rows, SILVER_MERGE_KEYS, self.load_col, target), current, f"batch{epoch}")
        append_table(self.spark.createDataFrame([(epoch,)], "epoch bigint"), self.log_path)

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
