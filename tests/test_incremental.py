"""Bronze batches and silver merges: resume after a stop, re-applying, and the one-pass replay."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tarmac.plans.bronze import BronzeIngest, bronze_rows, bronze_successive_loads, read_bronze
from tarmac.plans.silver import IncrementalSilverMerge, added_folder, read_silver, replayed_silver, silver_rows
from tarmac.sources.flights import read_flight_records


def multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_two_loads_with_shared_days_keep_all_rows(spark, data_root, scratch):
    records = read_flight_records(spark, os.path.join(data_root, "sf0.001"))
    dated = records.where(F.col("FlightDate").isNotNull())
    early = F.col("delivered_at") < F.lit(dt.datetime(2024, 3, 15))
    ingest = BronzeIngest(spark, f"{scratch}/bronze")
    assert [n for _, n in ingest.run(records.where(early), F.lit("first half"))] == [0, 1]
    assert ingest.run(records.where(~early), F.lit("second half"))[0] == ("second half", 0)
    assert ingest.run(records, F.when(early, "first half").otherwise("second half")) == []
    assert multiset(read_bronze(spark, f"{scratch}/bronze").drop("batch_id", "Date")) == multiset(dated)


def test_an_interrupted_load_is_written_again_in_full(spark, data_root, scratch):
    records = read_flight_records(spark, os.path.join(data_root, "sf0.001"))
    ingest = BronzeIngest(spark, f"{scratch}/bronze")
    # As after a stop: one batch is stored, but the write never finished.
    bronze_rows(records.limit(50)).write.parquet(f"{scratch}/bronze/run=stopped/load=all/batch_id=0")
    assert ingest.stored_loads() == set() and read_bronze(spark, f"{scratch}/bronze").count() == 0
    assert len(ingest.run(records, F.lit("all"))) == 5
    assert read_bronze(spark, f"{scratch}/bronze").count() == records.where("FlightDate is not null").count()


def test_each_delivery_has_batches_of_its_own(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = bronze_successive_loads(spark, folder)
    days = got.select("delivered_at", "FlightDate", "batch_id").distinct().toPandas()
    rank = days.groupby("delivered_at")["FlightDate"].rank().astype(int)
    assert (days["batch_id"] == (rank - 1) // 7).all()
    assert got.count() == read_flight_records(spark, folder).where("FlightDate is not null").count()


def test_an_unfinished_log_does_not_stop_a_restart(spark, data_root, scratch):
    records = read_flight_records(spark, os.path.join(data_root, "sf0.001")).where(F.col("delivered_at") < F.lit(dt.datetime(2024, 3, 4)))
    os.makedirs(f"{scratch}/loads/_temporary")
    merger = IncrementalSilverMerge(spark, f"{scratch}/silver", f"{scratch}/loads")
    assert merger.run(records) == records.select("delivered_at").distinct().count()


def test_incremental_merge_resumes_and_equals_replay(spark, data_root, scratch):
    records = read_flight_records(spark, os.path.join(data_root, "sf0.001"))
    first = records.where(F.col("delivered_at") < F.lit(dt.datetime(2024, 3, 6, 6)))
    merger = IncrementalSilverMerge(spark, f"{scratch}/silver", f"{scratch}/loads")
    for load in merger.pending_loads(first)[:2]:
        merger.apply(first, load)
    merger.run(first)
    assert merger.pending_loads(first) == []
    got = read_silver(spark, merger.table.current_path())
    assert multiset(got) == multiset(replayed_silver(first))


def test_reapplying_a_load_inserts_only_null_keys(spark, scratch):
    schema = (
        "record_id bigint, delivered_at timestamp_ntz, FlightDate string, Flight_Number_Marketing_Airline bigint, "
        "Marketing_Airline_Network string, Origin string, Dest string, DepTime string, ArrTime string, "
        "DepDelayMinutes double, ArrDelayMinutes double, Cancelled double, Distance double, Year bigint"
    )
    t = dt.datetime(2024, 3, 2, 6)
    rows = [
        (1, t, "2024-03-01", 10, "AA", "A", "B", "0700", "0800", 0.0, 5.0, 0.0, 100.0, 2024),
        (2, t, "2024-03-01", None, "AA", "A", "B", "0700", "0800", 0.0, 5.0, 0.0, 100.0, 2024),
    ]
    records = spark.createDataFrame(rows, schema)
    merger = IncrementalSilverMerge(spark, f"{scratch}/silver", f"{scratch}/loads")
    merger.run(records)
    merger.apply(records, t)
    got = read_silver(spark, merger.table.current_path())
    assert got.where(F.col("Flight_Number_Marketing_Airline").isNull()).count() == 2
    assert got.where(F.col("Flight_Number_Marketing_Airline") == 10).count() == 1


def test_repeated_refresh_inserts_nothing(spark, data_root, scratch):
    from tarmac.plans.silver import refresh_silver

    records = read_flight_records(spark, os.path.join(data_root, "sf0.001"))
    first = refresh_silver(spark, bronze_rows(records), f"{scratch}/silver")
    n = read_silver(spark, first).count()
    again = refresh_silver(spark, bronze_rows(records), f"{scratch}/silver")
    assert again == first
    assert read_silver(spark, again).count() == n


def test_bronze_ingest_from_raw_csv_files(spark, data_root, scratch):
    from tarmac.sources.flights import read_flight_csv

    records = read_flight_records(spark, os.path.join(data_root, "sf0.001"))
    records.write.option("header", True).option("escape", '"').csv(f"{scratch}/raw")
    ingest = BronzeIngest(spark, f"{scratch}/bronze")
    assert len(ingest.run(read_flight_csv(spark, f"{scratch}/raw"), F.lit("export"))) == 5
    stored = read_bronze(spark, f"{scratch}/bronze")
    assert stored.count() == records.where(F.col("FlightDate").isNotNull()).count()
    assert stored.where(F.col("DepTime").startswith("0")).count() > 0


def test_a_stopped_merge_leaves_no_rows_and_runs_again_in_full(spark, data_root, scratch):
    records = read_flight_records(spark, os.path.join(data_root, "sf0.001")).where(F.col("delivered_at") < F.lit(dt.datetime(2024, 3, 6)))
    merger = IncrementalSilverMerge(spark, f"{scratch}/silver", f"{scratch}/loads")
    first, second, *_ = merger.pending_loads(records)
    merger.apply(records, first)
    version = merger.table.current_path()
    # As after a stop midway: some rows of the second load are stored, but the write never finished.
    part = silver_rows(records.where(F.col("delivered_at") == F.lit(second))).limit(5)
    part.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("FlightDate").parquet(f"{added_folder(version)}/load=stopped.1")
    merger.run(records)
    assert multiset(read_silver(spark, merger.table.current_path())) == multiset(replayed_silver(records))


def test_a_stored_load_missing_from_the_log_is_not_applied_twice(spark, data_root, scratch):
    records = read_flight_records(spark, os.path.join(data_root, "sf0.001")).where(F.col("delivered_at") < F.lit(dt.datetime(2024, 3, 4)))
    # Without flight numbers every row would be inserted again.
    records = records.withColumn("Flight_Number_Marketing_Airline", F.lit(None).cast("long"))
    IncrementalSilverMerge(spark, f"{scratch}/silver", f"{scratch}/loads").run(records)
    restarted = IncrementalSilverMerge(spark, f"{scratch}/silver", f"{scratch}/another-log")
    assert restarted.run(records) == 0 and len(restarted.applied_loads()) > 0
    assert multiset(read_silver(spark, restarted.table.current_path())) == multiset(replayed_silver(records))
