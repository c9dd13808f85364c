"""Layout rewrite keeps rows and compacts files; streaming jobs resume without double counting."""

import os
from collections import Counter

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from test_plans import plan_text

from tarmac.plans import bronze, streams
from tarmac.plans.bronze import bronze_rows
from tarmac.plans.silver import file_ranges, optimize_silver_layout, read_silver, silver_rows
from tarmac.sources.flights import read_flight_records
from tarmac.sources.schemas import FLIGHT_RECORD_COLUMNS, SILVER_PARTITION_COLUMNS
from tarmac.sources.tables import VersionedTable, child_names, create_table, data_file_count, read_current, read_table
from tarmac.streaming.flights import StreamingSilverMerge, record_stream, start_bronze_append, start_route_mart


def test_layout_keeps_rows_clusters_and_compacts(spark, data_root, scratch):
    silver = silver_rows(bronze_rows(read_flight_records(spark, os.path.join(data_root, "sf0.001"))))
    table = VersionedTable(spark, f"{scratch}/silver")
    first = table.next_path()
    # Many small files, as a stream of small loads leaves them.
    silver.repartition(12).write.partitionBy(*SILVER_PARTITION_COLUMNS).parquet(first)
    before = data_file_count(spark, first)
    rewritten = optimize_silver_layout(spark, f"{scratch}/silver")
    assert table.current_path() == rewritten != first
    assert data_file_count(spark, rewritten) < before
    assert Counter(tuple(r) for r in read_silver(spark, rewritten).collect()) == Counter(tuple(r) for r in read_silver(spark, first).collect())
    one_date = f"{rewritten}/FlightDate=2024-03-05"
    assert data_file_count(spark, one_date) == 1
    routes = [r.route for r in spark.read.parquet(one_date).select("route").collect()]
    assert routes == sorted(routes, key=lambda x: (x is not None, x))


def test_streams_restart_without_double_counting(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    stream = record_stream(spark, src, "flight_records*.parquet")
    for _ in range(2):
        start_bronze_append(stream, f"{scratch}/bronze", f"{scratch}/cp_bronze").awaitTermination()
        start_route_mart(spark, stream, f"{scratch}/mart", f"{scratch}/cp_mart").awaitTermination()
        StreamingSilverMerge(spark, f"{scratch}/silver", f"{scratch}/applied").start(stream, f"{scratch}/cp_silver").awaitTermination()
    records = read_flight_records(spark, src)
    assert read_table(spark, f"{scratch}/bronze").count() == records.where(F.col("FlightDate").isNotNull()).count()
    mart = read_current(spark, f"{scratch}/mart")
    assert mart.count() == silver_rows(bronze_rows(records)).select("route", "dep_hour").distinct().count()
    silver = read_silver(spark, VersionedTable(spark, f"{scratch}/silver").current_path())
    from tarmac.plans.silver import replayed_silver

    assert Counter(tuple(r) for r in silver.collect()) == Counter(tuple(r) for r in replayed_silver(records).collect())


def test_streams_over_several_landed_files(spark, data_root, scratch):
    import datetime as dt

    from tarmac.plans.silver import replayed_silver

    records = read_flight_records(spark, os.path.join(data_root, "sf0.001"))
    # Deliveries land as four files, each holding several deliveries, oldest first.
    cuts = [dt.datetime(2024, 3, d, 6) for d in (1, 9, 17, 25)] + [dt.datetime(2024, 5, 1)]
    landing = f"{scratch}/landing"
    for lo, hi in zip(cuts, cuts[1:]):
        part = records.where((F.col("delivered_at") >= F.lit(lo)) & (F.col("delivered_at") < F.lit(hi)))
        part.coalesce(1).write.mode("append").parquet(landing)
    stream = record_stream(spark, landing, "*.parquet")
    merger = StreamingSilverMerge(spark, f"{scratch}/silver", f"{scratch}/applied")
    merger.start(stream, f"{scratch}/cp_silver").awaitTermination()
    start_route_mart(spark, stream, f"{scratch}/mart", f"{scratch}/cp_mart").awaitTermination()
    assert read_table(spark, f"{scratch}/applied").count() == 4
    silver = read_silver(spark, merger.table.current_path())
    assert Counter(tuple(r) for r in silver.collect()) == Counter(tuple(r) for r in replayed_silver(records).collect())
    mart = {(r.route, r.dep_hour): (r.avg_arr_delay, r.avg_dep_delay) for r in read_current(spark, f"{scratch}/mart").collect()}
    from tarmac.plans.gold import delay_marts

    batch = {(r.route, r.dep_hour): (r.avg_arr_delay, r.avg_dep_delay) for r in delay_marts(silver_rows(bronze_rows(records)))["route_mart"].collect()}
    assert mart.keys() == batch.keys()
    assert all(abs(mart[k][0] - batch[k][0]) < 1e-9 and abs(mart[k][1] - batch[k][1]) < 1e-9 for k in mart)


def test_stream_append_fails_on_an_unparseable_date(spark, data_root, scratch):
    import pytest
    from pyspark.errors import StreamingQueryException

    records = read_flight_records(spark, os.path.join(data_root, "sf0.001")).limit(5)
    # A made-up impossible date in an otherwise real record.
    records.withColumn("FlightDate", F.lit("2024-13-01")).coalesce(1).write.parquet(f"{scratch}/landing")
    query = start_bronze_append(record_stream(spark, f"{scratch}/landing"), f"{scratch}/bronze", f"{scratch}/cp")
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()


def test_streams_read_a_table_of_many_files(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    records = read_table(spark, f"{source}/flight_records.parquet")
    records.repartition(6).write.parquet(f"{scratch}/flight_records.parquet")
    for job in (streams.streaming_bronze_append, streams.streaming_route_mart, streams.streaming_silver_merge):
        whole, parts = job(spark, source), job(spark, scratch)
        assert whole.count() == parts.count() > 0


def test_partitioned_writes_leave_few_files(spark, data_root, scratch):
    records = read_table(spark, f"{data_root}/sf0.001/flight_records.parquet").where("FlightDate is not null")
    create_table(records.repartition(8), f"{scratch}/table", ["FlightDate"])
    assert data_file_count(spark, f"{scratch}/table") < 2 * records.select("FlightDate").distinct().count()


def test_a_delivery_may_span_micro_batches(spark, data_root, scratch):
    from tarmac.plans.silver import replayed_silver

    records = read_flight_records(spark, os.path.join(data_root, "sf0.001")).where("delivered_at < timestamp_ntz'2024-03-06 00:00:00'")
    merger = StreamingSilverMerge(spark, f"{scratch}/silver", f"{scratch}/applied")
    epoch = 0
    for load in sorted(r[0] for r in records.select("delivered_at").distinct().collect()):
        delivery = records.where(F.col("delivered_at") == F.lit(load))
        for half in (0, 1):
            merger.apply_batch(delivery.where(F.pmod("record_id", F.lit(2)) == half), epoch)
            epoch += 1
    merger.apply_batch(records, epoch - 1)  # replayed after a restart
    got = read_silver(spark, merger.table.current_path())
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, replayed_silver(records).collect()))


def test_streams_take_many_small_files_in_one_micro_batch(spark, data_root, scratch):
    records = read_flight_records(spark, os.path.join(data_root, "sf0.001"))
    records.repartition(6).write.parquet(f"{scratch}/flight_records.parquet")
    start_route_mart(spark, streams.stored_record_stream(spark, scratch), f"{scratch}/mart", f"{scratch}/cp").awaitTermination()
    assert [name for name in child_names(spark, f"{scratch}/cp/commits") if name.isdigit()] == ["0"]


def test_file_ranges_count_before_they_sort(spark, scratch):
    spark.createDataFrame([("BA",), ("AB",), ("AB",), (None,)], "route string").coalesce(1).write.parquet(f"{scratch}/rows")
    ranges = file_ranges(spark.read.parquet(f"{scratch}/rows"))
    assert [(r["first"], r["last"], r["rows"]) for r in ranges.collect()] == [("AB", "BA", 4)]
    plan = ranges._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert "HashAggregate" in [line for line in plan if "Aggregate" in line][-1]


def test_a_load_shuffles_its_rows_once_and_writes_them_unsorted(spark, scratch, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: seen.append((int(spark.conf.get(setting)), plan_text(self._df))) or write(self, path))
    records = spark.createDataFrame([(i, f"2024-01-{i % 20 + 1:02d}") for i in range(100)], "record_id long, FlightDate string")
    bronze.BronzeIngest(spark, f"{scratch}/bronze").run(records.select(*[F.col(c) if c in records.columns else F.lit(None).alias(c) for c in FLIGHT_RECORD_COLUMNS]), F.lit("all"))
    ((files, plan),) = seen
    assert files > 0 and "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and plan.count("hashpartitioning(") == 1
