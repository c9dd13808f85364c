"""Jobs for what comes after the first load: CSV exports, corrections, the next export, the next week."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.plans import silver
from tarmac.plans.bronze import BronzeIngest, load_csv_export, load_deliveries, read_bronze_runs
from tarmac.plans.modeling import weekly_delay_backtest
from tarmac.plans.silver import apply_versions, file_skipping, read_latest_versions, silver_with_corrections
from tarmac.sources import tables
from tarmac.sources.flights import csv_layouts, read_flight_csv, read_flight_records


def test_csv_columns_bind_by_name_across_files(spark, scratch):
    os.makedirs(f"{scratch}/raw/later")
    with open(f"{scratch}/raw/one.csv", "w", encoding="utf-8", newline="") as f:
        f.write('Origin,Dest,DepTime,Remark\nAAA,BBB,0659,"two\nlines, ""quoted"""\n')
    with open(f"{scratch}/raw/later/two four.csv", "w", encoding="utf-8", newline="") as f:
        f.write("DepTime,Dest,Origin\n, DDD,CCC\n")
    rows = read_flight_csv(spark, f"{scratch}/raw").select("Origin", "Dest", "DepTime", "Remark", "Distance").collect()
    assert {tuple(r) for r in rows} == {("AAA", "BBB", "0659", 'two\nlines, "quoted"', None), ("CCC", " DDD", None, None, None)}


def test_corrections_may_come_in_any_order_and_twice(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    records = read_flight_records(spark, folder)
    late = F.col("delivered_at") >= F.to_timestamp_ntz(F.lit("2024-03-15 00:00:00"))
    for part in (records.where(late), records.where(~late), records.where(late)):
        apply_versions(part, f"{scratch}/silver")
    got, want = read_latest_versions(spark, f"{scratch}/silver"), silver_with_corrections(spark, folder)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_rows_read_for_a_route_equal_a_comparison_with_every_file(spark, data_root, scratch):
    from tarmac.plans.gold import silver_from_records

    silver = silver_from_records(spark, os.path.join(data_root, "sf0.001"))
    silver.repartition(6).write.partitionBy("FlightDate").parquet(f"{scratch}/before")
    silver.repartitionByRange(5, "route").write.partitionBy("FlightDate").parquet(f"{scratch}/after")
    ranges = {}
    for side in ("before", "after"):
        files = spark.read.parquet(f"{scratch}/{side}").groupBy(F.input_file_name()).agg(F.min("route"), F.max("route"), F.count("*"))
        ranges[side] = [tuple(r)[1:] for r in files.collect()]
    rows = file_skipping(spark, f"{scratch}/before", f"{scratch}/after").collect()
    assert len(rows) == silver.select("route").distinct().count()
    for r in rows:
        read = [sum(n for low, high, n in ranges[side] if low <= r.route <= high) for side in ("before", "after")]
        assert [r.rows_read_before, r.rows_read_after] == read and r.matching_rows <= min(read)
    assert sum(r.rows_read_after for r in rows) < sum(r.rows_read_before for r in rows)


def test_backtest_trains_on_all_earlier_weeks(spark, data_root):
    weeks = weekly_delay_backtest(spark, os.path.join(data_root, "sf0.001")).orderBy("week").collect()
    assert [w.week for w in weeks] == [1, 2, 3, 4]
    assert all(b.train_rows == a.train_rows + a.test_rows and a.last_day < b.first_day for a, b in zip(weeks, weeks[1:], strict=False))
    assert all(w.roc_auc > 0.5 and 0 < w.delayed_rows < w.test_rows for w in weeks)


def test_an_export_folder_may_grow_between_loads(spark, scratch):
    def land(name, days):
        with open(f"{scratch}/export/{name}", "w", encoding="utf-8") as f:
            f.write("FlightDate,Origin\n" + "".join(f"2024-03-{d:02d},AAA\n" for d in days) + ",nowhere\n")

    os.makedirs(f"{scratch}/export/sub folder+1")
    land("sub folder+1/one.csv", range(1, 10))
    first = load_csv_export(spark, f"{scratch}/export", f"{scratch}/bronze")
    assert {(r.Date.day, r.load_no, r.batch_id) for r in first.collect()} == {(d, 0, (d - 1) // 7) for d in range(1, 10)}
    land("two.csv", [5, 5])
    land("three.csv", [6])
    for _ in range(2):  # a call on an unchanged folder adds nothing
        rows = load_csv_export(spark, f"{scratch}/export", f"{scratch}/bronze").collect()
        assert len(rows) == 12 and sorted((r.Date.day, r.batch_id) for r in rows if r.load_no == 1) == [(5, 0), (5, 0), (6, 0)]


def test_plain_csv_files_are_split_and_broken_lines_are_not(spark, scratch):
    os.makedirs(f"{scratch}/raw")
    for name, city in (("plain", '"Celle, ""X"""'), ("broken", '"Celle\nNord"')):
        with open(f"{scratch}/raw/{name}.csv", "w", encoding="utf-8") as f:
            f.write("Origin,OriginCityName\n" + "".join(f"A{i},{city}\n" for i in range(20_000)))
    assert {key[1]: len(files) for key, files in csv_layouts(spark, f"{scratch}/raw").items()} == {False: 1, True: 1}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = read_flight_csv(spark, f"{scratch}/raw", file_column="file")
        tasks = {r[0]: r[1] for r in rows.select("file", F.spark_partition_id().alias("task")).groupBy("file").agg(F.count_distinct("task")).collect()}
        assert tasks["plain.csv"] > 3 and tasks["broken.csv"] == 1
        found = {(r[0], r[1]): r[2] for r in rows.groupBy("file", "OriginCityName").agg(F.count_distinct("Origin")).collect()}
        assert found == {("plain.csv", 'Celle, "X"'): 20_000, ("broken.csv", "Celle\nNord"): 20_000}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_deliveries_are_loaded_one_by_one_and_resume_after_a_stop(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    records = read_flight_records(spark, folder).where("delivered_at < '2024-03-08'")
    records = records.unionByName(records.limit(3).withColumn("delivered_at", F.lit(None).cast("timestamp_ntz")))

    class Stopped(BronzeIngest):
        left = 3

        def run(self, *args, **kwargs):
            if not self.left:
                raise KeyboardInterrupt
            self.left -= 1
            return super().run(*args, **kwargs)

    with pytest.raises(KeyboardInterrupt):
        load_deliveries(Stopped(spark, f"{scratch}/bronze"), records, f"{scratch}/first")
    assert read_bronze_runs(spark, f"{scratch}/bronze").select("load_no").distinct().count() == 3
    load_deliveries(BronzeIngest(spark, f"{scratch}/bronze"), records, f"{scratch}/second")
    stored = read_bronze_runs(spark, f"{scratch}/bronze")
    loads = stored.groupBy("load_no").agg(F.min("delivered_at"), F.max("delivered_at")).orderBy("load_no").collect()
    assert all(r[1] == r[2] for r in loads) and [r[1] for r in loads[1:]] == sorted(r[1] for r in loads[1:]) and loads[0][1] is None
    assert sorted(map(str, stored.select(records.columns).collect())) == sorted(map(str, records.where("FlightDate is not null").collect()))


def test_a_large_delivery_is_staged_in_files_that_tasks_can_share(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "STAGED_FILE_ROWS", 10)
    rows = spark.range(100).withColumn("part", F.lit("one"))
    ((value, staged),) = tables.staged_loads(rows, "part", f"{scratch}/staged")
    assert value == "one" and sorted(r[0] for r in staged.collect()) == list(range(100))
    assert tables.data_file_count(spark, f"{scratch}/staged") >= 10


def test_newest_versions_are_found_by_tasks_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(silver, "VERSIONS_PER_TASK", 100)
    day, sent = "2024-01-01", F.expr("timestamp_ntz'2024-01-02' + make_interval(0, 0, 0, 0, 0, 0, id)")
    versions = spark.range(1000).select(F.when(F.col("id") < 600, 0).otherwise(F.col("id")).alias("record_id"), sent.alias("delivered_at"), F.lit(day).alias("FlightDate"), F.col("id").cast("double").alias("ArrDelayMinutes"), F.lit(True).alias("kept"))
    tables.append_table(versions, f"{scratch}/silver", ["FlightDate"])
    newest = silver.read_latest_versions(spark, f"{scratch}/silver")
    assert newest.rdd.getNumPartitions() == 10
    assert {r.record_id: r.ArrDelayMinutes for r in newest.collect()} == {0: 599.0} | {i: float(i) for i in range(600, 1000)}
