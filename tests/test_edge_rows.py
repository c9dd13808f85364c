"""Hand-computed edge rows: each cleaning rule, the 2400 clock, weekdays, NULL routes, batches and merges."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from test_plans import plan_text

from tarmac.functions.parsing import strict_iso_date, valid_iso_date
from tarmac.operators.batching import batch_sizes, day_batch_calendar
from tarmac.plans.bronze import bronze_rows
from tarmac.plans.gold import feature_mart
from tarmac.plans.silver import silver_rows

SCHEMA = (
    "Year bigint, FlightDate string, Marketing_Airline_Network string, Flight_Number_Marketing_Airline bigint, "
    "Origin string, Dest string, DepTime string, ArrTime string, DepDelayMinutes double, ArrDelayMinutes double, "
    "Cancelled double, Distance double"
)
# Flights 201 to 206 each break one cleaning rule; five rows reach silver.
ROWS = [
    (2024, "2024-01-01", "AA", 100, "JFK", "LAX", "0659", "1010", 0.0, 14.0, 0.0, 2475.0),
    (2024, "2024-01-01", "DL", 100, "JFK", "LAX", "0605", "0930", 20.0, 15.0, 0.0, 2475.0),
    (2024, "2024-01-07", "AA", 100, "JFK", "LAX", "2400", "0320", 45.0, 40.0, 0.0, 2475.0),
    (2024, "2024-01-07", "UA", 200, "ORD", None, "1230", "1400", 0.0, 0.0, 0.0, None),
    (2024, "2024-01-08", "UA", 201, "ORD", "DEN", "0900", "1100", 5.0, 1.0, 1.0, 888.0),
    (2024, "2024-01-08", "UA", 202, "ORD", "DEN", "", "1100", 5.0, 1.0, 0.0, 888.0),
    (2024, "2024-01-08", "UA", 203, "ORD", "DEN", "0900", "", 5.0, 1.0, 0.0, 888.0),
    (2024, "2024-01-08", "UA", 204, "ORD", "DEN", "0900", "1100", None, 1.0, 0.0, 888.0),
    (2024, "2024-01-20", "UA", 205, "ORD", "DEN", "0900", "1100", 5.0, None, 0.0, 888.0),
    (2024, "2024-01-20", "UA", 206, "ORD", "DEN", "0900", "1100", 5.0, 1.0, None, 888.0),
    (2024, "2024-01-20", "WN", 300, "DAL", "HOU", "0005", "0110", 3.0, 1.0, 0.0, 239.0),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture
def silver(raw):
    return silver_rows(bronze_rows(raw))


def test_cleaning_and_derived_features(silver):
    got = sorted(
        (r.FlightDate, r.Marketing_Airline_Network, r.day_of_week, r.route, r.dep_hour)
        for r in silver.collect()
    )
    assert got == [
        ("2024-01-01", "AA", 1, "JFKLAX", 6),
        ("2024-01-01", "DL", 1, "JFKLAX", 6),
        ("2024-01-07", "AA", 7, "JFKLAX", 0),
        ("2024-01-07", "UA", 7, None, 12),
        ("2024-01-20", "WN", 6, "DALHOU", 0),
    ]


def test_unpadded_clock_keeps_first_two_characters(spark):
    row = (2024, "2024-01-02", "AA", 1, "A", "B", "659", "0800", 1.0, 1.0, 0.0, 10.0)
    out = silver_rows(bronze_rows(spark.createDataFrame([row], SCHEMA))).first()
    assert out.dep_hour == 65


def test_labels_at_both_thresholds(silver):
    at15 = sorted((r.ArrDelayMinutes, r.is_delayed) for r in feature_mart(silver, 15).collect())
    at1 = sorted((r.ArrDelayMinutes, r.is_delayed) for r in feature_mart(silver, 1).collect())
    assert at15 == [(0.0, 0), (1.0, 0), (14.0, 0), (15.0, 1), (40.0, 1)]
    assert at1 == [(0.0, 0), (1.0, 1), (14.0, 1), (15.0, 1), (40.0, 1)]


def test_batches_of_three_days(raw):
    sizes = {r.batch_id: r.rows for r in batch_sizes(day_batch_calendar(raw, 3)).collect()}
    assert sizes == {0: 8, 1: 3}


def test_invalid_date_fails_the_load(spark):
    row = (2024, "2024-13-01", "AA", 1, "A", "B", "0700", "0800", 1.0, 1.0, 0.0, 10.0)
    with pytest.raises(PySparkException):
        bronze_rows(spark.createDataFrame([row], SCHEMA)).collect()
    with pytest.raises(PySparkException):
        day_batch_calendar(spark.createDataFrame([row], SCHEMA), 7).collect()


def test_csv_files_round_trip_to_typed_records(spark, data_root, scratch):
    import os
    from collections import Counter

    from tarmac.sources.flights import read_flight_csv, read_flight_records

    records = read_flight_records(spark, os.path.join(data_root, "sf0.001"))
    records.write.option("header", True).option("escape", '"').csv(f"{scratch}/csv")
    back = read_flight_csv(spark, f"{scratch}/csv")
    assert back.schema == records.schema
    assert back.where(F.col("DepTime").startswith("0")).count() > 0
    # CSV cannot tell an empty string from NULL; both mean a missing value to the cleaning rules.
    def norm(rows):
        return Counter(tuple(None if v == "" else v for v in r) for r in rows)

    assert norm(back.collect()) == norm(records.collect())


def test_dates_are_read_strictly_and_without_a_date_format(spark):
    good, bad = ["2024-02-29", "0001-01-01", "9999-12-31"], ["2023-02-29", "2024-1-01", "2024-01-01\n", " 2024-01-01", "2024-01-01T00", "+2024-01-01", ""]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "day string")
    assert {r.day for r in rows.where(valid_iso_date(F.col("day"))).collect()} == set(good)
    dates = rows.where(F.col("day").isin(good) | F.col("day").isNull()).select("day", strict_iso_date(F.col("day")).alias("date"))
    assert all((r.date and r.date.isoformat()) == r.day for r in dates.collect())
    assert "gettimestamp" not in plan_text(dates).lower()  # a format takes longer to apply than all else a load does with a row
