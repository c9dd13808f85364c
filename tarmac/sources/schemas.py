"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the delivered on-time flight records, in delivery order of the feed.
FLIGHT_RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("record_id", T.LongType()),
    ("source_file", T.StringType()),
    ("delivered_at", T.TimestampNTZType()),
    ("Year", T.LongType()),
    ("Month", T.LongType()),
    ("DayofMonth", T.LongType()),
    ("DayOfWeek", T.LongType()),
    ("FlightDate", T.StringType()),
    ("Marketing_Airline_Network", T.StringType()),
    ("Operating_Airline", T.StringType()),
    ("Flight_Number_Marketing_Airline", T.LongType()),
    ("Tail_Number", T.StringType()),
    ("Origin", T.StringType()),
    ("OriginCityName", T.StringType()),
    ("OriginState", T.StringType()),
    ("Dest", T.StringType()),
    ("DestState", T.StringType()),
    ("CRSDepTime", T.StringType()),
    ("DepTime", T.StringType()),
    ("DepDelay", T.DoubleType()),
    ("DepDelayMinutes", T.DoubleType()),
    ("TaxiOut", T.DoubleType()),
    ("WheelsOff", T.StringType()),
    ("WheelsOn", T.StringType()),
    ("TaxiIn", T.DoubleType()),
    ("CRSArrTime", T.StringType()),
    ("ArrTime", T.StringType()),
    ("ArrDelay", T.DoubleType()),
    ("ArrDelayMinutes", T.DoubleType()),
    ("Cancelled", T.DoubleType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.DoubleType()),
    ("CRSElapsedTime", T.DoubleType()),
    ("ActualElapsedTime", T.DoubleType()),
    ("AirTime", T.DoubleType()),
    ("Distance", T.DoubleType()),
    ("CarrierDelay", T.DoubleType()),
    ("WeatherDelay", T.DoubleType()),
    ("NASDelay", T.DoubleType()),
    ("SecurityDelay", T.DoubleType()),
    ("LateAircraftDelay", T.DoubleType()),
]
FLIGHT_RECORD_COLUMNS = [name for name, _ in FLIGHT_RECORD_FIELDS]
FLIGHT_RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_RECORD_FIELDS])

# Bronze: every delivered column plus the parsed flight date.
BRONZE_SCHEMA = T.StructType(FLIGHT_RECORD_SCHEMA.fields + [T.StructField("Date", T.DateType(), True)])

# Silver: the cleaned flight with its derived features.
SILVER_FIELDS: list[tuple[str, T.DataType]] = [
    ("FlightDate", T.StringType()),
    ("Flight_Number_Marketing_Airline", T.LongType()),
    ("ArrDelayMinutes", T.DoubleType()),
    ("DepDelayMinutes", T.DoubleType()),
    ("Distance", T.DoubleType()),
    ("dep_hour", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("route", T.StringType()),
    ("Year", T.LongType()),
    ("Origin", T.StringType()),
    ("Marketing_Airline_Network", T.StringType()),
]
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]
SILVER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SILVER_FIELDS])
SILVER_MERGE_KEYS = ["FlightDate", "Flight_Number_Marketing_Airline"]
SILVER_PARTITION_COLUMNS = ["FlightDate"]

# Gold feature mart: model inputs and the delayed label.
FEATURE_MART_COLUMNS = [
    "ArrDelayMinutes",
    "Distance",
    "dep_hour",
    "day_of_week",
    "Flight_Number_Marketing_Airline",
    "Origin",
    "is_delayed",
]
NUMERIC_FEATURES = ["Distance", "dep_hour", "day_of_week", "Flight_Number_Marketing_Airline"]
CATEGORICAL_FEATURES = ["Origin"]
