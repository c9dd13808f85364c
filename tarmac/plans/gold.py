"""Gold: grouped delay marts and the machine-learning feature mart.

Both marts are grouped means over silver; a NULL key is a group of its own.
Each mart replaces its table (as a new version; nothing is deleted). The feature mart keeps one row per silver row
(repeats stay repeated) with the model inputs and a delayed label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.flights import first_failed_rule, is_delayed
from tarmac.operators.aggregates import build_marts
from tarmac.plans.bronze import bronze_rows
from tarmac.plans.silver import INCREMENTAL_SILVER_SQL, SILVER_SQL, replayed_silver, silver_rows
from tarmac.session import new_run_dir
from tarmac.sources.flights import read_flight_records
from tarmac.sources.schemas import FEATURE_MART_COLUMNS
from tarmac.sources.tables import read_current, replace_table

PIPELINE_DELAY_THRESHOLD = 15
NOTEBOOK_DELAY_THRESHOLD = 1

# The two marts: (name, grouping keys); both hold mean arrival and departure delay.
MART_SPECS = [
    ("route_mart", ["route", "dep_hour"]),
    ("airline_mart", ["Marketing_Airline_Network", "Flight_Number_Marketing_Airline"]),
]
MART_MEASURES = {"avg_arr_delay": "ArrDelayMinutes", "avg_dep_delay": "DepDelayMinutes"}


def delay_marts(silver: DataFrame) -> dict[str, DataFrame]:
    """Route/hour and carrier/flight-number marts of mean delays."""
    return build_marts(silver, MART_SPECS, MART_MEASURES)


def write_marts(spark: SparkSession, silver: DataFrame, gold_dir: str) -> dict[str, str]:
    """Replace every mart table under ``gold_dir`` with a new version; returns their base paths."""
    paths = {}
    for name, mart in delay_marts(silver).items():
        paths[name] = f"{gold_dir}/{name}"
        replace_table(spark, mart, paths[name])
    return paths


def feature_mart(silver: DataFrame, threshold: float = PIPELINE_DELAY_THRESHOLD) -> DataFrame:
    """Model features and the delayed label (``ArrDelayMinutes >= threshold``)."""
    return silver.select(
        *[c for c in FEATURE_MART_COLUMNS if c != "is_delayed"],
        is_delayed(threshold).alias("is_delayed"),
    )


def write_feature_mart(spark: SparkSession, silver: DataFrame, base: str, threshold: float = PIPELINE_DELAY_THRESHOLD) -> str:
    """Replace the feature mart table with a new version."""
    replace_table(spark, feature_mart(silver, threshold), base)
    return base


def silver_from_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver rows as created from all delivered records (repeats and corrections kept)."""
    return silver_rows(bronze_rows(read_flight_records(spark, input_dir)))


def feature_mart_from_records(spark: SparkSession, input_dir: str, threshold: float = PIPELINE_DELAY_THRESHOLD) -> DataFrame:
    return feature_mart(silver_from_records(spark, input_dir), threshold)


def _stored_mart(spark: SparkSession, silver: DataFrame, name: str, job: str) -> DataFrame:
    base = f"{new_run_dir(spark, job)}/{name}"
    mart = delay_marts(silver)[name]
    replace_table(spark, mart, base)
    return read_current(spark, base).select(*mart.columns)


# Jobs over the delivered records -------------------------------------------------


def route_delay_mart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean arrival and departure delay per route and departure hour."""
    return _stored_mart(spark, silver_from_records(spark, input_dir), "route_mart", "route_delay_mart")


def airline_delay_mart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean arrival and departure delay per marketing carrier and flight number."""
    return _stored_mart(spark, silver_from_records(spark, input_dir), "airline_mart", "airline_delay_mart")


def merged_silver_route_mart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Route mart over silver as maintained by the delivery-by-delivery insert-only merge."""
    silver = replayed_silver(read_flight_records(spark, input_dir))
    return _stored_mart(spark, silver, "route_mart", "merged_silver_route_mart")


def delay_feature_mart(spark: SparkSession, input_dir: str) -> DataFrame:
    """The gold machine-learning table at the 15-minute threshold."""
    base = f"{new_run_dir(spark, 'delay_feature_mart')}/feature_mart"
    write_feature_mart(spark, silver_from_records(spark, input_dir), base)
    return read_current(spark, base).select(*FEATURE_MART_COLUMNS)


def delay_label_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Class sizes, shares and balanced weights at the pipeline and notebook thresholds.

    Both labels come from one pass over silver (one row per threshold and
    class after a partial aggregate); the per-threshold totals then come from
    a window over those four rows.
    """
    silver = silver_from_records(spark, input_dir)
    thresholds = (NOTEBOOK_DELAY_THRESHOLD, PIPELINE_DELAY_THRESHOLD)
    labels = silver.select(
        F.explode(
            F.array(*[F.struct(F.lit(t).cast("int").alias("threshold"), is_delayed(t).alias("is_delayed")) for t in thresholds])
        ).alias("l")
    ).select("l.threshold", "l.is_delayed")
    counts = labels.groupBy("threshold", "is_delayed").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("threshold"))
    return counts.select(
        "threshold",
        "is_delayed",
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / total).alias("share"),
        (total / (F.lit(2.0) * F.col("rows"))).alias("balanced_weight"),
    )


def cleaning_rule_rejections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per flight day, rows kept by the silver cleaning and rows removed by each rule."""
    bronze = read_flight_records(spark, input_dir).where(F.col("FlightDate").isNotNull())
    return (
        bronze.groupBy("FlightDate", first_failed_rule().alias("rule"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


#: Delay minutes of the monthly report by the feed's columns.
DELAY_CAUSES = {
    "carrier_minutes": "CarrierDelay",
    "weather_minutes": "WeatherDelay",
    "nas_minutes": "NASDelay",
    "security_minutes": "SecurityDelay",
    "late_aircraft_minutes": "LateAircraftDelay",
}


def on_time_performance(records: DataFrame) -> DataFrame:
    """Flights per month, carrier and origin by outcome, their punctual share and their delay minutes by cause.

    A flight is a record in its last delivered version, found by a grouped maximum, so re-sent rows count once. Cancelled comes before
    diverted, then late (15 minutes or more) and on time; ``unknown`` is what fits none.
    """
    keys = ["Year", "Month", "Marketing_Airline_Network", "Origin"]
    facts = [*keys, "Cancelled", "Diverted", "ArrDelayMinutes", *DELAY_CAUSES.values()]
    flights = records.groupBy("record_id").agg(F.max_by(F.struct(*facts), "delivered_at").alias("last")).select("last.*")
    outcome = (
        F.when(F.col("Cancelled") == 1, "cancelled")
        .when(F.col("Diverted") == 1, "diverted")
        .when(F.col("ArrDelayMinutes") >= PIPELINE_DELAY_THRESHOLD, "late")
        .when(F.col("ArrDelayMinutes") < PIPELINE_DELAY_THRESHOLD, "on_time")
        .otherwise("unknown")
    )
    counts = [F.count_if(outcome == name).alias(name) for name in ("cancelled", "diverted", "late", "on_time", "unknown")]
    minutes = [F.sum(F.coalesce(column, F.lit(0.0))).alias(name) for name, column in DELAY_CAUSES.items()]
    report = flights.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"), *counts, *minutes)
    return report.select(*keys, "flights", "cancelled", "diverted", "late", "on_time", "unknown", (F.col("on_time") / F.col("flights")).alias("on_time_share"), *DELAY_CAUSES)


def on_time_performance_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """The monthly on-time report per carrier and origin, stored as a table that each run replaces."""
    base = f"{new_run_dir(spark, 'on_time_performance_report')}/on_time_report"
    report = on_time_performance(read_flight_records(spark, input_dir))
    replace_table(spark, report, base)
    return read_current(spark, base).select(*report.columns)


# Reference SQL (DuckDB, over the delivered records as ``flight_records``) ------------

ON_TIME_PERFORMANCE_SQL = """
WITH f AS (SELECT DISTINCT ON (record_id) * FROM flight_records ORDER BY record_id, delivered_at DESC),
o AS (SELECT *, CASE WHEN Cancelled = 1 THEN 'cancelled' WHEN Diverted = 1 THEN 'diverted'
                     WHEN ArrDelayMinutes >= 15 THEN 'late' WHEN ArrDelayMinutes < 15 THEN 'on_time' ELSE 'unknown' END AS outcome FROM f)
SELECT Year, Month, Marketing_Airline_Network, Origin, count(*) AS flights,
       count(*) FILTER (WHERE outcome = 'cancelled') AS cancelled, count(*) FILTER (WHERE outcome = 'diverted') AS diverted,
       count(*) FILTER (WHERE outcome = 'late') AS late, count(*) FILTER (WHERE outcome = 'on_time') AS on_time,
       count(*) FILTER (WHERE outcome = 'unknown') AS unknown, count(*) FILTER (WHERE outcome = 'on_time') / count(*) AS on_time_share,
       sum(coalesce(CarrierDelay, 0)) AS carrier_minutes, sum(coalesce(WeatherDelay, 0)) AS weather_minutes, sum(coalesce(NASDelay, 0)) AS nas_minutes,
       sum(coalesce(SecurityDelay, 0)) AS security_minutes, sum(coalesce(LateAircraftDelay, 0)) AS late_aircraft_minutes
FROM o GROUP BY ALL
"""

ROUTE_DELAY_MART_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT route, dep_hour, avg(ArrDelayMinutes) AS avg_arr_delay, avg(DepDelayMinutes) AS avg_dep_delay
FROM silver GROUP BY route, dep_hour
"""

AIRLINE_DELAY_MART_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT Marketing_Airline_Network, Flight_Number_Marketing_Airline,
       avg(ArrDelayMinutes) AS avg_arr_delay, avg(DepDelayMinutes) AS avg_dep_delay
FROM silver GROUP BY Marketing_Airline_Network, Flight_Number_Marketing_Airline
"""

MERGED_SILVER_ROUTE_MART_SQL = f"""
WITH silver AS ({INCREMENTAL_SILVER_SQL})
SELECT route, dep_hour, avg(ArrDelayMinutes) AS avg_arr_delay, avg(DepDelayMinutes) AS avg_dep_delay
FROM silver GROUP BY route, dep_hour
"""

DELAY_FEATURE_MART_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT ArrDelayMinutes, Distance, dep_hour, day_of_week, Flight_Number_Marketing_Airline, Origin,
       CAST(CASE WHEN ArrDelayMinutes >= 15 THEN 1 ELSE 0 END AS INTEGER) AS is_delayed
FROM silver
"""

DELAY_LABEL_BALANCE_SQL = f"""
WITH silver AS ({SILVER_SQL}),
labels AS (
  SELECT 1 AS threshold, CASE WHEN ArrDelayMinutes >= 1 THEN 1 ELSE 0 END AS is_delayed FROM silver
  UNION ALL
  SELECT 15 AS threshold, CASE WHEN ArrDelayMinutes >= 15 THEN 1 ELSE 0 END AS is_delayed FROM silver),
c AS (SELECT threshold, is_delayed, count(*) AS n FROM labels GROUP BY 1, 2),
t AS (SELECT threshold, count(*) AS total FROM labels GROUP BY 1)
SELECT CAST(c.threshold AS INTEGER) AS threshold, CAST(is_delayed AS INTEGER) AS is_delayed,
       CAST(n AS BIGINT) AS rows, CAST(n AS DOUBLE) / total AS share, CAST(total AS DOUBLE) / (2.0 * n) AS balanced_weight
FROM c JOIN t USING (threshold)
"""

CLEANING_RULE_REJECTIONS_SQL = """
SELECT FlightDate,
       CASE WHEN Cancelled IS NULL OR Cancelled <> 0 THEN 'cancelled'
            WHEN DepTime IS NULL OR DepTime = '' THEN 'no_dep_time'
            WHEN ArrTime IS NULL OR ArrTime = '' THEN 'no_arr_time'
            WHEN DepDelayMinutes IS NULL THEN 'no_dep_delay'
            WHEN ArrDelayMinutes IS NULL THEN 'no_arr_delay'
            ELSE 'kept' END AS rule,
       count(*) AS rows
FROM flight_records WHERE FlightDate IS NOT NULL
GROUP BY 1, 2
"""
