"""Model-input preparation jobs: splits, folds, exact samples and encoding statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.sampling import approximate_split, assign_folds, exact_sample, exact_train_test_split
from tarmac.plans.gold import DELAY_FEATURE_MART_SQL, NOTEBOOK_DELAY_THRESHOLD, PIPELINE_DELAY_THRESHOLD, feature_mart_from_records
from tarmac.sources.schemas import FEATURE_MART_COLUMNS, NUMERIC_FEATURES

SEED = 42
TEST_SIZE = 0.2
NOTEBOOK_SAMPLE_ROWS = 100_000


def scaling_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Mean and population deviation per column over its non-NULL values; scale 1 when the deviation is 0."""
    stats = df.agg(
        *[F.avg(F.col(c)).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c)).alias(f"s{i}") for i, c in enumerate(columns)],
    )
    rows = ", ".join(f"'{c}', m{i}, s{i}" for i, c in enumerate(columns))
    long = stats.selectExpr(f"stack({len(columns)}, {rows}) as (feature, mean, std_pop)")
    return long.select(
        "feature",
        F.col("mean").cast("double").alias("mean"),
        F.col("std_pop").cast("double").alias("std_pop"),
        F.when(F.col("std_pop") == 0, F.lit(1.0)).otherwise(F.col("std_pop")).cast("double").alias("scale"),
    )


def one_hot_categories(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values sorted by code point, with their indicator position, row count and width.

    Counting per value is a partial aggregate; the ranking window then sees
    one row per category.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    ordered = Window.orderBy(column)
    everything = Window.partitionBy(F.lit(0))
    return counts.select(
        column,
        (F.row_number().over(ordered) - 1).cast("int").alias("position"),
        "rows",
        F.count(F.lit(1)).over(everything).cast("int").alias("width"),
    )


def notebook_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exactly ``min(100000, N)`` feature-mart rows at the notebook's 1-minute threshold, seed 42."""
    mart = feature_mart_from_records(spark, input_dir, NOTEBOOK_DELAY_THRESHOLD)
    return exact_sample(mart, NOTEBOOK_SAMPLE_ROWS, SEED)


# Jobs over the delivered records -------------------------------------------------


def random_train_test_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Feature-mart rows labelled train/test with exactly ceil(0.2 * N) test rows (the regression split)."""
    mart = feature_mart_from_records(spark, input_dir, PIPELINE_DELAY_THRESHOLD)
    return exact_train_test_split(mart, TEST_SIZE, SEED).select(*FEATURE_MART_COLUMNS, "split")


def stratified_train_test_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Feature-mart rows labelled train/test, exact test size, class shares kept (the classification split)."""
    mart = feature_mart_from_records(spark, input_dir, PIPELINE_DELAY_THRESHOLD)
    return exact_train_test_split(mart, TEST_SIZE, SEED, stratify="is_delayed").select(*FEATURE_MART_COLUMNS, "split")


def approx_train_test_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Independent seeded 20 percent draw per row; rows and share per split."""
    mart = feature_mart_from_records(spark, input_dir, PIPELINE_DELAY_THRESHOLD)
    counted = approximate_split(mart, TEST_SIZE, SEED).groupBy("split").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = Window.partitionBy(F.lit(0))
    return counted.select("split", "rows", (F.col("rows") / F.sum("rows").over(total)).alias("share"))


def cv_fold_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows per (fold, class) for three stratified folds."""
    mart = feature_mart_from_records(spark, input_dir, PIPELINE_DELAY_THRESHOLD)
    folded = assign_folds(mart, 3, SEED, stratify="is_delayed")
    return folded.groupBy("fold", "is_delayed").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def exact_feature_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exactly min(100000, N) feature-mart rows at the 1-minute threshold, drawn without replacement."""
    return notebook_sample(spark, input_dir).select(*FEATURE_MART_COLUMNS)


def numeric_feature_scaling_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean, population deviation and scale of each numeric model feature."""
    mart = feature_mart_from_records(spark, input_dir, PIPELINE_DELAY_THRESHOLD)
    return scaling_stats(mart, NUMERIC_FEATURES)


def one_hot_origin_encoding(spark: SparkSession, input_dir: str) -> DataFrame:
    """The origin airport's one-hot categories in code-point order, with positions and row counts."""
    mart = feature_mart_from_records(spark, input_dir, PIPELINE_DELAY_THRESHOLD)
    return one_hot_categories(mart, "Origin")


# Reference SQL (DuckDB, over the delivered records as ``flight_records``) ------------

NUMERIC_FEATURE_SCALING_STATS_SQL = f"""
WITH m AS ({DELAY_FEATURE_MART_SQL}),
s AS (
  SELECT 'Distance' AS feature, avg(Distance) AS mean, stddev_pop(Distance) AS std_pop FROM m
  UNION ALL SELECT 'dep_hour', avg(dep_hour), stddev_pop(dep_hour) FROM m
  UNION ALL SELECT 'day_of_week', avg(day_of_week), stddev_pop(day_of_week) FROM m
  UNION ALL SELECT 'Flight_Number_Marketing_Airline', avg(Flight_Number_Marketing_Airline),
                   stddev_pop(Flight_Number_Marketing_Airline) FROM m)
SELECT feature, CAST(mean AS DOUBLE) AS mean, CAST(std_pop AS DOUBLE) AS std_pop,
       CAST(CASE WHEN std_pop = 0 THEN 1.0 ELSE std_pop END AS DOUBLE) AS scale
FROM s
"""

ONE_HOT_ORIGIN_ENCODING_SQL = f"""
WITH m AS ({DELAY_FEATURE_MART_SQL}),
c AS (SELECT Origin, count(*) AS rows FROM m WHERE Origin IS NOT NULL GROUP BY Origin)
SELECT Origin, CAST(row_number() OVER (ORDER BY Origin) - 1 AS INTEGER) AS position, CAST(rows AS BIGINT) AS rows,
       CAST(count(*) OVER () AS INTEGER) AS width
FROM c
"""
