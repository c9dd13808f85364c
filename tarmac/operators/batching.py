"""Day batches: cut the sorted distinct days of a table into batches of N days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.parsing import strict_iso_date


def day_batch_calendar(df: DataFrame, batch_size_days: int, day_col: str = "FlightDate") -> DataFrame:
    """One row per distinct non-NULL day: ``Date``, ``batch_id`` and ``day_rows``.

    ``batch_id`` is ``(rank - 1) div batch_size_days`` with rank 1 the earliest
    observed day, so a batch holds N observed days, not a calendar week. Rows
    are first counted per day (a partial aggregate), so the ranking window
    only sees one row per day: its size is bounded by the calendar span, not
    by the row count. An unparseable day fails the job.
    """
    if batch_size_days < 1:
        raise ValueError("batch_size_days must be positive")
    days = (
        df.where(F.col(day_col).isNotNull())
        .groupBy(day_col)
        .agg(F.count(F.lit(1)).alias("day_rows"))
        .select(strict_iso_date(F.col(day_col), day_col).alias("Date"), F.col(day_col), "day_rows")
    )
    rank = F.row_number().over(Window.orderBy("Date"))
    return days.select(
        "Date",
        F.col(day_col),
        F.floor((rank - 1) / F.lit(batch_size_days)).cast("bigint").alias("batch_id"),
        F.col("day_rows").cast("bigint").alias("day_rows"),
    )


def batch_sizes(calendar: DataFrame) -> DataFrame:
    """One row per batch: first and last day, number of days and rows."""
    return calendar.groupBy("batch_id").agg(
        F.min("Date").alias("first_day"),
        F.max("Date").alias("last_day"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.sum("day_rows").cast("bigint").alias("rows"),
    )
