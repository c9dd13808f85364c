"""Column expressions for the flight rules: cleaning, derived features, label.

All expressions are built-in Spark SQL functions, so they stay inside
whole-stage code generation and can be pushed down where Spark allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _blank(name: str) -> Column:
    """True when a string column is NULL or empty."""
    return F.col(name).isNull() | (F.col(name) == "")


def cleaning_rules() -> list[tuple[str, Column]]:
    """The silver cleaning rules, in order, as (name, condition under which a row fails)."""
    return [
        ("cancelled", F.col("Cancelled").isNull() | (F.col("Cancelled") != 0)),
        ("no_dep_time", _blank("DepTime")),
        ("no_arr_time", _blank("ArrTime")),
        ("no_dep_delay", F.col("DepDelayMinutes").isNull()),
        ("no_arr_delay", F.col("ArrDelayMinutes").isNull()),
    ]


def is_clean() -> Column:
    """A dated, flown flight with both clock times and both delays present.

    A NULL ``Cancelled`` flag fails, as does a NULL or empty clock time.
    """
    return (
        F.col("FlightDate").isNotNull()
        & (F.col("Cancelled") == 0)
        & (F.col("DepTime") != "")
        & (F.col("ArrTime") != "")
        & F.col("DepDelayMinutes").isNotNull()
        & F.col("ArrDelayMinutes").isNotNull()
    )


def first_failed_rule() -> Column:
    """Name of the first cleaning rule a row fails, or ``kept``."""
    expr = None
    for name, fails in cleaning_rules():
        expr = F.when(fails, F.lit(name)) if expr is None else expr.when(fails, F.lit(name))
    return expr.otherwise(F.lit("kept"))


def dep_hour(dep_time: str = "DepTime") -> Column:
    """Departure hour: 0 for ``2400``, else the first two characters as an integer.

    The clock is assumed zero-padded, so an unpadded ``659`` gives 65.
    """
    return (
        F.when(F.col(dep_time) == "2400", F.lit(0))
        .otherwise(F.substring(F.col(dep_time), 1, 2).cast("int"))
        .cast("int")
    )


def iso_day_of_week(date_col: Column) -> Column:
    """ISO weekday of a date: Monday 1 to Sunday 7."""
    return (F.weekday(date_col) + F.lit(1)).cast("int")


def route(origin: str = "Origin", dest: str = "Dest") -> Column:
    """Origin then destination with no separator; NULL when either side is NULL."""
    return F.concat(F.col(origin), F.col(dest))


def is_delayed(threshold: float, delay_col: str = "ArrDelayMinutes") -> Column:
    """1 when the delay reaches the threshold (inclusive), else 0; NULL gives 0."""
    return F.when(F.col(delay_col) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")
