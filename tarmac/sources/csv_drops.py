"""Parsing raw landed CSV files stored one physical line per row.

Each file's first line is its header, and its names bind columns by name, so
files with different column orders parse into the same typed rows. All
parsing is built-in Spark SQL (regular expressions, higher-order array
functions), so it runs inside generated code on the executors.

Line rules: drop a leading byte-order mark from the header and one trailing
carriage return from every line; skip blank lines and repeated headers; split
on commas outside double quotes, remove enclosing quotes and read ``""`` inside
quotes as one quote; empty fields are NULL. Numeric fields are trimmed of
spaces; an integer column keeps every digit, drops a fraction and is NULL beyond 64 bits. A data line is rejected, for the first reason that applies, when its
field count differs from the header's (``field_count``), its ``FlightDate`` is
missing or not a real ``yyyy-MM-dd`` date (``bad_date``), or a non-empty
numeric field is not a plain decimal number (``bad_number``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parsing import is_plain_decimal, valid_iso_date

# The columns a landed file carries, in output order, with their types.
CSV_FIELDS: list[tuple[str, str]] = [
    ("Year", "bigint"),
    ("FlightDate", "string"),
    ("Marketing_Airline_Network", "string"),
    ("Flight_Number_Marketing_Airline", "bigint"),
    ("Tail_Number", "string"),
    ("Origin", "string"),
    ("OriginCityName", "string"),
    ("Dest", "string"),
    ("CRSDepTime", "string"),
    ("DepTime", "string"),
    ("DepDelay", "double"),
    ("DepDelayMinutes", "double"),
    ("CRSArrTime", "string"),
    ("ArrTime", "string"),
    ("ArrDelay", "double"),
    ("ArrDelayMinutes", "double"),
    ("Cancelled", "double"),
    ("Diverted", "double"),
    ("AirTime", "double"),
    ("Distance", "double"),
]
CSV_COLUMNS = [n for n, _ in CSV_FIELDS]
NUMERIC_CSV_FIELDS = [n for n, t in CSV_FIELDS if t != "string"]

# A comma followed by an even number of double quotes up to the end of the line lies outside quotes.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
BYTE_ORDER_MARK = "\ufeff"


def _drop_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def split_fields(text: Column) -> Column:
    """CSV fields of a line: unquoted, ``""`` read as ``"``, empty fields NULL."""

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        value = F.when(quoted, F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(F.split(text, FIELD_SEPARATOR, -1), unquote)


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse every landed line.

    Returns ``file_name, line_no, line, kind, reason`` plus the typed CSV
    columns, where ``kind`` is ``header``, ``blank``, ``header_repeat`` or
    ``data`` and ``reason`` is NULL for an accepted data line.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.col("line").startswith(BYTE_ORDER_MARK).alias("has_bom"),
        F.col("line").endswith("\r").alias("crlf"),
        F.regexp_replace(_drop_trailing_cr(F.col("line")), "^" + BYTE_ORDER_MARK, "").alias("header_text"),
    ).withColumn("header_names", split_fields(F.col("header_text")))
    # Where each wanted column sits in this file's header (0 when absent), computed once per file.
    headers = headers.withColumn(
        "positions", F.array(*[F.array_position(F.col("header_names"), F.lit(n)).cast("int") for n in CSV_COLUMNS])
    )

    # Lines are split before the join: filters on the result need both sides, so the optimizer
    # keeps them above the join, where the fields are a column rather than an expression to repeat.
    split_lines = lines.withColumn("text", _drop_trailing_cr(F.col("line"))).withColumn("fields", split_fields(F.col("text")))
    body = split_lines.join(headers, "file_name", "left")
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("text") == "", F.lit("blank"))
        .when(F.col("text") == F.col("header_text"), F.lit("header_repeat"))
        .otherwise(F.lit("data"))
    )
    body = body.withColumn("kind", kind)

    def field(i: int) -> Column:
        pos = F.col("positions")[i]
        return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))

    # Each field is bound once into its own column, then referenced by name.
    body = body.withColumns({f"__raw_{n}": field(i) for i, n in enumerate(CSV_COLUMNS)})
    body = body.withColumns(
        {f"__num_{n}": F.when(F.trim(F.col(f"__raw_{n}")) != "", F.trim(F.col(f"__raw_{n}"))) for n in NUMERIC_CSV_FIELDS}
    )

    bad_number = F.lit(False)
    for name in NUMERIC_CSV_FIELDS:
        v = F.col(f"__num_{name}")
        bad_number = bad_number | (v.isNotNull() & ~is_plain_decimal(v))

    reason = (
        F.when(F.col("kind") != "data", F.lit(None).cast("string"))
        .when(F.size(F.col("fields")) != F.size(F.col("header_names")), F.lit("field_count"))
        .when(~valid_iso_date(F.col("__raw_FlightDate")), F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
    )

    # Typed values do not refer to the reason, so filters that the optimizer pushes below this
    # projection do not repeat the validation; on accepted lines every cast succeeds.
    typed = []
    for name, typ in CSV_FIELDS:
        if typ == "string":
            value = F.col(f"__raw_{name}")
        elif typ == "bigint":
            value = F.col(f"__num_{name}").try_cast("decimal(38,6)").try_cast("bigint")
        else:
            value = F.col(f"__num_{name}").try_cast("double")
        typed.append(value.alias(name))

    return (
        body.withColumn("reason", reason)
        .select("file_name", "line_no", "line", "kind", "reason", "has_bom", "crlf", "header_names", *typed)
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Accepted data lines as typed flight rows, repeats kept."""
    return parsed.where((F.col("kind") == "data") & F.col("reason").isNull()).select("file_name", "line_no", *CSV_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected data lines with the raw text and the first reason they fail."""
    return parsed.where((F.col("kind") == "data") & F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def file_audit(parsed: DataFrame) -> DataFrame:
    """One row per file: header shape, byte-order mark, line endings and line counts by kind."""

    def count_if(cond: Column) -> Column:
        return F.count_if(cond).cast("bigint")

    is_data = F.col("kind") == "data"
    return parsed.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.size("header_names"))).cast("int").alias("header_columns"),
        F.max(F.when(F.col("line_no") == 1, F.col("has_bom"))).alias("has_bom"),
        F.max(F.when(F.col("line_no") == 1, F.col("crlf"))).alias("crlf"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        count_if(F.col("kind") == "blank").alias("blank_lines"),
        count_if(F.col("kind") == "header_repeat").alias("header_repeats"),
        count_if(is_data & F.col("reason").isNull()).alias("accepted"),
        count_if(is_data & F.col("reason").isNotNull()).alias("rejected"),
    )


def read_csv_drops(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/csv_drops.parquet").select(
        "line_id", "file_name", "line_no", "landed_at", "line"
    )
