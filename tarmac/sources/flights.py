"""Readers for the delivered flight records: the typed table and raw CSV files."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.schemas import FLIGHT_RECORD_COLUMNS, FLIGHT_RECORD_SCHEMA
from tarmac.sources.tables import data_files


def flight_records_path(input_dir: str) -> str:
    return f"{input_dir.rstrip('/')}/flight_records.parquet"


def read_flight_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """The typed on-time records as delivered, one row per record version."""
    return spark.read.parquet(flight_records_path(input_dir)).select(*FLIGHT_RECORD_COLUMNS)


def csv_layouts(spark: SparkSession, path: str, skip: set[str] | frozenset = frozenset()) -> dict[tuple[str, bool], list[str]]:
    """Files under ``path`` by their header line and whether quoted fields hold line breaks; one row per file reaches the driver.

    A line with an odd number of quotes is only a part of a record. These are collected as a set, which lets Spark aggregate by hash; for
    a plain maximum beside the header's text it would sort all lines. Files whose :func:`file_name` is in ``skip`` aren't read.
    """
    files = [f for f in data_files(spark, path) if file_name(f, path) not in skip]
    if not files:
        return {}
    odd_quotes = (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    found = (
        spark.read.text(files)
        .select("value", F.col("_metadata.file_path").alias("file"), F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("place"))
        .groupBy("file")
        .agg(F.min_by("value", "place").alias("header"), F.array_contains(F.collect_set(odd_quotes), 1).alias("broken"))
    )
    layouts: dict[tuple[str, bool], list[str]] = {}
    for row in found.orderBy("file").collect():
        layouts.setdefault((row["header"].removeprefix("\ufeff").rstrip("\r"), row["broken"]), []).append(unquote(row["file"]))
    return layouts


def file_name(file: str, folder: str) -> str:
    """A file's path below ``folder``."""
    return file.rsplit(f"{folder.rstrip('/')}/", 1)[-1]


def read_flight_csv(spark: SparkSession, path: str, skip: set[str] | frozenset = frozenset(), file_column: str | None = None) -> DataFrame:
    """Raw on-time CSV files (each with a header) as typed records, columns bound by name.

    Files with the same header are read together, and the groups are united by column name, so files may differ in
    column order. Every field is read as a string, so clock times keep their leading zero and ``FlightDate`` stays text; known
    columns are then cast to their types. Empty fields and columns that a file lacks are NULL; columns the feed
    adds are kept as strings after the known ones. A file is read by many tasks, unless its quoted fields hold line breaks. Files
    named in ``skip`` are left out; ``file_column`` adds each row's file, by its path below ``path``.
    """
    known = {f.name: f.dataType for f in FLIGHT_RECORD_SCHEMA.fields}
    groups = []
    for (_, broken), files in csv_layouts(spark, path, skip).items():
        rows = spark.read.options(header=True, inferSchema=False, escape='"', enforceSchema=False, multiLine=broken).csv(files)
        if file_column:
            rows = rows.select("*", F.substring_index(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), f"{path.rstrip('/')}/", -1).alias(file_column))
        groups.append(rows)
    if not groups:
        empty = spark.createDataFrame([], FLIGHT_RECORD_SCHEMA)
        return empty.withColumn(file_column, F.lit("")) if file_column else empty
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), groups)
    typed = [
        (F.col(f"`{name}`").cast(dtype) if name in raw.columns else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in known.items()
    ]
    return raw.select(*typed, *[F.col(f"`{c}`") for c in raw.columns if c not in known])
