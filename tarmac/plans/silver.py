"""Silver: cleaned flights with derived hour, weekday and route.

Cleaning and derivation are one narrow stage (filters and projections that
Catalyst merges and pushes into the Parquet scan). Writes are partitioned by
``FlightDate``, which stays a string. A refresh creates the table when it is
absent and otherwise merges insert-only on (``FlightDate``, flight number).

A merge adds its rows in a folder of their own, ``<version>-added/load=<name>.<id>``, which readers see only once its
write has committed: a stop at any point leaves whole merges. The layout rewrite folds these folders into the next version.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.flights import dep_hour, is_clean, iso_day_of_week, route
from tarmac.functions.parsing import strict_iso_date
from tarmac.operators.layout import TARGET_FILE_BYTES, clustered_compacted, write_layout
from tarmac.operators.merge import insert_only_merge, replay_insert_only_loads
from tarmac.plans.bronze import bronze_rows
from tarmac.session import new_run_dir
from tarmac.sources.flights import read_flight_records
from tarmac.sources.schemas import (
    SILVER_COLUMNS,
    SILVER_MERGE_KEYS,
    SILVER_PARTITION_COLUMNS,
    SILVER_SCHEMA,
)
from tarmac.sources.tables import (
    VersionedTable,
    append_table,
    committed_folders,
    create_table,
    path_exists,
    read_table,
    staged_loads,
    total_bytes,
)


# A task looks for the newest among about this many record versions.
VERSIONS_PER_TASK = 250_000


def silver_rows(df: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Clean flight rows and derive the silver columns (plus any ``keep`` columns).

    Uses the bronze ``Date`` column when present, else parses ``FlightDate``
    strictly. No outlier rule, trimming or case change is applied.
    """
    date = F.col("Date") if "Date" in df.columns else strict_iso_date(F.col("FlightDate"))
    derived = {
        "dep_hour": dep_hour(),
        "day_of_week": iso_day_of_week(date),
        "route": route(),
    }
    out = df.where(is_clean())
    return out.select(
        *[derived[c].alias(c) if c in derived else F.col(c) for c in SILVER_COLUMNS],
        *[F.col(c) for c in keep],
    )


def added_folder(path: str) -> str:
    """Where merges into the silver version at ``path`` put their rows."""
    return f"{path.rstrip('/')}-added"


def read_silver(spark: SparkSession, path: str, load_col: str | None = None) -> DataFrame:
    """A silver version and all that merges have added to it, read with its schema, so ``FlightDate`` stays a string.

    With ``load_col``, each row's load comes along; it is NULL where the row was stored without one.
    """
    columns = [*SILVER_COLUMNS, load_col] if load_col else SILVER_COLUMNS
    schema = T.StructType([*SILVER_SCHEMA.fields, *([T.StructField(load_col, T.TimestampNTZType())] if load_col else [])])
    stored = read_table(spark, path, schema).select(*columns)
    merges = committed_folders(spark, added_folder(path))
    if not merges:
        return stored
    named = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
    return stored.unionByName(spark.read.schema(named).option("basePath", added_folder(path)).parquet(*merges).select(*columns))


def add_merged_rows(rows: DataFrame, path: str, load: str = "rows") -> None:
    """Add rows to the silver version at ``path``: all of them or, after a stop, none."""
    create_table(rows, f"{added_folder(path)}/load={load}.{uuid.uuid4().hex}", SILVER_PARTITION_COLUMNS)


def merged_loads(spark: SparkSession, path: str) -> set[str]:
    """Names of the loads whose rows were added to the silver version at ``path``."""
    return {folder.rsplit("/load=", 1)[1].split(".")[0] for folder in committed_folders(spark, added_folder(path))}


def started_version(rows: DataFrame, table: VersionedTable) -> str:
    """The table's current version; an empty one with the columns of ``rows`` where there is none."""
    if table.current_path() is None:
        create_table(rows.limit(0), table.next_path(), SILVER_PARTITION_COLUMNS)
    return table.current_path()


def load_dates(df: DataFrame) -> list[str]:
    """Distinct flight dates of a load; bounded by the calendar, not by row count."""
    return [r[0] for r in df.select("FlightDate").where(F.col("FlightDate").isNotNull()).distinct().collect()]


def merge_into_silver(
    spark: SparkSession, rows: DataFrame, table: VersionedTable, keep_inserted: bool = False, dates: list[str] | None = None, load: str | None = None
) -> DataFrame | None:
    """Insert-only merge of silver ``rows`` into the current silver version.

    Creates the table when absent. The target is read only for the dates the
    load carries, which Spark turns into a partition filter. With
    ``keep_inserted`` the inserted rows are checkpointed to shared storage
    before the append (re-reading them lazily afterwards would see them as
    already present) and returned. ``dates``, when known, lists the load's
    flight dates and saves computing them. ``load`` names the merge, so that
    :func:`merged_loads` tells whether it was stored.
    """
    current = started_version(rows, table) if load else table.current_path()
    if current is None:
        inserted = rows.checkpoint() if keep_inserted else rows
        create_table(inserted, table.next_path(), SILVER_PARTITION_COLUMNS)
        return inserted if keep_inserted else None
    dates = load_dates(rows) if dates is None else dates
    target = read_silver(spark, current).where(F.col("FlightDate").isin(dates))
    inserted = insert_only_merge(rows, target, SILVER_MERGE_KEYS)
    if keep_inserted:
        inserted = inserted.checkpoint()
    add_merged_rows(inserted, current, load or "rows")
    return inserted if keep_inserted else None


def refresh_silver(spark: SparkSession, bronze: DataFrame, silver_base: str) -> str:
    """Build silver from bronze rows: create when absent, else insert-only merge. Returns the table path."""
    table = VersionedTable(spark, silver_base)
    merge_into_silver(spark, silver_rows(bronze), table)
    return table.current_path()


class IncrementalSilverMerge:
    """Apply deliveries to silver one load at a time with an insert-only merge.

    A load is every record sharing a ``delivered_at``. Loads are applied in
    ascending order and each applied load is recorded in a log table, so a
    restart after a stop resumes at the first unapplied load. A load whose rows were stored just
    before the stop, but not yet logged, is only logged. Applying a
    load again by hand inserts only rows with a NULL key part.
    """

    def __init__(self, spark: SparkSession, silver_base: str, log_path: str, load_col: str = "delivered_at"):
        self.spark = spark
        self.table = VersionedTable(spark, silver_base)
        self.log_path = log_path
        self.load_col = load_col

    def applied_loads(self) -> set:
        if not path_exists(self.spark, self.log_path):
            return set()
        return {r[0] for r in self.spark.read.schema(f"{self.load_col} timestamp_ntz").parquet(self.log_path).collect()}

    def pending_loads(self, records: DataFrame) -> list:
        """Loads not yet applied, in ascending order (one entry per delivery)."""
        loads = [r[0] for r in records.select(self.load_col).distinct().orderBy(self.load_col).collect()]
        done = self.applied_loads()
        pending = [t for t in loads if t not in done]
        current = self.table.current_path()
        stored = merged_loads(self.spark, current) if pending and current else set()
        for load in [t for t in pending if self._name(t) in stored]:
            self._log(load)
            pending.remove(load)
        return pending

    @staticmethod
    def _name(load) -> str:
        return f"{load:%Y%m%dT%H%M%S%f}"

    def _log(self, load) -> None:
        append_table(self.spark.createDataFrame([(load,)], f"{self.load_col} timestamp_ntz"), self.log_path)

    def apply(self, records: DataFrame, load) -> None:
        """Clean and merge the records of one load."""
        self._merge(silver_rows(records.where(F.col(self.load_col) == F.lit(load))), load)

    def _merge(self, rows: DataFrame, load, dates: list[str] | None = None) -> None:
        merge_into_silver(self.spark, rows, self.table, dates=dates, load=self._name(load))
        self._log(load)

    def run(self, records: DataFrame) -> int:
        """Apply pending loads in order; returns their number.

        The source is read once: its silver rows are staged by load, and each merge reads its own load's folder.
        """
        pending = self.pending_loads(records)
        if not pending:
            return 0
        staged = new_run_dir(self.spark, "silver-loads")
        due = records.where(F.col(self.load_col).isin(pending))
        create_table(silver_rows(due, keep=[self.load_col]), staged, [self.load_col])
        schema = T.StructType([*SILVER_SCHEMA.fields, T.StructField(self.load_col, T.TimestampNTZType())])
        rows = read_table(self.spark, staged, schema)
        # Flight dates per load, in one grouped pass: bounded by loads x days a load spans.
        dates: dict = {}
        for r in rows.select(self.load_col, "FlightDate").distinct().collect():
            dates.setdefault(r[0], []).append(r[1])
        for load in pending:
            self._merge(rows.where(F.col(self.load_col) == F.lit(load)).select(*SILVER_COLUMNS), load, dates.get(load, []))
        return len(pending)


def replayed_silver(records: DataFrame, load_col: str = "delivered_at") -> DataFrame:
    """Final silver of the load-by-load insert-only merge, computed in one pass.

    Equal to running :class:`IncrementalSilverMerge` over every load; used to
    rebuild or audit silver without one job per delivery.
    """
    keyed = silver_rows(bronze_rows(records), keep=[load_col])
    return replay_insert_only_loads(keyed, SILVER_MERGE_KEYS, load_col).select(*SILVER_COLUMNS)


# Jobs over the delivered records -------------------------------------------------


def silver_full_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Create the partitioned silver table from bronze rows into empty storage."""
    run = new_run_dir(spark, "silver_full_refresh")
    path = refresh_silver(spark, bronze_rows(read_flight_records(spark, input_dir)), f"{run}/silver")
    return read_silver(spark, path)


def silver_incremental_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply every delivery in order to silver with the insert-only merge; return final silver."""
    run = new_run_dir(spark, "silver_incremental_merge")
    records = read_flight_records(spark, input_dir)
    merger = IncrementalSilverMerge(spark, f"{run}/silver", f"{run}/applied_loads")
    merger.run(records)
    return read_silver(spark, merger.table.current_path())


def optimize_silver_layout(spark: SparkSession, silver_base: str, target_file_bytes: int | None = None) -> str:
    """Cluster each date partition by ``route`` and compact it; the rewrite becomes the current version.

    Reads the current version and writes the next one, so the path being read
    is never overwritten; readers switch once the new version has committed.
    """
    table = VersionedTable(spark, silver_base)
    current = table.current_path()
    if current is None:
        raise FileNotFoundError(f"no silver table under {silver_base}")
    stored = read_silver(spark, current)
    rows = clustered_compacted(
        stored,
        SILVER_PARTITION_COLUMNS,
        ["route"],
        ["dep_hour", "Flight_Number_Marketing_Airline"],
        sum(total_bytes(spark, p) for p in (current, added_folder(current)) if path_exists(spark, p)),
        target_file_bytes or TARGET_FILE_BYTES,
        stored.count(),
    )
    target = table.next_path()
    write_layout(rows, target, SILVER_PARTITION_COLUMNS)
    return target


def silver_layout_optimize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Create silver from all records, then rewrite it clustered by route and compacted."""
    run = new_run_dir(spark, "silver_layout_optimize")
    refresh_silver(spark, bronze_rows(read_flight_records(spark, input_dir)), f"{run}/silver")
    return read_silver(spark, optimize_silver_layout(spark, f"{run}/silver"))


# Late deliveries checked against silver built from earlier ones.
NEW_KEYS_CUTOFF = "2024-03-20 06:00:00"


def silver_merge_new_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cleaned rows delivered at or after the cutoff whose key silver from earlier deliveries lacks."""
    cleaned = silver_rows(bronze_rows(read_flight_records(spark, input_dir)), keep=["delivered_at"])
    cutoff = F.to_timestamp_ntz(F.lit(NEW_KEYS_CUTOFF))
    target = cleaned.where(F.col("delivered_at") < cutoff)
    source = cleaned.where(F.col("delivered_at") >= cutoff)
    return insert_only_merge(source, target, SILVER_MERGE_KEYS).select(*SILVER_COLUMNS)


def merge_load_counts(records: DataFrame, load_col: str = "delivered_at") -> DataFrame:
    """Per load: rows delivered, rows passing cleaning, rows inserted and rows skipped as known keys.

    One pass over the records: each row is flagged as cleaned, each key's first
    load comes from a grouped minimum over cleaned rows (a partial aggregate),
    and a single grouped count per load adds up the flags.
    """
    flagged = records.withColumn("__clean", F.coalesce(is_clean(), F.lit(False)))
    keyed = F.col("FlightDate").isNotNull() & F.col("Flight_Number_Marketing_Airline").isNotNull()
    first_load = (
        flagged.where(F.col("__clean") & keyed)
        .groupBy(*SILVER_MERGE_KEYS)
        .agg(F.min(load_col).alias("__first_load"))
    )
    joined = flagged.join(first_load, SILVER_MERGE_KEYS, "left")
    inserted = F.col("__clean") & (F.col("__first_load").isNull() | (F.col(load_col) == F.col("__first_load")))
    counts = joined.groupBy(load_col).agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(F.col("__clean")).alias("cleaned_rows"),
        F.count_if(inserted).alias("inserted_rows"),
    )
    return counts.select(
        load_col,
        F.col("source_rows").cast("bigint").alias("source_rows"),
        F.col("cleaned_rows").cast("bigint").alias("cleaned_rows"),
        F.col("inserted_rows").cast("bigint").alias("inserted_rows"),
        (F.col("cleaned_rows") - F.col("inserted_rows")).cast("bigint").alias("skipped_rows"),
    )


def merge_load_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows arrived, cleaned, inserted and skipped for every delivery applied to silver."""
    return merge_load_counts(read_flight_records(spark, input_dir))


def correction_losses(records: DataFrame, load_col: str = "delivered_at") -> DataFrame:
    """Per delivery: records re-sent, re-sent with a changed arrival delay, and how many of those the merge kept.

    A record is re-sent when its ``record_id`` arrived in an earlier delivery;
    it is a correction when its ``ArrDelayMinutes`` differs (NULL-safe) from the
    first delivered version. The insert-only merge keeps a correction only when
    its key was still new; the others are lost. The first version of each
    record comes from one grouped aggregate (``min_by``), and the merge flags
    from the same first-load aggregate the merge replay uses.
    """
    firsts = records.groupBy("record_id").agg(
        F.min(load_col).alias("__first_at"),
        F.min_by("ArrDelayMinutes", load_col).alias("__first_arr"),
    )
    flagged = records.withColumn("__clean", F.coalesce(is_clean(), F.lit(False)))
    keyed = F.col("FlightDate").isNotNull() & F.col("Flight_Number_Marketing_Airline").isNotNull()
    first_load = (
        flagged.where(F.col("__clean") & keyed).groupBy(*SILVER_MERGE_KEYS).agg(F.min(load_col).alias("__first_load"))
    )
    rows = flagged.join(firsts, "record_id", "inner").join(first_load, SILVER_MERGE_KEYS, "left")
    resent = F.col(load_col) > F.col("__first_at")
    corrected = resent & ~F.col("ArrDelayMinutes").eqNullSafe(F.col("__first_arr"))
    inserted = F.col("__clean") & (F.col("__first_load").isNull() | (F.col(load_col) == F.col("__first_load")))
    out = rows.groupBy(load_col).agg(
        F.count_if(resent).alias("resent_rows"),
        F.count_if(corrected).alias("corrected_rows"),
        F.count_if(corrected & inserted).alias("corrections_applied"),
    )
    return out.select(
        load_col,
        F.col("resent_rows").cast("bigint").alias("resent_rows"),
        F.col("corrected_rows").cast("bigint").alias("corrected_rows"),
        F.col("corrections_applied").cast("bigint").alias("corrections_applied"),
        (F.col("corrected_rows") - F.col("corrections_applied")).cast("bigint").alias("corrections_lost"),
    )


def correction_drop_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many delivered corrections the insert-only merge keeps and loses, per delivery."""
    return correction_losses(read_flight_records(spark, input_dir))


def apply_versions(records: DataFrame, table: str) -> None:
    """Append the delivered record versions to a silver table that follows corrections.

    The table keeps every version, partitioned by flight date: a clean one with its silver columns, any other as a mark that
    removes the record. The newest version counts whenever the table is read, so deliveries may come in any
    order, one or many at a time, and applying one again after a stop changes nothing. No stored file is rewritten.
    """
    clean = silver_rows(records, keep=["record_id", "delivered_at"]).withColumn("kept", F.lit(True))
    removed = records.where(~F.coalesce(is_clean(), F.lit(False))).select("record_id", "delivered_at", "FlightDate", F.lit(False).alias("kept"))
    append_table(clean.unionByName(removed, allowMissingColumns=True), table, SILVER_PARTITION_COLUMNS)


def read_latest_versions(spark: SparkSession, table: str) -> DataFrame:
    """``record_id``, ``delivered_at`` and the silver columns of every record whose newest version is clean.

    A grouped maximum finds the newest version. Spark sorts a task's rows for it, so they are first dealt out evenly to as many tasks as
    their number asks for; there a record sent very often collapses, before each record's rows meet.
    """
    schema = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("delivered_at", T.TimestampNTZType()), T.StructField("kept", T.BooleanType()), *SILVER_SCHEMA.fields])
    rows = read_table(spark, table, schema)
    tasks = max(1, math.ceil(rows.count() / VERSIONS_PER_TASK))
    newest = F.max("version").alias("version")
    dealt = rows.select("record_id", F.struct("delivered_at", "kept", *SILVER_COLUMNS).alias("version"), (F.monotonically_increasing_id() % tasks).cast("int").alias("task"))
    found = dealt.repartitionById(tasks, "task").groupBy("task", "record_id").agg(newest)
    return found.repartition(tasks, "record_id").groupBy("record_id").agg(newest).where("version.kept").select("record_id", "version.*").drop("kept")


def silver_with_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver in which every record has its last delivered version; records whose last version fails the cleaning are gone."""
    run = new_run_dir(spark, "silver_with_corrections")
    for _, delivery in staged_loads(read_flight_records(spark, input_dir), "delivered_at", f"{run}/deliveries"):
        apply_versions(delivery, f"{run}/silver")
    return read_latest_versions(spark, f"{run}/silver")


def file_ranges(silver: DataFrame) -> DataFrame:
    """Every file's first and last route and its rows.

    Spark sorts its input to find the least of texts, so rows are first counted by route, which needs no sort.
    """
    counted = silver.groupBy(F.col("_metadata.file_path").alias("file"), "route").agg(F.count(F.lit(1)).alias("rows"))
    return counted.groupBy("file").agg(F.min("route").alias("first"), F.max("route").alias("last"), F.sum("rows").alias("rows"))


def file_skipping(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Per route: all silver rows, those of the route, and the rows of all files in each of two silver folders whose range of routes holds it.

    A file counts from its first route on and no longer after its last one, so running sums over the sorted
    routes replace a comparison of every route with every file. The window sees one row per route.
    """
    counts = ["matching", "started_before", "ended_before", "started_after", "ended_after"]

    def steps(rows: DataFrame, **given: Column) -> DataFrame:
        return rows.select("route", *[given.get(c, F.lit(0)).cast("long").alias(c) for c in counts])

    found = steps(read_silver(spark, after).groupBy("route").count(), matching=F.col("count"))
    for name, path in (("before", before), ("after", after)):
        files = file_ranges(read_table(spark, path, SILVER_SCHEMA))
        found = found.unionByName(steps(files.withColumnRenamed("first", "route"), **{f"started_{name}": F.col("rows")}))
        found = found.unionByName(steps(files.withColumnRenamed("last", "route"), **{f"ended_{name}": F.col("rows")}))
    routes = found.where("route is not null").groupBy("route").agg(*[F.sum(c).alias(c) for c in counts])
    upto = Window.orderBy("route").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("route").rowsBetween(Window.unboundedPreceding, -1)
    read = lambda name: F.sum(f"started_{name}").over(upto) - F.coalesce(F.sum(f"ended_{name}").over(earlier), F.lit(0))
    return routes.select(
        "route",
        F.lit(read_silver(spark, after).count()).alias("silver_rows"),
        F.col("matching").alias("matching_rows"),
        read("before").alias("rows_read_before"),
        read("after").alias("rows_read_after"),
    )


def route_mart_file_skipping(spark: SparkSession, input_dir: str) -> DataFrame:
    """What the layout rewrite saves: rows that a filter on each route can't skip by file, before and after it."""
    base = f"{new_run_dir(spark, 'route_mart_file_skipping')}/silver"
    before = refresh_silver(spark, bronze_rows(read_flight_records(spark, input_dir)), base)
    return file_skipping(spark, before, optimize_silver_layout(spark, base))


# Reference SQL (DuckDB, over the delivered records as ``flight_records``) ------------

# Silver as created from every delivered record.
SILVER_SQL = """
SELECT FlightDate, Flight_Number_Marketing_Airline, ArrDelayMinutes, DepDelayMinutes, Distance,
       CAST(CASE WHEN DepTime = '2400' THEN 0 ELSE CAST(substr(DepTime, 1, 2) AS INTEGER) END AS INTEGER) AS dep_hour,
       CAST(isodow(CAST(FlightDate AS DATE)) AS INTEGER) AS day_of_week,
       Origin || Dest AS route,
       Year, Origin, Marketing_Airline_Network
FROM flight_records
WHERE FlightDate IS NOT NULL AND Cancelled = 0 AND DepTime <> '' AND ArrTime <> ''
  AND DepDelayMinutes IS NOT NULL AND ArrDelayMinutes IS NOT NULL
"""

# Silver rows that keep their delivery.
SILVER_WITH_LOAD_SQL = SILVER_SQL.replace("Marketing_Airline_Network\nFROM", "Marketing_Airline_Network, delivered_at\nFROM")

# Silver after applying every delivery in order with the insert-only merge: a row is
# inserted when no earlier delivery carried a cleaned row with its key.
INCREMENTAL_SILVER_SQL = f"""
WITH s AS ({SILVER_WITH_LOAD_SQL})
SELECT FlightDate, Flight_Number_Marketing_Airline, ArrDelayMinutes, DepDelayMinutes, Distance,
       dep_hour, day_of_week, route, Year, Origin, Marketing_Airline_Network
FROM s
WHERE NOT EXISTS (
  SELECT 1 FROM s e
  WHERE e.FlightDate = s.FlightDate
    AND e.Flight_Number_Marketing_Airline = s.Flight_Number_Marketing_Airline
    AND e.delivered_at < s.delivered_at)
"""

# Rows delivered from the cutoff on whose key no earlier cleaned row carries.
SILVER_MERGE_NEW_KEYS_SQL = f"""
WITH s AS ({SILVER_WITH_LOAD_SQL})
SELECT FlightDate, Flight_Number_Marketing_Airline, ArrDelayMinutes, DepDelayMinutes, Distance,
       dep_hour, day_of_week, route, Year, Origin, Marketing_Airline_Network
FROM s
WHERE s.delivered_at >= TIMESTAMP '{NEW_KEYS_CUTOFF}'
  AND NOT EXISTS (
    SELECT 1 FROM s t
    WHERE t.delivered_at < TIMESTAMP '{NEW_KEYS_CUTOFF}'
      AND t.FlightDate = s.FlightDate
      AND t.Flight_Number_Marketing_Airline = s.Flight_Number_Marketing_Airline)
"""

# Rows delivered, cleaned, inserted and skipped per delivery.
MERGE_LOAD_METRICS_SQL = f"""
WITH s AS ({SILVER_WITH_LOAD_SQL}),
ins AS (
  SELECT delivered_at FROM s
  WHERE NOT EXISTS (
    SELECT 1 FROM s e
    WHERE e.FlightDate = s.FlightDate
      AND e.Flight_Number_Marketing_Airline = s.Flight_Number_Marketing_Airline
      AND e.delivered_at < s.delivered_at)),
src AS (SELECT delivered_at, count(*) AS source_rows FROM flight_records GROUP BY 1),
cl AS (SELECT delivered_at, count(*) AS cleaned_rows FROM s GROUP BY 1),
io AS (SELECT delivered_at, count(*) AS inserted_rows FROM ins GROUP BY 1)
SELECT src.delivered_at,
       CAST(source_rows AS BIGINT) AS source_rows,
       CAST(coalesce(cleaned_rows, 0) AS BIGINT) AS cleaned_rows,
       CAST(coalesce(inserted_rows, 0) AS BIGINT) AS inserted_rows,
       CAST(coalesce(cleaned_rows, 0) - coalesce(inserted_rows, 0) AS BIGINT) AS skipped_rows
FROM src LEFT JOIN cl USING (delivered_at) LEFT JOIN io USING (delivered_at)
"""

# Re-sent and corrected records per delivery, and the corrections the merge keeps.
CORRECTION_DROP_REPORT_SQL = """
WITH f AS (SELECT record_id, min(delivered_at) AS first_at FROM flight_records GROUP BY record_id),
fv AS (
  SELECT DISTINCT r.record_id, r.ArrDelayMinutes AS first_arr
  FROM flight_records r JOIN f ON r.record_id = f.record_id AND r.delivered_at = f.first_at),
c AS (
  SELECT r.*, coalesce(FlightDate IS NOT NULL AND Cancelled = 0 AND DepTime <> '' AND ArrTime <> ''
                       AND DepDelayMinutes IS NOT NULL AND ArrDelayMinutes IS NOT NULL, false) AS is_clean
  FROM flight_records r),
x AS (
  SELECT c.delivered_at,
         c.delivered_at > f.first_at AS resent,
         c.delivered_at > f.first_at AND c.ArrDelayMinutes IS DISTINCT FROM fv.first_arr AS corrected,
         c.is_clean AND NOT EXISTS (
           SELECT 1 FROM c e
           WHERE e.is_clean AND e.FlightDate = c.FlightDate
             AND e.Flight_Number_Marketing_Airline = c.Flight_Number_Marketing_Airline
             AND e.delivered_at < c.delivered_at) AS inserted
  FROM c JOIN f USING (record_id) JOIN fv USING (record_id))
SELECT delivered_at,
       count(*) FILTER (WHERE resent) AS resent_rows,
       count(*) FILTER (WHERE corrected) AS corrected_rows,
       count(*) FILTER (WHERE corrected AND inserted) AS corrections_applied,
       count(*) FILTER (WHERE corrected AND NOT inserted) AS corrections_lost
FROM x GROUP BY delivered_at
"""

# Silver built from each record's last delivered version.
SILVER_WITH_CORRECTIONS_SQL = f"""
WITH latest AS (SELECT DISTINCT ON (record_id) * FROM flight_records ORDER BY record_id, delivered_at DESC)
{SILVER_SQL.replace("SELECT FlightDate", "SELECT record_id, delivered_at, FlightDate").replace("FROM flight_records", "FROM latest")}
"""
