"""Reading and writing stored tables (Parquet directories on shared storage).

Filesystem checks go through Hadoop's ``FileSystem`` so that the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Well compressed files hold millions of rows, and a file's rows are read by one task.
STAGED_FILE_ROWS = 250_000
# A task keeps up to this many files open side by side; with more partition values than that, it sorts the rest of its rows by them.
OPEN_FILES = 200


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed_table(spark: SparkSession, path: str) -> bool:
    """True when a Spark write has completed at ``path`` (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path``, from filesystem metadata only."""
    fs, hpath = _fs_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """All files under ``path`` in order of their names, without hidden ones and markers (names that begin with a dot or an underscore)."""
    fs, hpath = _fs_path(spark, path)
    found, it = [], fs.listFiles(hpath, True)
    while it.hasNext():
        file = it.next().getPath()
        if not file.getName().startswith((".", "_")):
            found.append(str(file.toString()))
    return sorted(found)


def data_file_count(spark: SparkSession, path: str) -> int:
    """Number of Parquet data files under ``path``."""
    return sum(name.endswith(".parquet") for name in data_files(spark, path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders directly under ``path`` whose write has completed."""
    return [folder for name in child_names(spark, path) if is_committed_table(spark, folder := f"{path}/{name}")]


def move_folder(spark: SparkSession, folder: str, into: str) -> None:
    """Move a folder with all its files into another one, which is made when absent."""
    fs, source = _fs_path(spark, folder)
    _, target = _fs_path(spark, into)
    fs.mkdirs(target)
    if not fs.rename(source, target):
        raise OSError(f"cannot move {folder} into {into}")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; pass ``schema`` to keep partition columns at their stored types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _gathered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Rows of one partition value brought together, so tasks don't each write a file for it; adaptive execution splits a hot value."""
    return df.hint("rebalance", *partition_by) if partition_by else df


@contextmanager
def files_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Within it, partitioned writes put each row straight into its file, while by default a task first sorts all its rows by partition value."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows, creating the table when it is absent."""
    writer = _gathered(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with files_side_by_side(df.sparkSession):
        writer.parquet(path)


def create_table(df: DataFrame, path: str, partition_by: list[str] | None = None, gather: bool = True, file_rows: int = 0) -> None:
    """Create a new table; fails if anything already exists at ``path``.

    Without ``gather``, rows are written where they are read: no shuffle, but a file per task and partition value. ``file_rows`` limits a file's rows.
    """
    writer = (_gathered(df, partition_by) if gather else df).write.mode("errorifexists").option("maxRecordsPerFile", file_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with files_side_by_side(df.sparkSession):
        writer.parquet(path)


def staged_loads(df: DataFrame, column: str, path: str) -> Iterator[tuple[object, DataFrame]]:
    """Each value of ``column`` with its rows, ascending, rows without a value first.

    The rows are stored once under ``path``, a new folder, so that each load reads its own part only, in files small enough for all cores to share.
    """
    create_table(df, path, [column], file_rows=STAGED_FILE_ROWS)
    rows = read_table(df.sparkSession, path, df.schema).select(df.columns)
    for (value,) in rows.select(column).distinct().orderBy(column).collect():
        yield value, rows.where(F.col(column).eqNullSafe(F.lit(value)))


class VersionedTable:
    """A table whose rewrites go to a new version folder, then become current.

    Readers resolve the newest version whose write has committed, so a rewrite
    never overwrites the files it is reading, a failed rewrite is invisible,
    and nothing is deleted. Versions are folders ``v00001``, ``v00002``, ...
    under the base path. ``marker`` names a sub-folder whose committed write
    marks a version complete (by default the version's own ``_SUCCESS``).
    """

    def __init__(self, spark: SparkSession, base: str, marker: str = ""):
        self.spark = spark
        self.base = base.rstrip("/")
        self.marker = marker

    def _versions(self) -> list[int]:
        out = []
        for name in child_names(self.spark, self.base):
            if name.startswith("v") and name[1:].isdigit():
                out.append(int(name[1:]))
        return sorted(out)

    def _path(self, version: int) -> str:
        return f"{self.base}/v{version:05d}"

    def current_path(self) -> str | None:
        for v in reversed(self._versions()):
            p = self._path(v)
            if is_committed_table(self.spark, f"{p}/{self.marker}" if self.marker else p):
                return p
        return None

    def exists(self) -> bool:
        return self.current_path() is not None

    def next_path(self) -> str:
        versions = self._versions()
        return self._path((versions[-1] if versions else 0) + 1)


def replace_table(spark: SparkSession, df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Overwrite semantics without deleting: write a new version that readers then resolve."""
    path = VersionedTable(spark, base).next_path()
    create_table(df, path, partition_by)
    return path


def read_current(spark: SparkSession, base: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest committed version of a versioned table."""
    path = VersionedTable(spark, base).current_path()
    if path is None:
        raise FileNotFoundError(f"no committed version under {base}")
    return read_table(spark, path, schema)
