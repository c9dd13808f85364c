"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a hash of their text, then of their id, as one 126-bit key. Counting
rounds narrow each shard boundary down: a round sums the bytes between the
candidates in the boundary's current range, and the candidate range that holds the wanted total is
split again until the boundary is within tolerance. Rows move once, when all boundaries are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.text import read_documents
from tarmac.session import new_run_dir

HALF = 63
#: Key bits that one counting round resolves, so 512 candidates for each boundary.
STEP = 9
ROUNDS = 2 * HALF // STEP


def _starts_with(prefix: int, level: int) -> Column:
    """True for keys whose first ``level`` digits are ``prefix``."""
    bits = STEP * level
    if bits <= HALF:
        return F.shiftright("high", HALF - bits) == prefix if bits else F.lit(True)
    rest = bits - HALF
    return (F.col("high") == prefix >> rest) & (F.shiftright("low", HALF - rest) == prefix & ((1 << rest) - 1))


def _digit(level: int) -> Column:
    half, place = ("high", level) if level < ROUNDS // 2 else ("low", level - ROUNDS // 2)
    return F.shiftright(half, HALF - STEP * (place + 1)).bitwiseAND((1 << STEP) - 1)


def find_boundaries(keyed: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Ascending keys that cut ``keyed`` (``high``, ``low``, ``size``) into ``shards`` ranges of near-equal bytes.

    A boundary settles once the exact bytes below it miss the wanted total by at most
    ``tolerance`` of a shard, or when its key is fully resolved. A round brings at most 512 sums for each
    boundary to the driver.
    """
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    if not total:
        return [0] * (shards - 1)
    settled: dict[int, int] = {}
    searched = dict.fromkeys(range(1, shards), (0, 0))  # boundary: digits so far as a number, bytes below them
    for level in range(ROUNDS):
        if not searched:
            break
        prefixes = sorted({prefix for prefix, _ in searched.values()})
        place = F.coalesce(*[F.when(_starts_with(p, level), n) for n, p in enumerate(prefixes)])
        counted = keyed.select(place.alias("place"), _digit(level).alias("digit"), "size").where("place is not null")
        sums: dict[int, list[tuple[int, int]]] = {}
        for r in counted.groupBy("place", "digit").agg(F.sum("size").alias("size")).orderBy("place", "digit").collect():
            sums.setdefault(prefixes[r.place], []).append((r.digit, r.size))
        for k, (prefix, below) in list(searched.items()):
            wanted = total * k / shards
            for digit, size in sums[prefix]:
                if below + size < wanted:
                    below += size
                    continue
                found = (prefix << STEP) + digit
                before, after = wanted - below, below + size - wanted
                if min(before, after) <= tolerance * total / shards or level == ROUNDS - 1:
                    settled[k] = (found + (after < before)) << (2 * HALF - STEP * (level + 1))
                    del searched[k]
                else:
                    searched[k] = (found, below)
                break
    return [settled[k] for k in sorted(settled)]


def _shard(boundaries: list[int]) -> Column:
    shard = F.lit(0)
    for at in boundaries:
        high, low = at >> HALF, at & ((1 << HALF) - 1)
        if high >> HALF == 0:
            above = (F.col("high") > high) | ((F.col("high") == high) & (F.col("low") >= low))
            shard = shard + above.cast("int")
    return shard


def shard_by_bytes(rows: DataFrame, text: str = "text", key: str = "doc_id", shards: int = 8, tolerance: float = 0.005, run_bytes: int = 128 << 20) -> DataFrame:
    """All rows with ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot``; columns of these names are replaced.

    Columns named ``high``, ``low``, ``run``, ``in_run`` or ``offset`` are left out.

    Shards hold consecutive ranges of the key order and near-equal bytes. Equal texts stay together
    unless a boundary must cut a group that is too large for the tolerance. ``slot`` numbers a shard's rows
    from 0 without gaps. A shard consists of runs of about ``run_bytes``, each sorted by key, so
    no task sorts a whole shard and a large group of equal texts spreads over the runs. A missing text
    counts as empty. Rows equal in both text and id can't be told apart and share a shard.
    """
    spark = rows.sparkSession
    held = F.coalesce(F.col(text), F.lit(""))
    rows = rows.drop("size", "shard", "slot", "high", "low", "run", "in_run", "offset").withColumns(
        {
            "size": F.octet_length(held).cast("long") + 1,
            "high": F.shiftrightunsigned(F.xxhash64(held), 1),
            "low": F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string")), 1),
        }
    )
    stored = new_run_dir(spark, "shard-keys")
    rows.select("high", "low", "size").write.parquet(stored)
    keyed = spark.read.parquet(stored)
    runs = 8 + (keyed.agg(F.sum("size")).first()[0] or 0) // (shards * run_bytes)
    place = {"shard": _shard(find_boundaries(keyed, shards, tolerance)), "run": F.pmod(F.hash("low"), F.lit(runs))}
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.withColumns(place)
        .groupBy("shard", "run")
        .agg(F.count("*").alias("n"))
        .select("shard", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    )
    in_run = F.row_number().over(Window.partitionBy("shard", "run").orderBy("high", "low"))
    return (
        rows.withColumns(place)
        .withColumn("in_run", in_run)
        .join(offsets, ["shard", "run"])
        .withColumn("slot", F.col("offset") + F.col("in_run") - 1)
        .drop("run", "high", "low", "in_run", "offset")
    )


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where every document goes when the corpus is cut into eight shards of near-equal bytes."""
    docs = read_documents(spark, input_dir).select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_by_bytes(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
