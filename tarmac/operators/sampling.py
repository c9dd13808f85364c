"""Exact-size random sampling, train/test splits and fold assignment.

Spark's ``sample``, ``randomSplit`` and ``sampleBy`` give only approximate
sizes. These operators give exact sizes without a global sort or a single
task holding all rows:

1. Each row gets a 53-bit integer key ``k``, a hash of the seed, the row's
   values and its number among identical rows, and a unique ``monotonically_increasing_id``; ``(k, id)`` is a
   total order. Keys don't depend on how the input is split or ordered, so the same seed and rows
   give the same result. Identical rows get independent keys and no bucket is hot, however skewed the data.
2. The row of a wanted rank inside a stratum is found by descending a
   4096-way histogram of the key bits: each level is one grouped count
   (at most 4096 rows per wanted rank reach the driver). After the last level
   a bucket holds the rows that agree in 48 random bits, hardly ever more than one, and their keys are sorted on the driver.
3. Rows are labelled by comparing their key with those thresholds, a
   narrow projection.

The keyed rows are written to a table in shared storage first, so every pass
sees the same keys even if executors are lost and partitions recomputed, and
each pass reads only the columns it needs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import new_run_dir

KEY_BITS = 53
STEP_BITS = 12
FANOUT = 1 << STEP_BITS
LEVELS = KEY_BITS // STEP_BITS
KEY, ROW_ID = "__k", "__id"
# Identical rows that one task numbers at a time.
COPY_BLOCK = 10_000


def with_random_key(df: DataFrame, seed: int) -> DataFrame:
    """Add the per-row key and unique id, stored as a table in shared storage.

    Identical rows are counted, then numbered again in blocks that spread over the tasks, so a pile of them meets in none.

    The later passes (counts, histogram levels, labelling) read only the
    columns they need from this columnar copy, and it cuts the lineage.
    """
    spark = df.sparkSession
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    blocks = counted.withColumn("__block", F.explode(F.sequence(F.lit(0), F.floor((F.col("__n") - 1) / COPY_BLOCK))))
    last = F.least(F.col("__n"), (F.col("__block") + 1) * COPY_BLOCK) - 1
    copies = blocks.repartition(F.xxhash64("__block", *df.columns)).withColumn("__copy", F.explode(F.sequence(F.col("__block") * COPY_BLOCK, last)))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "__copy", *df.columns), 64 - KEY_BITS)
    keyed = copies.select(*df.columns, key.alias(KEY)).withColumn(ROW_ID, F.monotonically_increasing_id())
    path = new_run_dir(spark, "random-keys")
    keyed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _prefix(level: int) -> Column:
    return F.shiftrightunsigned(F.col(KEY), KEY_BITS - STEP_BITS * level)


def _stratum_match(strata: str | None, value) -> Column:
    if strata is None:
        return F.lit(True)
    if value is None:
        return F.col(strata).isNull()
    return F.col(strata) == F.lit(value)


def rank_thresholds(
    keyed: DataFrame, strata: str | None, ranks: Mapping[object, Sequence[int]]
) -> dict[tuple[object, int], tuple[int, int]]:
    """Key ``(k, id)`` of the row at each wanted 1-based rank inside each stratum."""
    # An interval is (stratum, level, prefix); it holds the ranks still to find inside it.
    pending: dict[tuple, list[int]] = {}
    for s, rs in ranks.items():
        for r in rs:
            if r > 0:
                pending.setdefault((s, 0, 0), []).append(r)
    found: dict[tuple[object, int], tuple[int, int]] = {}
    origin = {(s, 0, 0, r): (s, r) for (s, _, _), rs in pending.items() for r in rs}

    while pending:
        items = list(pending.items())
        idx = None
        for i, ((s, level, prefix), _) in enumerate(items):
            cond = _stratum_match(strata, s) & (_prefix(level) == F.lit(prefix))
            idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
        sub = None
        for i, ((s, level, prefix), _) in enumerate(items):
            bits = F.shiftrightunsigned(F.col(KEY), KEY_BITS - STEP_BITS * (level + 1)).bitwiseAND(F.lit(FANOUT - 1))
            sub = F.when(F.col("__i") == i, bits) if sub is None else sub.when(F.col("__i") == i, bits)
        hist = (
            keyed.select(idx.alias("__i"), KEY)
            .where(F.col("__i").isNotNull())
            .select("__i", sub.alias("__b"))
            .groupBy("__i", "__b")
            .count()
            .collect()
        )
        counts: dict[int, dict[int, int]] = {}
        for row in hist:
            counts.setdefault(int(row["__i"]), {})[int(row["__b"])] = int(row["count"])

        next_pending: dict[tuple, list[int]] = {}
        resolve: dict[tuple, list[int]] = {}
        next_origin = {}
        for i, ((s, level, prefix), rs) in enumerate(items):
            buckets = sorted(counts.get(i, {}).items())
            for r in rs:
                before = 0
                chosen = None
                for b, c in buckets:
                    if before + c >= r:
                        chosen = (b, c)
                        break
                    before += c
                if chosen is None:
                    raise ValueError(f"rank {r} exceeds the rows of stratum {s!r}")
                b, _ = chosen
                child = (s, level + 1, (prefix << STEP_BITS) | b)
                target = resolve if level + 1 == LEVELS else next_pending
                target.setdefault(child, []).append(r - before)
                next_origin[child + (r - before,)] = origin[(s, level, prefix, r)]
        origin = next_origin

        if resolve:
            ritems = list(resolve.items())
            ridx = None
            for i, ((s, level, prefix), _) in enumerate(ritems):
                cond = _stratum_match(strata, s) & (_prefix(level) == F.lit(prefix))
                ridx = F.when(cond, F.lit(i)) if ridx is None else ridx.when(cond, F.lit(i))
            rows = keyed.select(ridx.alias("__i"), KEY, ROW_ID).where(F.col("__i").isNotNull()).collect()
            by_interval: dict[int, list[tuple[int, int]]] = {}
            for row in rows:
                by_interval.setdefault(int(row["__i"]), []).append((int(row[KEY]), int(row[ROW_ID])))
            for i, (interval, rs) in enumerate(ritems):
                ordered = sorted(by_interval.get(i, []))
                for r in rs:
                    found[origin[interval + (r,)]] = ordered[r - 1]
        pending = next_pending
    return found


def _group_index(thresholds: Sequence[tuple[int, int]]) -> Column:
    """Number of thresholds a row's key lies strictly above."""
    g = F.lit(0)
    k, i = F.col(KEY), F.col(ROW_ID)
    for tk, ti in thresholds:
        above = (k > F.lit(tk)) | ((k == F.lit(tk)) & (i > F.lit(ti)))
        g = g + above.cast("int")
    return g


def assign_exact_groups(
    keyed: DataFrame, strata: str | None, sizes: Mapping[object, Sequence[int]], out_col: str
) -> DataFrame:
    """Label rows with group 0, 1, ... holding exactly ``sizes[stratum]`` rows each, in random order."""
    cuts: dict[object, list[int]] = {}
    for s, sz in sizes.items():
        acc, c = 0, []
        for n in list(sz)[:-1]:
            acc += n
            c.append(acc)
        cuts[s] = c
    found = rank_thresholds(keyed, strata, {s: [r for r in c if r > 0] for s, c in cuts.items()})
    expr = None
    for s, c in cuts.items():
        ths = []
        for r in c:
            ths.append(found[(s, r)] if r > 0 else (-1, -1))
        g = _group_index(ths)
        cond = _stratum_match(strata, s)
        expr = F.when(cond, g) if expr is None else expr.when(cond, g)
    return keyed.withColumn(out_col, (expr if expr is not None else F.lit(0)).cast("int"))


def stratum_counts(df: DataFrame, strata: str | None) -> dict[object, int]:
    """Rows per stratum (one small grouped count)."""
    if strata is None:
        return {None: df.count()}
    return {r[0]: int(r[1]) for r in df.groupBy(strata).count().collect()}


def stratified_test_sizes(counts: Mapping[object, int], test_size: float) -> dict[object, int]:
    """Split ``ceil(test_size * N)`` test rows over strata by largest remainder (floor or ceil each)."""
    n = sum(counts.values())
    n_test = math.ceil(test_size * n)
    exact = {s: n_test * c / n for s, c in counts.items()} if n else {}
    alloc = {s: math.floor(v) for s, v in exact.items()}
    left = n_test - sum(alloc.values())
    order = sorted(exact, key=lambda s: (-(exact[s] - alloc[s]), str(s)))
    for s in order[:left]:
        alloc[s] += 1
    return alloc


def exact_sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly without replacement; the same seed gives the same rows."""
    keyed = with_random_key(df, seed)
    total = keyed.count()
    if n >= total:
        return keyed.drop(KEY, ROW_ID)
    labelled = assign_exact_groups(keyed, None, {None: [n, total - n]}, "__g")
    return labelled.where(F.col("__g") == 0).drop("__g", KEY, ROW_ID)


def exact_train_test_split(
    df: DataFrame, test_size: float, seed: int, stratify: str | None = None, split_col: str = "split"
) -> DataFrame:
    """Label rows ``test``/``train`` with exactly ``ceil(test_size * N)`` test rows.

    With ``stratify``, each class gets the floor or ceiling of its share of
    the test rows. The result reads the stored keyed rows and keeps the
    random key columns.
    """
    keyed = with_random_key(df, seed)
    counts = stratum_counts(keyed, stratify)
    if stratify is None:
        n = counts[None]
        sizes = {None: [math.ceil(test_size * n), n - math.ceil(test_size * n)]}
    else:
        tests = stratified_test_sizes(counts, test_size)
        sizes = {s: [tests[s], counts[s] - tests[s]] for s in counts}
    labelled = assign_exact_groups(keyed, stratify, sizes, "__g")
    return labelled.withColumn(split_col, F.when(F.col("__g") == 0, "test").otherwise("train")).drop("__g")


def fold_sizes(n: int, k: int) -> list[int]:
    return [n // k + (1 if j < n % k else 0) for j in range(k)]


def assign_folds(df: DataFrame, k: int, seed: int, stratify: str | None = None, fold_col: str = "fold") -> DataFrame:
    """Assign every row to one of ``k`` folds; each fold holds the floor or ceiling of N_c / k per class.

    Rows that come from an exact split with their keys keep them: a side of the split is a range of keys, and so is a fold of it.
    """
    keyed = df if {KEY, ROW_ID} <= set(df.columns) else with_random_key(df, seed)
    counts = stratum_counts(keyed, stratify)
    sizes = {s: fold_sizes(c, k) for s, c in counts.items()}
    return assign_exact_groups(keyed, stratify, sizes, fold_col).drop(KEY, ROW_ID)


def approximate_split(df: DataFrame, test_size: float, seed: int, split_col: str = "split") -> DataFrame:
    """Each row goes to test independently with probability ``test_size`` (seeded)."""
    return df.withColumn(split_col, F.when(F.rand(seed) < F.lit(test_size), "test").otherwise("train"))
