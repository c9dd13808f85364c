"""The prefix trie of a table of conversations, built as burst tries on many machines.

A conversation is a path of turn ids, and copies of a path are folded into one entry first. All paths start in
one container under the root. A container with too many paths bursts: its top becomes a trie head and its
paths move to containers by their next turn id. The containers that remain are dealt over
shards; each shard sorts its paths and sweeps over them once, which closes the nodes from the leaves up.
The few heads above the containers are then summed up from what lies beneath them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import new_run_dir

#: Bytes of a turn id: a digest of role and text, then the text's length in code points.
DIGEST, LENGTH = 16, 4
TURN = DIGEST + LENGTH
NO_ENDS = hashlib.sha256().hexdigest()
#: Member ids whose quotient by this is equal are listed together before they reach their path's task.
ID_RUN = 4096
SALTS = 16
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, path binary"


def own_paths(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``path``: every conversation's turn ids in order of ``turn``, missing numbers first.

    A missing role or text counts as empty. Turns of equal number are ordered by their id, so repeated rows and ties
    always give the same path. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat_ws(":", F.length(role).cast("string"), F.concat(role, text)))
    turn_id = F.concat(digest, F.lpad(F.hex(F.length(text)), 2 * LENGTH, "0"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", turn_id.alias("id"))))
    return turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(F.unhex(F.array_join(ordered["id"], "")).alias("path"))


def head_of(path: Column, turns: Column) -> Column:
    """The path's first ``turns`` turns."""
    return F.substring(path, F.lit(1), turns * TURN)


def turns_of(path: Column) -> Column:
    return F.floor(F.octet_length(path) / TURN).cast("int")


def fold_copies(paths: DataFrame) -> DataFrame:
    """One row per distinct ``path``: ``n`` conversations, their ``least`` id and ``ends``, the digest of all their ids.

    Ids are listed in runs before they are shuffled to their path, and a task digests the runs one by one, so
    a path that a third of all conversations share takes no more memory than any other.
    """
    runs = (
        paths.groupBy("path", F.floor(F.col("conv_id") / ID_RUN).alias("run"))
        .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select("path", "run", F.size("ids").cast("long").alias("n"), F.element_at("ids", 1).alias("least"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    )
    names = ["path", "n", "least", "ends"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count, least, digest = None, 0, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for new, _, n, first, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if new == path:
                    digest.update(b",")
                else:
                    if path is not None:
                        done.append((path, count, least, digest.hexdigest()))
                    path, count, least, digest = new, 0, first, hashlib.sha256()
                count += n
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
        if path is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((path, count, least, digest.hexdigest()), types, strict=True)], names)

    types = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
    return runs.repartition("path").sortWithinPartitions("path", "run").mapInArrow(fold, "path binary, n long, least long, ends string")


def join_heads(rows: DataFrame, heads: DataFrame, how: str) -> DataFrame:
    """Join on ``head``. The few heads are repeated under salts, so the rows under a busy one are spread."""
    salted = rows.withColumn("salt", F.pmod(F.hash("path"), F.lit(SALTS)))
    return salted.join(heads.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), ["head", "salt"], how).drop("salt")


def burst(paths: DataFrame, stored: str, limit: int, levels: int = 8) -> tuple[DataFrame, int]:
    """``head``, the tops of all containers that burst because over ``limit`` distinct paths begin with them, and the number of their levels.

    A round counts ``levels`` further turns of the paths whose containers all burst so far.
    """
    spark = paths.sparkSession
    active, start, found = paths.select("path"), 0, []
    while True:
        steps = F.sequence(F.lit(start), F.least(turns_of(F.col("path")), F.lit(start + levels - 1)))
        counts = active.select("path", F.explode(steps).alias("depth")).groupBy(head_of(F.col("path"), F.col("depth")).alias("head")).count()
        counts.where(F.col("count") > limit).select("head").write.parquet(f"{stored}/heads-{start}")
        found.append(f"{stored}/heads-{start}")
        heads = spark.read.schema("head binary").parquet(*found)
        deepest = heads.agg(F.max(turns_of(F.col("head")))).first()[0]
        start += levels
        if deepest is None or deepest < start - 1:
            return heads, 0 if deepest is None else deepest + 1
        last = F.lit(start - 1)
        longer = active.where(turns_of(F.col("path")) >= start).withColumn("head", head_of(F.col("path"), last))
        active = join_heads(longer, heads, "left_semi").select("path")


class Node:
    """An open node of the sweep, with the finished rows of its children."""

    __slots__ = ("n", "least", "leaves", "saved", "ends", "children")

    def __init__(self):
        self.n, self.least, self.leaves, self.saved, self.ends, self.children = 0, None, 0, 0, NO_ENDS, []


def shared_turns(a: bytes, b: bytes) -> int:
    end = min(len(a), len(b)) // TURN
    for k in range(end):
        if a[k * TURN : (k + 1) * TURN] != b[k * TURN : (k + 1) * TURN]:
            return k
    return end


def sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Nodes of sorted containers, from (depth of the container's top, path, n, least, ends) in order of path.

    A top comes with its path, as its parent lies outside; any other node comes with its parent's least id. Only the nodes of one container are held.
    """
    nodes: list[Node] = []
    path, top = b"", 0

    def close(depth: int) -> Iterator[tuple]:
        """Finish the open nodes from the deepest down to ``depth``."""
        while nodes and top + len(nodes) - 1 >= depth:
            node, at = nodes.pop(), top + len(nodes)
            node.saved += (node.n - 1) * int.from_bytes(path[at * TURN - LENGTH : at * TURN], "big") if at else 0
            node.leaves = node.leaves or 1
            yield from ((*child[:2], node.least, *child[3:]) for child in node.children)
            row = (node.least, at, None, node.n, len(node.children), node.leaves, node.saved, node.ends, None)
            if not nodes:
                yield (*row[:-1], path[: at * TURN])
                return
            parent = nodes[-1]
            parent.n += node.n
            parent.least = node.least if parent.least is None else min(parent.least, node.least)
            parent.leaves += node.leaves
            parent.saved += node.saved
            parent.children.append(row)

    for new_top, new, n, least, ends in rows:
        shared = shared_turns(path, new) if nodes else -1
        yield from close(top if shared < top else shared + 1)
        if not nodes:
            top = new_top
        path = new
        while top + len(nodes) <= len(path) // TURN:
            nodes.append(Node())
        node = nodes[-1]
        node.n, node.ends = n, ends
        node.least = least
    yield from close(top)


def swept(contained: DataFrame) -> DataFrame:
    """The nodes of all containers; ``contained`` has ``top``, ``path``, ``n``, ``least`` and ``ends``."""
    types = [pa.int64()] * 7 + [pa.string(), pa.binary()]
    names = [field.split()[0] for field in NODE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        held = []
        for node in sweep(rows):
            held.append(node)
            if len(held) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)

    shards = contained.withColumn("container", head_of(F.col("path"), F.col("top"))).repartition("container").drop("container")
    return shards.select("top", "path", "n", "least", "ends").sortWithinPartitions("path").mapInArrow(run, NODE)


def under_heads(rows: DataFrame, upto: Column) -> DataFrame:
    """Each row once for every head above it: the beginnings of its ``path`` of 0 to ``upto`` turns, as ``head``."""
    return rows.withColumn("at", F.explode(F.sequence(F.lit(0), upto.cast("int")))).withColumn("head", head_of(F.col("path"), F.col("at")))


def head_nodes(heads: DataFrame, tops: DataFrame, ended: DataFrame) -> DataFrame:
    """The nodes of the trie heads, from the tops of the containers beneath and the paths that end at a head."""
    beneath = under_heads(tops, F.col("depth") - 1).select(
        "head", "n_convs", "conv_id", "n_leaves", "saved_tokens", (F.col("depth") == F.col("at") + 1).cast("long").alias("n_children"), F.lit(None).cast("string").alias("ends")
    )
    here = under_heads(ended, turns_of(F.col("path"))).select(
        "head", "n", "least", F.lit(0), F.lit(0), F.lit(0), F.when(turns_of(F.col("path")) == F.col("at"), F.col("ends"))
    )
    inner = heads.where(F.octet_length("head") > 0).select(
        head_of(F.col("head"), turns_of(F.col("head")) - 1), F.lit(0), F.lit(None), F.lit(0), F.lit(0), F.lit(1), F.lit(None)
    )
    summed = (
        beneath.union(here).union(inner)
        .groupBy(F.col("head").alias("path"))
        .agg(
            F.sum("n_convs").alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_beneath"),
            F.sum("n_children").alias("n_children"),
            F.coalesce(F.max("ends"), F.lit(NO_ENDS)).alias("ends_sha256"),
        )
        .withColumn("depth", turns_of(F.col("path")).cast("long"))
    )
    size = F.when(F.col("depth") > 0, F.conv(F.hex(F.substring("path", -LENGTH, LENGTH)), 16, 10).cast("long")).otherwise(0)
    own = under_heads(summed.withColumn("own", (F.col("n_convs") - 1) * size), F.col("depth")).groupBy(F.col("head").alias("path")).agg(F.sum("own").alias("own"))
    return summed.join(own, "path").withColumn("saved_tokens", F.col("saved_beneath") + F.col("own"))


def prefix_trie(paths: DataFrame, limit: int = 10_000) -> DataFrame:
    """Every node of the trie over ``paths`` (``conv_id``, ``path`` of turn ids), the root included; nothing for an empty table.

    Columns: ``conv_id`` (the least member), ``depth``, ``parent_conv_id`` (the parent's least member; NULL at the root), ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree, and ``ends_sha256``, the digest of the ids of
    conversations that end at the node. A container holds at most ``limit`` distinct paths. A conversation of
    very many turns is one path of 20 bytes a turn.
    """
    spark = paths.sparkSession
    stored = new_run_dir(spark, "conversation-trie")
    fold_copies(paths).write.parquet(f"{stored}/paths")
    distinct = spark.read.parquet(f"{stored}/paths")
    heads, levels = burst(distinct, stored, limit)
    columns = [field.split()[0] for field in NODE.split(", ")][:-1]
    if not levels:
        return swept(distinct.withColumn("top", F.lit(0))).select(columns)
    steps = distinct.select("path", F.explode(F.sequence(F.lit(0), F.least(turns_of(F.col("path")), F.lit(levels - 1)))).alias("at"))
    tops = join_heads(steps.withColumn("head", head_of(F.col("path"), F.col("at"))), heads, "left_semi").groupBy("path").agg(F.count("*").cast("int").alias("top"))
    placed = distinct.join(tops, "path")
    ends_at_head = F.col("top") > turns_of(F.col("path"))
    swept(placed.where(~ends_at_head)).write.parquet(f"{stored}/nodes")
    nodes = spark.read.parquet(f"{stored}/nodes")
    above = head_nodes(heads, nodes.where("path is not null"), placed.where(ends_at_head)).select(nodes.columns[:2] + nodes.columns[3:])
    above.write.parquet(f"{stored}/above")
    above = spark.read.parquet(f"{stored}/above")
    parents = above.select(F.col("path").alias("head"), F.col("conv_id").alias("parent_conv_id"))
    orphans = nodes.drop("parent_conv_id").where("path is not null").unionByName(above)
    parent = F.when(F.col("depth") > 0, head_of(F.col("path"), F.col("depth").cast("int") - 1))
    return nodes.where("path is null").select(columns).unionByName(join_heads(orphans.withColumn("head", parent), parents, "left").select(columns))


def continued_paths(paths: DataFrame) -> DataFrame:
    """Conversations as continued from a shared beginning: the first turns of every hundredth one, then their own.

    How many turns are shared, 0 to 5, follows from the CRC-32 of the conversation's id. Where the first
    of the hundred is missing, nothing precedes the conversation's own later turns.
    """
    shared = F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(6)).cast("int")
    block = F.col("conv_id") - F.col("conv_id") % 100
    firsts = paths.where("conv_id % 100 = 0").select(F.col("conv_id").alias("block"), head_of(F.col("path"), F.lit(5)).alias("first"))
    joined = paths.withColumns({"block": block, "shared": shared}).join(firsts, "block", "left")
    own = F.expr(f"substring(path, shared * {TURN} + 1)")
    return joined.select("conv_id", F.concat(F.coalesce(head_of(F.col("first"), F.col("shared")), F.unhex(F.lit(""))), own).alias("path"))


def shared_prefix_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """What a cache of shared conversation beginnings would save: every node of the trie of continued conversations."""
    return prefix_trie(continued_paths(own_paths(spark.read.parquet(f"{input_dir}/conversations.parquet"))))
