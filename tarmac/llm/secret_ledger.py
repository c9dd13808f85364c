"""Secret scans over every version of every file, each distinct content scanned once per rule version.

A ledger in shared storage records, by SHA-256 of the content, which rule versions have seen it and what they found. A scan
looks only at contents and rules the ledger doesn't hold yet, then joins the findings back to all
paths with that content. Everything is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import read_documents
from tarmac.session import new_run_dir
from tarmac.sources.tables import child_names, is_committed_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds leftmost, non-overlapping matches; ``secret`` is the group that needs ``least`` characters.

    ``hints`` are literals of which a matching text must contain one; none means the pattern runs on every text.
    """

    kind: str
    pattern: str
    least: int = 0
    secret: int = 0
    hints: tuple[str, ...] = ()
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Kinds of secrets in the order that breaks ties between findings with one start.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", "AKIA[A-Z0-9]+", 16, hints=("AKIA",)),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", hints=("PRIVATE KEY-----",)),
    Rule("repository_token", "gh[opsru]_[A-Za-z0-9]{36,}", hints=("gho_", "ghp_", "ghs_", "ghr_", "ghu_")),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}", hints=("xox",)),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", hints=("eyJ",)),
)
LEDGER = "blob string, rules array<string>, findings array<struct<rule:string,start:int,end:int>>"


#: Pieces of a text that are walked at once; arrays grow by copying, so short walks keep texts with very many findings fast.
WALK = 256


def _spans(text: Column, rule: Rule) -> Column:
    """``struct(rule, start, end)`` of the rule's findings in the text, in code points with exclusive ends.

    The matches and the pieces between them add up to the text, so running lengths give the positions. First the
    starts of all walks are found, then the findings of each.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    secret = lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.secret) if rule.secret else m)
    measured = F.transform(
        F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match")),
        lambda p: F.struct(
            F.length(p["gap"]).alias("gap"), F.coalesce(F.length(p["match"]), F.lit(0)).alias("match"), F.coalesce(secret(p["match"]) >= rule.least, F.lit(False)).alias("kept")
        ),
    )
    none = F.array().cast("array<struct<rule:string,start:int,end:int>>")

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + part["match"]
        finding = F.struct(F.lit(rule.key).alias("rule"), begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["kept"], F.concat(state["found"], F.array(finding))).otherwise(state["found"]).alias("found"))

    def walk(starts: Column, parts: Column) -> Column:
        piece = lambda number: F.slice(parts, number * WALK + 1, F.lit(WALK))
        return F.flatten(
            F.transform(starts, lambda at, number: F.aggregate(piece(number), F.struct(at.alias("at"), none.alias("found")), step, lambda state: state["found"]))
        )

    def starts(parts: Column) -> Column:
        walks = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / WALK).cast("int"))
        lengths = F.transform(walks, lambda n: F.aggregate(F.slice(parts, n * WALK + 1, F.lit(WALK)), F.lit(0), lambda total, p: total + p["gap"] + p["match"]))
        grown = F.aggregate(lengths, F.array(F.lit(0)), lambda ends, length: F.concat(ends, F.array(F.element_at(ends, -1) + length)))
        return F.slice(grown, 1, F.size(walks))

    # Handed on as an element, the measured pieces are computed once.
    return F.transform(F.array(measured), lambda parts: walk(starts(parts), parts))[0]


def findings(text: Column, seen: Column, rules: tuple[Rule, ...]) -> Column:
    """Findings in the text of all rules that aren't in ``seen``."""
    none = F.array().cast("array<struct<rule:string,start:int,end:int>>")
    found = []
    for rule in rules:
        due = ~F.array_contains(seen, rule.key)
        if rule.hints:
            hinted = F.lit(False)
            for hint in rule.hints:
                hinted = hinted | text.contains(hint)
            due = due & hinted
        found.append(F.when(due & text.rlike(rule.pattern), _spans(text, rule)).otherwise(none))
    return F.concat(*found)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All committed scans of a ledger; an interrupted scan's folder has no success marker and is left out."""
    scans = [p for name in child_names(spark, ledger) if is_committed_table(spark, p := f"{ledger}/{name}")]
    return spark.read.schema(LEDGER).parquet(*scans) if scans else spark.createDataFrame([], LEDGER)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger hasn't seen and return every version with its findings.

    ``versions`` has a ``text`` column and any others, which come back beside ``blob`` (the content's
    SHA-256, replacing a column of that name) and ``findings``, the array of ``struct(rule, start, end)``
    of the given rules, ordered by start, then rule. A missing text counts as empty; repeated
    rows come back repeated. Copies collapse before the shuffle, and only a row per
    distinct content joins back, so a large group of copies costs one scan.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    addressed = versions.drop("blob", "findings").withColumn("blob", F.sha2(text, 256))
    keys = [r.key for r in rules]
    wanted = F.array(*map(F.lit, keys))
    seen = read_ledger(spark, ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    contents = addressed.groupBy("blob").agg(F.first(text).alias("text"))
    unseen = (
        contents.join(seen, "blob", "left")
        .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
        .where(F.size(F.array_except(wanted, F.col("seen"))) > 0)
    )
    unseen.select(
        "blob", F.array_except(wanted, F.col("seen")).alias("rules"), findings(F.col("text"), F.col("seen"), rules).alias("findings")
    ).write.parquet(f"{ledger}/{new_run_dir(spark, 'scan').rsplit('/', 1)[1]}")
    found = (
        read_ledger(spark, ledger)
        .select("blob", F.filter("findings", lambda f: f["rule"].isin(keys)).alias("findings"))
        .where(F.size("findings") > 0)
        .groupBy("blob")
        .agg(F.flatten(F.collect_list("findings")).alias("findings"))
    )
    ranked = F.array_sort(
        F.transform("findings", lambda f: F.struct(f["start"], F.array_position(wanted, f["rule"]).alias("rank"), f["end"], f["rule"]))
    )
    ordered = F.transform(ranked, lambda f: F.struct(f["rule"], f["start"], f["end"]))
    return addressed.join(found.select("blob", ordered.alias("findings")), "blob", "left").withColumn(
        "findings", F.coalesce("findings", F.array().cast("array<struct<rule:string,start:int,end:int>>"))
    )


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Secrets in every document: counts by main kind, a digest of the main kinds' spans, and all spans as ``kind:start:end``."""
    found = scan_versions(read_documents(spark, input_dir).select("doc_id", "text"), new_run_dir(spark, "secret-ledger"))
    kind = lambda f: F.substring_index(f["rule"], "@", 1)
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", kind(f), f["start"], f["end"])), ",")
    main = [r.kind for r in RULES[:3]]
    of = lambda wanted: lambda f: kind(f) == wanted
    counts = [F.size(F.filter("findings", of(k))).cast("long").alias(f"n_{k}") for k in main]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.filter("findings", lambda f: kind(f).isin(main))), 256).alias("base_sha256"), listed("findings").alias("spans")
    )
