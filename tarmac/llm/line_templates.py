"""Removal of lines that recur across documents, by the templates of a fixed-depth parse tree.

A line goes down the tree by its number of words and its leading words, where words with digits count as
variable. In a leaf, a line's rarest words by position, at most a fifth of them, are taken for variable fields; what is left is
its template. Words with digits always count among that fifth; a line with more of them, such as a row of a
number table, has no template and recurs only as the same text. Leaves that too few documents reach are cut off before any word of them is counted.

In fewer documents than a template needs, a line goes only where its very text recurs. A long line hardly comes about twice by chance, so
that counts from the second document on; short ones are often ordinary phrases and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import WORD, read_documents, word_array
from tarmac.session import new_run_dir

FIELD = "<*>"


def find_recurring_lines(lines: DataFrame, min_docs: int = 10, depth: int = 3, similar: float = 0.8, long_words: int = 8) -> DataFrame:
    """``row``, ``line_no`` of the lines to drop (some twice): all of a template in ``min_docs`` documents, except its first, and :func:`find_repeated_texts`.

    ``lines`` has ``row`` (the document's key), ``copy`` (a key of its text), ``doc_id``, ``line_no`` and ``line``. The first
    occurrence, by document id, stays, so no content is lost entirely. Lines of one template
    agree in at least the share ``similar`` of their words, not counting words with digits; other lines are templates of their own.
    """
    spark = lines.sparkSession
    words = lines.where(F.col("line").rlike(WORD)).withColumn("words", word_array(F.col("line")))
    masked = F.when(F.col("line").rlike("[0-9]"), F.transform("words", lambda w: F.when(w.rlike("[0-9]"), FIELD).otherwise(w))).otherwise(F.col("words"))
    n_constant = F.ceil(F.size("words") * similar).cast("int")
    # A line without enough constant words gets a leaf of its own text.
    has_template = F.size(F.filter("masked", lambda w: w != FIELD)) >= n_constant
    parsed = (
        words.withColumn("masked", masked)
        .withColumn("known", F.when(has_template, F.col("masked")).otherwise(F.col("words")))
        .select(
            "row",
            "doc_id",
            "line_no",
            F.xxhash64(F.size("known"), F.when(has_template, F.slice("known", 1, depth)).otherwise(F.col("known"))).alias("leaf"),
            F.xxhash64("known").alias("content"),
            F.array_join("known", " ").alias("masked"),
        )
    )
    busy = (
        parsed.groupBy("leaf", "row")
        .agg(F.min("content").alias("low"), F.max("content").alias("high"))
        .groupBy("leaf")
        .agg(F.count("*").alias("docs"), (F.min("low") != F.max("high")).alias("mixed"))
        .where(F.col("docs") >= min_docs)
        .select("leaf", "mixed")
    )
    stored = new_run_dir(spark, "recurring-lines")
    # Only leaves with different lines need their words compared.
    text = F.when(F.col("mixed"), F.col("masked"))
    parsed.join(busy, "leaf").withColumn("masked", text).drop("mixed").write.parquet(stored)
    placed = spark.read.parquet(stored)

    contents = placed.where("masked is not null").groupBy("content", "leaf", "masked").agg(F.count("*").alias("n"))
    fields = contents.select("content", "leaf", "n", F.posexplode(F.split("masked", " ")).alias("place", "word"))
    frequency = fields.groupBy("leaf", "place", "word").agg(F.when(F.col("word") == FIELD, 0).otherwise(F.sum("n")).alias("seen"))
    by_line = (
        fields.join(frequency, ["leaf", "place", "word"])
        .groupBy("content", "leaf")
        .agg(F.sort_array(F.collect_list(F.struct("place", "word", "seen"))).alias("words"))
    )
    support = F.sort_array(F.col("words.seen"), False)[n_constant - 1]
    # Passed in as an element, the support is computed once a line instead of once a word.
    constant = F.transform(F.array(support), lambda least: F.transform("words", lambda w: F.when(w["seen"] >= least, w["word"]).otherwise(FIELD)))[0]
    templates = by_line.select("content", F.xxhash64("leaf", constant).alias("template"))

    template = F.coalesce("template", "content").alias("template")
    found = placed.join(templates, "content", "left").select("row", "doc_id", "line_no", template)
    in_document = found.groupBy("template", "row").agg(F.min(F.struct("doc_id", "row", "line_no")).alias("first"))
    recurring = in_document.groupBy("template").agg(F.count("*").alias("docs"), F.min("first").alias("first")).where(F.col("docs") >= min_docs)
    is_first = (F.col("row") == F.col("first.row")) & (F.col("line_no") == F.col("first.line_no"))
    of_templates = found.join(recurring, "template").where(~is_first).select("row", "line_no")
    return of_templates.unionByName(find_repeated_texts(lines, long_words))


def find_repeated_texts(lines: DataFrame, long_words: int) -> DataFrame:
    """``row``, ``line_no`` of lines of ``long_words`` words or more whose very text stands in an earlier document.

    The first occurrence stays, and so it does in exact copies of its document, which thus remain copies.
    """
    blank = WORD.replace("^", "").removesuffix("+")
    long = F.col("line").rlike(f"(?:{WORD}{blank}+){{{long_words - 1}}}{WORD}")
    keyed = lines.where(long).select("row", "copy", "doc_id", "line_no", F.xxhash64("line").alias("text"))
    repeated = (
        keyed.groupBy("text")
        .agg((F.min("copy") != F.max("copy")).alias("differ"), F.min(F.struct("doc_id", "row", "line_no", "copy")).alias("first"))
        .where("differ")
    )
    is_first = (F.col("copy") == F.col("first.copy")) & (F.col("line_no") == F.col("first.line_no"))
    return keyed.join(repeated, "text").where(~is_first).select("row", "line_no")


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """All rows with ``text`` free of recurring lines, ``n_lines`` and ``n_dropped`` (columns of these names are replaced).

    Lines end at newlines; blank ones stay. A missing text stays missing. Rows equal in id and text count as one document and get
    the same result. Other columns are left alone.
    """
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    lines = keyed.select("row", F.xxhash64("doc.text").alias("copy"), "doc.doc_id", F.posexplode(F.split("doc.text", "\n", -1)).alias("line_no", "line"))
    dropped = find_recurring_lines(lines, min_docs).groupBy("row").agg(F.collect_set("line_no").alias("dropped"))
    held = keyed.join(dropped, "row", "left").withColumn("lines", F.split("doc.text", "\n", -1))
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped")), lambda i: F.col("lines")[i])
    new = {
        "text": F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n")),
        "n_lines": F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("long"),
        "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long"),
    }
    return held.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in new], *[value.alias(c) for c, value in new.items()])


def cleaned_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document without the lines that recur across the corpus, and how many it had and lost."""
    return drop_recurring_lines(read_documents(spark, input_dir).select("doc_id", "text")).select("doc_id", "n_lines", "n_dropped", "text")
