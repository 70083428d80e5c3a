"""Exact copies of texts, found by naming blocks.

A text is cut into blocks of fixed size. The distinct blocks of the corpus are
sorted and numbered, so that every block has an integer name. Then neighbouring
names are paired and the distinct pairs numbered in turn, until each text has
one name left. Equal names mean equal texts: there are no hashes that could
collide. Only DataFrame operations are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careops.session import materialize

BLOCK_BYTES = 8192
#: So many of the most common blocks are dealt over so many tasks each.
COMMON, SHARES = 64, 16


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and every other character unchanged."""
    return F.when(F.char_length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _numbered(values: DataFrame) -> DataFrame:
    """Distinct rows with an integer name each; sorted first, so that a task that runs again gives the same names."""
    return values.distinct().sortWithinPartitions(*values.columns).withColumn("name", F.monotonically_increasing_id())


def _first_names(rows: DataFrame) -> DataFrame:
    """Names the blocks of ``rows`` (key, row, n, i, block): the least of the numbers of equal blocks.

    Equal blocks meet in one task, except for the most common ones, which would
    bring a large part of all rows there. Those meet in several tasks, and one
    block of each task then meets the others to settle the name.
    """
    mark = F.xxhash64("block")
    common = [r[0] for r in rows.groupBy(mark.alias("mark")).count().orderBy(F.desc("count"), "mark").limit(COMMON).collect() if r[1] > 1000]
    rows = rows.withColumn("number", F.monotonically_increasing_id())
    share = F.when(mark.isin(common), F.pmod("number", F.lit(SHARES))) if common else F.lit(None).cast("long")
    found = rows.withColumn("share", share).withColumn("name", F.min("number").over(Window.partitionBy("block", "share")))
    if not common:
        return materialize(found.select("key", "row", "n", "i", "name"))
    lead = F.when(F.col("share").isNotNull() & (F.col("name") == F.col("number")), F.col("block"))
    found = materialize(found.select("key", "row", "n", "i", "name", lead.alias("block")))
    leads = found.where(F.col("block").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("block")).alias("final"))  # at most COMMON * SHARES rows, but for equal marks
    return found.join(F.broadcast(leads), "name", "left").select("key", "row", "n", "i", F.coalesce("final", "name").alias("name"))


def name_texts(docs: DataFrame, text: Column, keep: list[Column], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``keep`` of every row, and ``name``: a struct that two rows share if and only if their texts are equal.

    Null counts as the empty text. Every row is kept, repeated ones too.
    """
    data = F.coalesce(text, F.lit("")).cast("binary")
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.octet_length("data") - 1, F.lit(0)), F.lit(block_bytes)),
                         lambda at: F.substring("data", at + 1, F.lit(block_bytes)))
    rows = (docs.select(F.struct(*keep).alias("row"), data.alias("data")).select("row", blocks.alias("blocks"))
            .select(F.monotonically_increasing_id().alias("key"), "row", "blocks")
            .select("key", "row", F.size("blocks").alias("n"), F.posexplode("blocks").alias("i", "block"))
            .withColumn("row", F.when(F.col("i") == 0, F.col("row"))))
    first = _first_names(rows)
    done = [first.where("n = 1").select("key", "n", "name")]
    most = first.agg(F.max("n")).first()[0] or 1
    level, span = first.where("n > 1").select("key", "n", "i", "name"), 1
    while span < most:
        span *= 2
        pairs = level.groupBy("key", "n", F.expr("i div 2").alias("i")).agg(
            F.max(F.when(F.col("i") % 2 == 0, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(F.col("i") % 2 == 1, F.col("name"))), F.lit(-1 << 62)).alias("b"))
        pairs = materialize(pairs)
        level = pairs.join(materialize(_numbered(pairs.select("a", "b"))), ["a", "b"]).select("key", "n", "i", "name")
        done.append(level.where(F.col("n") <= span).drop("i"))
        level = level.where(F.col("n") > span)
    named = done[0]
    for part in done[1:]:
        named = named.unionByName(part)
    return first.where("i = 0").select("key", "row").join(named, "key").select("row.*", F.struct("n", "name").alias("name"))


def mark_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the copy that stays: texts are equal when they are after lower-casing A-Z.

    Columns: ``id``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept``, ``text_sha256`` (of the lower-cased text). A null text counts as
    empty. Null ids are below all others; when several rows share the id that
    stays, all of them are marked as kept. Other columns are left out.
    """
    lowered = lower_ascii(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")))
    source = docs.select(F.col(f"`{id}`").alias("id"), lowered.alias("text"))
    named = materialize(name_texts(source, F.col("text"), [F.col("id"), F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")]))
    groups = materialize(named.groupBy("name").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    return named.join(groups, "name").select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest id."""
    marks = materialize(mark_copies(docs, id, text))
    digest = F.sha2(lower_ascii(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))).cast("binary"), 256)
    key = F.struct(F.col(f"`{id}`").alias("id"), digest.alias("digest"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    marked = marks.select(F.struct("id", F.col("text_sha256").alias("digest")).alias("key"), "kept")
    left = rows.join(marked.where("not kept").select("key"), "key", "left_anti")
    again = materialize(marked.where("kept").groupBy("key").count().where("count > 1").select("key"))
    if not again.isEmpty():  # rows that share id and text
        left = left.join(again, "key", "left_anti").unionByName(left.join(again, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row")))
    return left.select("row.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among ``documents``: the row with the largest id of each group stays."""
    return mark_copies(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("id", "doc_id")
