"""Exact duplicates: documents whose texts are equal apart from white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.storage import free_name, stored, without

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A hash with over this share of all rows has its texts compared in SPREAD parts first.
HOT_SHARE = 0.01
SPREAD = 16


def normalised(text: Column) -> Column:
    """The text without its ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def content_hash(text: Column) -> Column:
    """A 128-bit hash of the text's bytes."""
    return F.unhex(F.md5(text))


def duplicate_groups(docs: DataFrame, hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row for each row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Rows are grouped by a 128-bit hash of the normalised text.  Where a hash occurs more
    than once, the texts themselves are grouped as well, so texts that merely share a
    hash stay apart.  Of equal texts, the row with the most code points in its original
    text stays, then the one with the smallest doc_id (null last).  Rows that repeat a
    doc_id and its text are one document: all of them carry ``kept`` true if it stays.
    Null texts count as empty, other columns are ignored, and an empty table gives an
    empty result.
    """
    size = F.coalesce(F.char_length("text"), F.lit(0))
    texts = docs.select("doc_id", size.alias("size"), normalised(F.col("text")).alias("t")).withColumn(
        "hash", hashed(F.col("t"))
    )
    sha = F.unhex(F.sha2("t", 256)).alias("sha")
    rows = stored(texts.select("doc_id", "hash", sha), "content-hashes")
    repeated = stored(rows.groupBy("hash").count().where("count > 1"), "repeated-hashes")
    # At most 1 / HOT_SHARE hashes can be hot.  Their parts keep the texts of very many
    # copies from meeting in one task; each part passes on every distinct text once.
    hot = [bytes(r["hash"]) for r in repeated.where(F.col("count") > max(rows.count() * HOT_SHARE, 100)).collect()]
    is_hot = F.col("hash").isin(hot) if hot else F.lit(False)
    last_part = F.when(is_hot, F.lit(SPREAD - 1)).otherwise(F.lit(0))
    parts = stored(repeated.select("hash", F.explode(F.sequence(F.lit(0), last_part)).alias("part")), "hash-parts")
    first = F.min(F.struct((-F.col("size")).alias("size"), F.col("doc_id").isNull().alias("none"), "doc_id"))
    groups = (
        texts.withColumn("part", F.when(is_hot, F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")).otherwise(F.lit(0)))
        .join(parts, ["hash", "part"], "left_semi")
        .groupBy("hash", "t")
        .agg(F.count(F.lit(1)).alias("n"), first.alias("first"))
        .select("hash", sha, "n", F.col("first.doc_id").alias("first_id"))
    )
    keep_id = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return rows.join(stored(groups, "equal-texts"), ["hash", "sha"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts and all its columns.

    The row that :func:`duplicate_groups` keeps stays.  Of rows that repeat a doc_id and its
    text, one stays, whatever their other columns hold.
    """
    key = free_name(docs, "text_key")
    groups = duplicate_groups(docs).where("group_size > 1").select("doc_id", "kept", F.unhex("text_sha256").alias(key))
    groups, keys = stored(groups, "copies"), ["doc_id", key]
    dropped = stored(groups.where("not kept").select(*keys).distinct(), "dropped-rows")
    repeated = stored(groups.where("kept").groupBy(*keys).count().where("count > 1").select(*keys), "repeated-rows")
    keyed = docs.withColumn(key, F.unhex(F.sha2(normalised(F.col("text")), 256)))
    return without(keyed, dropped, repeated, keys).select(*docs.columns)
