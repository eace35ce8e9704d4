"""Mixing sources to target weights.

Every source gets a share of the mix by weight, at most a given multiple of its own
size.  Documents are then repeated whole: all of a source's documents get the whole
copies that its target allows for certain, and Pareto order sampling picks those that
get one more.  There a document's inclusion probability follows its size, documents are
ranked by random odds divided by inclusion odds, and taken in that order if they fit what
is left of the target; one that does not fit is passed over.  At the end comes the one
whose size is closest to what is then missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.storage import stored
from tabflow.operators.ranks import running_sums

#: A source is filled up until no more than this part of its target is missing.
SLACK = 0.001
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """(source, source_no, source_size, target) from rows of (source, size).

    Sources in code point order, null last, take ``weights`` in turn and share the total
    size by them.  A target stops at ``most`` times the source's own size; what it leaves
    goes to the others by weight until none is above.  The result has one row a source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    whole = Window.partitionBy()
    # In order of limit to weight, a source is at its limit if what the earlier limits
    # leave, shared by the weights from here on, would exceed it.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    free = F.when(~F.col("full"), F.col("weight"))
    unit = (F.sum("source_size").over(whole) - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(whole), F.lit(0.0))) / F.sum(free).over(whole)
    return (
        sources.withColumn("source_no", number - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("full", F.col("limit") / F.col("weight") <= left / F.sum("weight").over(onward))
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(unit * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def _rank(seed: int) -> Column:
    """Random odds over inclusion odds, mapped to 0..1 in the same order."""
    chance = F.least(F.col("size") * F.col("scale"), F.lit(1.0))
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return draw * (1 - chance) / (draw * (1 - chance) + (1 - draw) * chance)


def _in_runs(rank: Column) -> Column:
    """Whether a document of this rank and its size lies in one of its source's runs."""
    return F.exists("runs", lambda run: (rank > run["after"]) & (rank <= run["upto"]) & (F.col("size") <= run["largest"]))


def mix_plan(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 1) -> DataFrame:
    """How often each source's documents are taken, from rows of (doc_id, source, size).

    One row a source: besides the columns of :func:`source_targets`, ``copies`` that all
    its documents get, ``runs`` of ranks in which those up to a size get one more, and
    ``closing_id``, the document that also gets one more to close the gap to the target.
    """
    squares = sizes.groupBy("source").agg(F.sum(F.col("size").cast("double") ** 2).alias("squares"))
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size") + F.lit(1e-9)), F.lit(0))
    targets = source_targets(sizes, weights, most).withColumn("copies", copies)
    rest = F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0))
    per_source = squares.withColumnRenamed("source", "same_source")
    plan = stored(
        targets.withColumn("rest", rest)
        .join(per_source, F.col("source").eqNullSafe(F.col("same_source")))
        .withColumn("scale", F.coalesce(F.try_divide("rest", "squares"), F.lit(0.0)))
        .drop("same_source", "squares"),
        "mix-targets",
    )
    own = plan.select(F.col("source").alias("same_source"), "source_no", "rest", "scale")
    ranked = (
        sizes.where("size > 0")
        .join(own, F.col("source").eqNullSafe(F.col("same_source")))
        .where("rest > 0")
        .select("source_no", "size", "doc_id", _rank(seed).alias("rank"))
    )
    ranked = stored(ranked, "mix-ranks")
    none = F.array().cast("array<struct<after: double, upto: double, largest: double>>")
    cuts = plan.where("rest > 0").select("source_no", "target", F.col("rest").alias("gap"), F.lit(-1.0).alias("upto"), none.alias("runs"))
    while True:
        # A run ends before a document that does not fit; the next one goes on behind it.
        # It takes one document at least, and each leaves less room than the one it ends at.
        fitting = ranked.join(cuts, "source_no").where((F.col("rank") > F.col("upto")) & (F.col("size") <= F.col("gap")) & (F.col("gap") > F.col("target") * SLACK))
        fitting = fitting.select("source_no", "gap", "size", "doc_id", "rank")
        if fitting.isEmpty():
            break
        summed = running_sums(fitting, ["rank", "doc_id"], ["size"], group=["source_no"]).where("size_before + size <= gap")
        run = summed.groupBy("source_no").agg(F.max("rank").alias("last"), F.sum("size").alias("filled"))
        new = F.struct(F.col("upto").alias("after"), F.col("last").alias("upto"), F.col("gap").alias("largest"))
        cuts = stored(
            cuts.join(run, "source_no", "left").select(
                "source_no",
                "target",
                (F.col("gap") - F.coalesce("filled", F.lit(0))).alias("gap"),
                F.coalesce("last", "upto").alias("upto"),
                F.when(F.col("last").isNull(), F.col("runs")).otherwise(F.concat("runs", F.array(new))).alias("runs"),
            ),
            "mix-cuts",
        )
    closest = F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "doc_id"))
    closing = (
        ranked.join(cuts, "source_no")
        .where(~_in_runs(F.col("rank")))
        .where("abs(size - gap) < gap")
        .groupBy("source_no")
        .agg(closest["doc_id"].alias("closing_id"))
    )
    found = cuts.select("source_no", "runs")
    return stored(plan.join(found, "source_no", "left").join(closing, "source_no", "left"), "mix-plan")


def take(docs: DataFrame, plan: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` (with doc_id, source, size) plus source_size, target and ``n_copies``."""
    own = plan.withColumnRenamed("source", "same_source").drop("source_no", "rest")
    ranked = F.coalesce(_in_runs(_rank(seed)), F.lit(False))
    extra = ranked | F.coalesce(F.col("doc_id") == F.col("closing_id"), F.lit(False))
    n = F.when(F.col("size") > 0, F.col("copies") + extra.cast("int")).otherwise(F.lit(0))
    return (
        docs.join(own, docs["source"].eqNullSafe(own["same_source"]))
        .withColumn("n_copies", n.cast("long"))
        .drop("same_source", "copies", "scale", "runs", "closing_id")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 1) -> DataFrame:
    """One row for each row of ``docs``: doc_id, size, source_size, target, taken.

    ``size`` counts words and ``taken`` the words that the mix takes of the document,
    repeats counted: never more than ``most`` times its size.  Choices depend only on
    doc_id, sizes and ``seed``, so a rerun gives the same mix.  Repeated rows are chosen
    alike; documents without words take none; an empty table gives an empty result.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    taken = take(sizes, mix_plan(sizes, weights, most, seed), seed)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("n_copies") * F.col("size")).alias("taken"))


def apply_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 1) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, columns unchanged."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("row"))
    taken = take(rows, mix_plan(sizes, weights, most, seed), seed).where("n_copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("n_copies")))).select("row.*")
