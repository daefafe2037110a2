"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, up to a number of repeats; what
a small source cannot take is shared again among the others. A document's expected
copies split into certain whole copies and a fraction. The fractions are met by an
ordered sample: documents are ranked by their random odds divided by their inclusion
odds, and the first ones are taken for as long as they fit the source's words. Everything runs on
DataFrame functions; only tables with a few rows for each source are joined to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch, join_small

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
SHORT = 50  # documents with fewer words are taken half as often as the others of their source
CELLS = 4096  # ranks of a source are first summed in so many ranges


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def fill(groups: DataFrame, by: list[str], total: str, name: str) -> DataFrame:
    """Share ``total`` among the rows of each ``by`` in proportion to ``weight``, none above ``cap``.

    Rows fill up in the order of cap to weight. The level of those that stay below their caps is
    the highest that any split between full and open rows gives.
    """
    order = Window.partitionBy(*by).orderBy(F.try_divide("cap", "weight").asc_nulls_first(), "key", "short")
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still_open = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (groups.withColumn("level", F.coalesce(F.try_divide(F.col(total) - full, still_open), F.lit(0.0)))
            .withColumn("level", F.max("level").over(Window.partitionBy(*by)))
            .withColumn(name, F.least("cap", F.col("level") * F.col("weight"))).drop("level", "cap", "weight"))


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` as a struct beside what the sample needs, so that no column names can clash."""
    odds = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source", "text"), F.lit(1 << 52))
    return docs.select(F.struct("*").alias("doc"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
                       word_count(F.col("text")).alias("size"), ((odds + 0.5) / float(1 << 52)).alias("u")
                       ).withColumn("short", F.col("size") < SHORT)


def _rank() -> Column:
    """Random odds over inclusion odds, brought from (0, inf) to (0, 1)."""
    odds = F.col("u") / (1 - F.col("u")) * (1 - F.col("part")) / F.col("part")
    return F.when(F.col("part") > 0, odds / (1 + odds))


def mix_sources(docs: DataFrame, seed: int = 11) -> DataFrame:
    """Each row of ``docs`` as struct ``doc`` with ``size``, ``source_size``, ``target`` and ``copies``.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and together get as many words
    as ``docs`` has; no document is taken more than ``MAX_REPEATS`` times. A null text has no words.
    Equal rows are drawn alike, and reruns agree. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "mixture")
    measured = _measured(docs, seed)
    narrow = scratch.keep("sizes", measured.select("key", "size", "short", "u"))
    classes = narrow.groupBy("key", "short").agg(F.sum("size").alias("words"))
    sources = classes.groupBy("key").agg(F.sum("words").alias("source_size"))
    weight = (F.row_number().over(Window.orderBy(F.col("key") == "", "key")) - 1) % 3 + 1
    targets = fill(sources.select("key", "source_size", F.lit(False).alias("short"), F.lit(0).alias("all"),
                                  F.sum("source_size").over(Window.partitionBy()).alias("total"),
                                  (F.col("source_size") * MAX_REPEATS).cast("double").alias("cap"),
                                  weight.cast("double").alias("weight")), ["all"], "total", "target")
    shares = fill(classes.join(targets.select("key", "source_size", "target"), "key")
                  .withColumn("cap", (F.col("words") * MAX_REPEATS).cast("double"))
                  .withColumn("weight", F.col("words") * F.when(F.col("short"), 0.5).otherwise(1.0)), ["key"], "target", "own")
    expected = F.coalesce(F.try_divide("own", "words"), F.lit(0.0))
    plan = scratch.keep("plan", shares.select(
        "key", "short", "source_size", "target", F.floor(expected).alias("whole"), (expected - F.floor(expected)).alias("part"),
        F.sum((expected - F.floor(expected)) * F.col("words")).over(Window.partitionBy("key")).alias("rest")))

    ranked = (join_small(narrow, plan, ["key", "short"]).withColumn("rank", _rank()).where("rank is not null")
              .withColumn("cell", F.floor(F.col("rank") * CELLS)))
    so_far = F.sum("words").over(Window.partitionBy("key").orderBy("cell"))
    edge = scratch.keep("edge", ranked.groupBy("key", "cell").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
                        .withColumn("before", so_far - F.col("words"))
                        .where("before < rest and rest <= before + words + 0.5").groupBy("key")
                        .agg(F.min(F.struct("cell", "before")).alias("edge")).select("key", "edge.*"))
    summed = F.col("before") + F.sum("size").over(Window.partitionBy("key").orderBy("rank"))
    fits = F.max(F.when(F.col("summed") <= F.col("rest"), F.struct("rank", "summed")))
    last = scratch.keep("last", join_small(ranked, edge, ["key", "cell"], "inner").withColumn("summed", summed)
                        .groupBy("key", "cell", "before", "rest").agg(fits.alias("fits"))
                        .select("key", F.coalesce("fits.rank", F.col("cell") / CELLS).alias("last"),
                                (F.col("rest") - F.coalesce("fits.summed", "before")).alias("gap")))
    # The words that are then missing come from the one document whose size fits the gap best.
    off = F.abs(F.col("size") - F.col("gap"))
    filler = (join_small(ranked, last, "key", "inner").where((F.col("rank") > F.col("last")) & (off < F.col("gap")))
              .groupBy("key").agg(F.min(F.struct(off.alias("off"), "rank")).alias("best")).select("key", F.col("best.rank").alias("filler")))
    ends = scratch.keep("ends", last.join(filler, "key", "left").select("key", "last", "filler"))

    joined = join_small(join_small(measured, plan, ["key", "short"]), ends, "key")
    drawn = (_rank() <= F.col("last")) | F.coalesce(_rank() == F.col("filler"), F.lit(False))
    copies = F.col("whole") + F.coalesce(drawn.cast("long"), F.lit(0))
    return joined.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "doc.source", "copies")
