"""Mixing sources to target weights: capped water-filling and seeded sampling.

Each source should supply a share of all words in proportion to its weight,
but a source is repeated at most ``max_epochs`` times. What a capped source
cannot supply is shared among the others by weight until no target lies above
its cap. Documents are then repeated whole, plus one further repetition for a
seeded random part of each source that makes up the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.words import WORD
from orderlens.session import checkpoint_dir

#: Slices of the random order per source; only one slice of each source is
#: decided document by document, so a source with most rows is spread out.
SLICES = 4096


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight``: 1, 2, ... ``cycle``, repeating over the sources in code
    point order, null last. ``sources`` has one row per source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1)


def fill_targets(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    Sources are visited by how early they hit their cap. With those before it
    capped, the words still to share per unit of weight are known; the first
    source below its cap at that level fixes the level for all that follow.
    """
    cap = F.col("source_size") * float(max_epochs)
    by_cap = Window.orderBy("_fill", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (sources
              .withColumn("_cap", cap)
              .withColumn("_fill", cap / F.col("weight"))
              .withColumn("_left", F.sum("source_size").over(everything)
                          - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
              .withColumn("_level", F.col("_left") / F.sum("weight").over(onward))
              .withColumn("_open", F.when(F.col("_fill") > F.col("_level"), F.col("_level"))))
    level = F.max("_open").over(everything)
    return (levels.withColumn("target", F.coalesce(F.least("_cap", F.col("weight") * level),
                                                   F.col("_cap")))
            .drop("_cap", "_fill", "_left", "_level", "_open"))


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, max_epochs: int = 3, seed: int = 17, weights=cyclic_weights) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id, source and text; other columns are ignored. Returns
    a row per row of ``docs``: doc_id, size (words), source_size, target,
    repeats and taken (size times repeats). A null source is a source of its
    own; a source without words gets target 0 and its documents 0 or more
    repeats that take nothing. An empty table gives an empty result.

    Each source's taken words differ from its target by at most half of its
    longest document, and the same seed gives the same mix.
    """
    checkpoint_dir(docs.sparkSession)
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        order.alias("_order"),
                        F.pmod(order, F.lit(SLICES)).alias("_slice")).checkpoint()
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    plan = fill_targets(weights(slices.groupBy("source").agg(
        F.sum("_words").alias("source_size"))), max_epochs)
    earlier = (Window.partitionBy("source").orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))

    same_source = F.col("s.source").eqNullSafe(F.col("p.source"))
    slices = slices.alias("s").join(plan.alias("p"), same_source).select(
        "s.source", "s._slice", "_before", "source_size", "target")
    rows = sized.alias("d").join(
        slices.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
        & (F.col("d._slice") == F.col("s._slice"))).select(
        "d.*", "_before", "source_size", "target")
    epochs = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    inside = (Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("_before") + F.sum("size").over(inside) - F.col("size") / 2
    extra = middle <= (epochs - F.floor(epochs)) * F.col("source_size")
    repeats = F.floor(epochs) + F.when(extra & (epochs > F.floor(epochs)), 1).otherwise(0)
    return (rows.withColumn("repeats", repeats.cast("int"))
            .select("doc_id", "size", "source_size", "target", "repeats",
                    (F.col("size") * F.col("repeats")).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix`` takes it.

    Documents are matched by doc_id; rows that share one are taken equally often.
    """
    repeats = (mix(docs, **options).filter("repeats > 0").groupBy("doc_id")
               .agg(F.max("repeats").alias("repeats")))
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    taken = rows.alias("d").join(repeats.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")))
    return (taken.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
            .select("row.*"))
