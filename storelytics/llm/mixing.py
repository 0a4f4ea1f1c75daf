"""Mixing sources of text to target weights by Pareto order sampling.

Every source gets a target number of words. A source below its target repeats
all its documents a whole number of times; what is left of the target is drawn
by Pareto order sampling: documents are ranked by their random odds divided by
the odds of their inclusion, and the first ones are taken until the words run
out. The ranking is cut from a histogram of the ranks, so that no source,
however large, is sorted in one task. Everything runs as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelytics.runtime import materialize

WORD = r"[^\x20\x09-\x0D]+"
_BINS = 4096
#: A document that is too long for what is left is passed over this many times.
_DRAWS = 4


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   max_repeat: int = 3) -> DataFrame:
    """Target words of each source, from ``sizes`` (source, size).

    Sources in code point order, NULL last, weigh ``weights`` in turn and share
    the words of all sources. No target exceeds ``max_repeat`` times its
    source's words; the excess is shared by the others by weight. Returns
    source, source_size and target."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("nth", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.col("nth") % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * F.lit(max_repeat))
               .withColumn("room", F.col("most") / F.col("weight")))
    # Filling the sources with least room for their weight first, `level` is the
    # words per unit of weight that this source and all later ones could get. The
    # first source that has room for it settles it for the rest.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(0, Window.unboundedFollowing)
    levels = (sources
              .withColumn("level", (F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum("most").over(before), F.lit(0)))
                          / F.sum("weight").over(onwards))
              .withColumn("level", F.min(F.when(F.col("level") <= F.col("room"),
                                                F.struct("room", "level"))).over(everything)["level"]))
    return levels.select("source", "source_size",
                         F.least(F.col("most").cast("double"),
                                 F.coalesce(F.col("level"), F.lit(0.0)) * F.col("weight"))
                         .alias("target"))


def mix_sources(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = (1, 2, 3),
                max_repeat: int = 3) -> DataFrame:
    """How much of each row of ``docs`` (doc_id, source, text and any others) the mix takes.

    Returns the columns ``row`` (the document's own columns) and ``mix``: size
    (words of the text), source_size, target (see ``source_targets``), copies
    (how often the mix takes the document, at most ``max_repeat`` times) and
    taken (size times copies). The words taken from a
    source differ from its target by a fraction of one document. Draws depend
    on ``seed``, doc_id and text only, so reruns agree; rows that repeat both
    are drawn together. A NULL source is a source of its own; a text without
    words takes nothing from the target."""
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    text_size = word_count(F.col("text"))
    thin = materialize(docs.select("source", text_size.alias("size"), draw.alias("draw")),
                       "mix-sizes")
    shares = (source_targets(thin, weights, max_repeat)
              .withColumn("whole", F.coalesce(F.floor(F.col("target") / F.col("source_size")),
                                              F.lit(0)))
              .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
              .withColumn("chance", F.coalesce(F.col("left") / F.col("source_size"), F.lit(0.0))))
    shares = materialize(shares, "mix-targets")

    ranked = (_with_source(thin.where("size > 0"), shares.select("source", "chance"))
              .withColumn("rank", _pareto_rank(F.col("draw"), F.col("chance")))
              .where(F.col("rank").isNotNull()))
    state = shares.select("source", "left", F.lit(0.0).alias("low"),
                          F.array().cast("array<struct<low:double,cut:double,most:double>>")
                          .alias("steps"))
    for _ in range(_DRAWS):
        state = materialize(_draw(ranked, state), "mix-draws")
    # One more document, the best fit, fills the gap that is left.
    late = _with_source(ranked, state).where(F.col("rank") >= F.col("low"))
    fill = (late.groupBy("source", "left")
            .agg(F.min(F.struct(F.abs(F.col("size") - F.col("left")).alias("off"), "draw"))
                 .alias("best"))
            .where(F.col("best.off") < F.col("left"))
            .select("source", F.col("best.draw").alias("fill")))
    plan = (_with_source(_with_source(shares.drop("left"), state), fill, "left")
            .select("source", F.struct("source_size", "target", "whole", "chance", "steps", "fill")
                    .alias("plan")))
    plan = materialize(plan, "mix-plan")

    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("_source"),
                       text_size.alias("size"), draw.alias("draw"))
    rank = _pareto_rank(F.col("draw"), F.col("plan.chance"))
    drawn = F.coalesce(F.exists("plan.steps", lambda s: (rank >= s["low"]) & (rank < s["cut"])
                                & (F.col("size") <= s["most"])), F.lit(False))
    drawn = drawn | F.coalesce(F.col("draw") == F.col("plan.fill"), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("plan.whole") + drawn.cast("long")).otherwise(F.lit(0))
    return (rows.join(plan, F.col("_source").eqNullSafe(F.col("source")))
            .withColumn("copies", copies)
            .select("row", F.struct("size", "plan.source_size", "plan.target", "copies",
                                    (F.col("size") * F.col("copies")).alias("taken")).alias("mix")))


def sample_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it."""
    return (mix_sources(docs, seed).where("mix.copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int"))))
            .select("row.*"))


def _draw(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """Take documents in the order of their ranks until one does not fit.

    ``state`` has for each source the words ``left`` to draw, the rank ``low``
    where this draw begins, and the ``steps`` so far. Only documents that fit
    into ``left`` on their own take part, so the next draw goes on behind a
    document that was too long."""
    open_ = (_with_source(ranked, state.drop("steps"))
             .where((F.col("rank") >= F.col("low")) & (F.col("size") <= F.col("left")))
             .withColumn("bin", F.floor(F.col("rank") / (F.col("rank") + 1) * _BINS)))
    upto = Window.partitionBy("source").orderBy("bin")
    bins = (open_.groupBy("source", "bin", "left").agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(upto)))
    full = (bins.where("upto > left AND upto - words <= left")
            .select("source", F.col("bin").alias("full_bin"), (F.col("upto") - F.col("words"))
                    .alias("before")))
    edge = (_with_source(open_, full).where("bin = full_bin")
            .withColumn("upto", F.col("before") + F.sum("size").over(
                Window.partitionBy("source").orderBy("rank", "draw"))))
    cuts = (edge.where("upto > left").groupBy("source")
            .agg(F.min("rank").alias("cut"), F.min(F.col("upto") - F.col("size")).alias("drawn")))
    words = bins.groupBy("source").agg(F.sum("words").alias("words"))
    cut = F.coalesce("cut", F.lit(float("inf")))
    return (_with_source(_with_source(state, words, "left"), cuts, "left")
            .select("source",
                    (F.col("left") - F.coalesce("drawn", "words", F.lit(0))).alias("left"),
                    cut.alias("low"),
                    F.concat("steps", F.array(F.struct(F.col("low"), cut.alias("cut"),
                                                       F.col("left").alias("most"))))
                    .alias("steps")))


def _pareto_rank(draw: Column, chance: Column) -> Column:
    """Random odds over inclusion odds; NULL when there is no chance to be drawn."""
    uniform = (F.shiftrightunsigned(draw, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.when(chance > 0, uniform / (1 - uniform) * (1 - chance) / chance)


def _with_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table with one row per source; NULL sources match each other."""
    right = per_source.withColumnRenamed("source", "_s")
    return rows.join(right, rows["source"].eqNullSafe(right["_s"]), how).drop("_s")
