"""Mixing sources of documents to target weights, by Sainte-Laguë apportionment of equal blocks.

A source that runs out is repeated, up to a limit; what it cannot give goes to the others.  The
mix is then cut into blocks of equally many words, and each block goes to the source with the
highest quotient ``target / (2 * blocks it has + 1)``.  A source gives its blocks from its documents in an
order drawn from a seed.  Built-in functions only; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from creditreg.llm.components import stored
from creditreg.llm.running import running_totals

WORD = r"[^\x20\x09-\x0D]++"
BUCKET_ROWS = 200_000  # documents of a source that one task puts in order


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target``, the words each source should give, to ``sources``.

    ``sources`` has one row per source with ``source``, ``weight`` and ``source_size`` (its words).  Together
    they give as many words as they have, in proportion to their weights, but none more than ``max_repeats``
    times its own; the excess is shared out again until every source is within its limit.
    """
    limit = F.col("source_size") * max_repeats
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    # Sources reach their limits in this order as the common level of words per weight rises.
    filled = running_totals(sources.withColumn("full_at", F.try_divide(limit.cast("double"), F.col("weight"))),
                            [F.col("full_at").asc_nulls_last(), F.col("source").asc_nulls_last()],
                            {"given": limit, "served": F.col("weight")})
    level = F.try_divide(F.lit(total or 0) - F.col("given"), F.lit(weights or 0) - F.col("served"))
    last = filled.where("weight > 0").where(level < F.col("full_at")).agg(F.max(level)).first()[0]
    target = limit.cast("double") if last is None else F.least(limit.cast("double"), F.lit(last) * F.col("weight"))
    return filled.withColumn("target", F.when(F.col("weight") > 0, target).otherwise(0.0)).drop("full_at", "given", "served")


def apportion(sources: DataFrame, blocks: int) -> DataFrame:
    """Add ``blocks``, each source's share of that many blocks by highest quotients, to ``sources``.

    A source's share is off its exact part by less than half its part of the number of sources, plus one.  So
    all blocks below that range are given at once, and only the quotients within it are put in order.
    """
    n, total = sources.where("target > 0").agg(F.count("*"), F.sum("target")).first()
    if not total:
        return sources.withColumn("blocks", F.lit(0).cast("long"))
    part = F.col("target") / total
    sure = F.greatest(F.lit(0), F.ceil(part * (blocks - n / 2) - 1.5)).cast("long")
    known = stored(sources.withColumn("sure", sure))
    left = blocks - known.agg(F.sum("sure")).first()[0]
    open_seats = (known.where("target > 0")
                  .select("source", "target", F.explode(F.sequence("sure", F.col("sure") + F.ceil(part * n) + 3)).alias("seat"))
                  .withColumn("quotient", F.col("target") / (2 * F.col("seat") + 1)))
    won = (running_totals(open_seats, [F.col("quotient").desc(), F.col("source").asc_nulls_last()], {"place": F.lit(1)})
           .where(F.col("place") < left).groupBy(F.col("source").alias("winner")).agg(F.count("*").alias("won")))
    return (known.join(won, F.col("source").eqNullSafe(F.col("winner")), "left")
            .withColumn("blocks", F.col("sure") + F.coalesce("won", F.lit(0))).drop("sure", "winner", "won"))


def document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words; 0 for null) and ``draw``, the document's place in the seeded order."""
    return stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")))


def mix_sources(sizes: DataFrame, weights: DataFrame, max_repeats: int = 3, block_words: int = 32) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    ``sizes`` comes from ``document_sizes``; ``weights`` has one row per source, with ``source`` and ``weight``.
    Null is a source like any other; a source without a weight gives nothing.

    Returns a row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (both its source's,
    in words), ``blocks`` (its source's), ``position`` (the words of its source that come before it) and ``taken``.
    The blocks of a source follow its seeded order from the start, and begin again at its end;
    so a document is taken whole, a number of times, but for the one at which the last block ends.
    """
    buckets = sizes.count() // BUCKET_ROWS + 1
    placed = sizes.withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    parts = stored(placed.groupBy("source", "bucket").agg(F.sum("size").alias("part_size")))
    named = weights.select(F.col("source").alias("named"), "weight")
    sources = (parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
               .join(named, F.col("source").eqNullSafe(F.col("named")), "left")
               .select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")))
    targets = stored(source_targets(sources, max_repeats))
    blocks = round((targets.agg(F.sum("target")).first()[0] or 0) / block_words)
    shares = apportion(targets, blocks).select(
        F.col("source").alias("of"), "source_size", "target", "blocks",
        F.least(F.col("blocks") * block_words, F.col("source_size") * max_repeats).alias("given"))

    earlier = W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = stored(parts.withColumn("start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
                    .join(shares, F.col("source").eqNullSafe(F.col("of")))
                    .select("of", F.col("bucket").alias("part"), "start", "source_size", "target", "blocks", "given"))
    before = W.partitionBy("source", "bucket").orderBy("draw", "size").rowsBetween(W.unboundedPreceding, -1)
    return (placed.withColumn("ahead", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("part")))
            .withColumn("position", F.col("start") + F.col("ahead"))
            .withColumn("taken", _taken())
            .select("doc_id", "source", "size", "source_size", "target", "blocks", "position", "taken"))


def _taken() -> Column:
    """Words of a document in the first ``given`` words of its source, repeated without end."""
    full = F.expr("given div source_size") * F.col("size")
    rest = F.least(F.col("size"), F.greatest(F.lit(0), F.expr("given % source_size") - F.col("position")))
    return F.when(F.col("source_size") > 0, full + rest).otherwise(0).cast("long")


def block_pieces(mixed: DataFrame, shards: int, block_words: int = 32) -> DataFrame:
    """What each shard of training data holds: one row per block and document in it.

    ``mixed`` comes from ``mix_sources`` with the same ``block_words``.  The shards share out every source's
    blocks by rounding: the first k of them hold ``k / shards`` of its blocks, rounded, so that each
    has the mix of the whole.  Returns ``shard`` (from 0), ``source``, ``block`` (its number in the source),
    ``doc_id``, ``first_word`` (from 0) and ``n_words``.
    """
    start = F.col("pass") * F.col("source_size") + F.col("position")
    taken = F.col("taken") - F.col("pass") * F.col("size")
    passes = (mixed.where("taken > 0")
              .withColumn("pass", F.explode(F.expr("sequence(0L, (taken - 1) div size)")))
              .withColumn("start", start).withColumn("end", start + F.least("size", taken))
              .withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})"))))
    first = F.greatest("start", F.col("block") * block_words)
    last = F.least("end", (F.col("block") + 1) * block_words)
    return passes.select(F.floor((F.col("block") + 0.5) * shards / F.col("blocks")).cast("int").alias("shard"), "source",
                         "block", "doc_id", (first - F.col("start")).alias("first_word"), (last - first).alias("n_words"))
