"""Near-duplicate documents by SimHash fingerprints, searched with pigeonring filtering.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits, cut into a ring of
``segments`` equal segments, have a start segment from which every chain of 1, 2, 3...
consecutive segments differs in no more than its proportional share of the bits.  The
first segments of such a chain have a share below one bit, so they are equal: they are
the join key.  The longer chains then prune candidates before the full bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditreg.llm.components import connected_components, stored

BITS = 64
HASH_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash: a bit is set if over half the shingles' hashes have it.

    Words are runs of anything but ASCII white space, A-Z lower-cased; repeated
    shingles count each time, a text with fewer words is one shingle, none gives 0.
    """
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(shingle_words)))) \
        if len(tokens) >= shingle_words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    counts = [np.bincount(column, minlength=256) @ _BITS_OF_BYTE
              for column in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T]
    bits = 2 * np.concatenate(counts) > len(hashes)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed bigint) of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fp": fps.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fp long")


def _rotated(fp: str, bits: str) -> Column:
    return F.expr(f"shiftleft({fp}, {bits}) | shiftrightunsigned({fp}, {BITS} - {bits})")


def similar_fingerprints(fps: DataFrame, max_bits: int = 2, segments: int = 32, bucket_rows: int = 48) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` values within ``max_bits`` bits.

    Every returned link is within ``max_bits``, and any two values within it are joined
    directly or through others.  With 32 segments and 2 bits a chain key has 30 bits, so tens of billions
    of unrelated values leave few in a key.  Values that share one with over ``bucket_rows`` others are
    dense families of near-copies and would make a quadratic number of pairs; they are linked through the
    bit patterns half-way between them instead, which is exact too and grows linearly.
    """
    if max_bits == 0:
        return fps.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    width = BITS // segments
    equal = -(-segments // max_bits) - 1
    if BITS % segments or equal < 1:
        raise ValueError("segments must divide 64 and exceed max_bits")
    keyed = fps.select("fp", F.posexplode(F.array(*(
        F.shiftrightunsigned(_rotated("fp", str(i * width)), BITS - equal * width)
        for i in range(segments)))).alias("start", "chain"))
    # Written out, as are other aggregates below that many rows may join: Spark splits a hot key only then.
    sizes = stored(keyed.groupBy("start", "chain").agg(F.count("*").alias("n")).where("n > 1"))
    shared = stored(keyed.join(sizes, ["start", "chain"]))
    few = shared.where(F.col("n") <= bucket_rows)

    pairs = few.select("start", "chain", F.col("fp").alias("a")).join(
        few.select("start", "chain", F.col("fp").alias("b")), ["start", "chain"]).where("a < b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    pairs = pairs.withColumn("ring", differing).withColumn("ring", _rotated("ring", f"(start * {width})"))
    for length in range(equal + 1, segments):
        pairs = pairs.where(F.bit_count(F.shiftrightunsigned("ring", BITS - length * width)) <= length * max_bits // segments)
    pairs = pairs.where(F.bit_count(differing) <= max_bits).select("a", "b")

    # A pattern at most half the distance from one value (a centre) and the rest from another.
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [(sum(1 << b for b in bits), n <= near) for n in range(far + 1) for bits in combinations(range(BITS), n)]
    signed = [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m, _ in flips]
    between = (shared.where(F.col("n") > bucket_rows).select("fp").distinct()
               .select("fp", F.explode(F.arrays_zip(F.lit(signed).alias("mask"),
                                                    F.lit([c for _, c in flips]).alias("centre"))).alias("flip"))
               .select("fp", "flip.centre", F.col("fp").bitwiseXOR(F.col("flip.mask")).alias("pattern")))
    stars = (between.groupBy("pattern")
             .agg(F.min(F.when(F.col("centre"), F.col("fp"))).alias("a"), F.collect_set("fp").alias("around"))
             .where(F.col("a").isNotNull() & (F.size("around") > 1))
             .select("a", F.explode("around").alias("b")).where("a <> b"))
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document with its fingerprint and group of near-duplicates.

    Returns one row per row of ``docs``: ``doc_id``, ``fp`` (signed bigint) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits.  Null and empty texts have fingerprint 0 and link like
    any other.  Rows with a null ``doc_id`` take part, but never name a group: its id is
    null if no member has one.  Other columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, shingle_words))
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(similar_fingerprints(distinct.select("fp"), max_bits))
    placed = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = stored(placed.groupBy("root").agg(F.min("first_id").alias("component_id")))
    # Written out, so that a fingerprint shared by very many documents can be split in the join.
    classes = stored(placed.join(smallest, "root").select("fp", "component_id"))
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")
