"""Repeated lines across documents, found on range-partitioned line hashes.

Only hashes and positions are shuffled.  The answer is a bitmap per document that says
which lines to keep, so texts stay where they are until a caller applies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from creditreg.llm.columns import ascii_lower, unused_prefix
from creditreg.llm.components import stored

WHITE_SPACE = " \t\n\x0b\f\r"
WORD_BITS = 64


def text_lines(text: Column) -> Column:
    """The lines of a text, split at ``\\n``; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(docs: DataFrame, min_docs: int = 2, min_chars: int = 1, keep_first: bool = True) -> DataFrame:
    """Which lines to keep where the same line occurs in at least ``min_docs`` documents.

    Lines are compared without white space at their ends and with A-Z lower-cased; lines
    of fewer than ``min_chars`` characters are never dropped.  With ``keep_first`` the
    corpus's first occurrence (by ``doc_id``, then position) stays, else all go.

    Returns a row for each document that loses a line: ``doc_id``, ``text_hash`` (of its
    text, so that rows with a repeated or null id stay apart), ``keep`` (a map from
    the number of a block of 64 lines to a bigint whose set bits are lines to keep; blocks
    without a dropped line are left out) and ``n_dropped``.  Rows equal in id and text are
    one document.  Other columns of ``docs`` are not read.
    """
    key = ascii_lower(F.btrim("line", F.lit(WHITE_SPACE)))
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text_lines(F.col("text")).alias("lines"))
             .select("doc_id", "text_hash", F.posexplode("lines").alias("pos", "line"))
             .select("doc_id", "text_hash", "pos", key.alias("key"))
             .where(F.char_length("key") >= max(min_chars, 1))
             # Two hashes with different seeds: 128 bits leave no chance collisions at any corpus size.
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                     "doc_id", "text_hash", "pos"))
    document = ["h1", "h2", "doc_id", "text_hash"]
    # Ranges over hash and document: a line that a third of all documents share spans many ranges,
    # while the occurrences within one document stay together, sorted by position.
    first = F.row_number().over(W.partitionBy(*document).orderBy("pos")) == 1
    ranged = stored(lines.repartitionByRange(*document).withColumn("first", first))
    # Written out, so that Spark knows its size and can split the most common lines in the join.
    repeated = stored(ranged.where("first").groupBy("h1", "h2")
                      .agg(F.count("*").alias("n_docs"), F.min(F.struct("doc_id", "text_hash", "pos")).alias("earliest"))
                      .where(F.col("n_docs") >= min_docs))
    dropped = ranged.join(repeated, ["h1", "h2"])
    if keep_first:
        dropped = dropped.where(~F.struct("doc_id", "text_hash", "pos").eqNullSafe(F.col("earliest")))
    bit = F.expr(f"shiftleft(1L, pos % {WORD_BITS})")
    return (dropped.groupBy("doc_id", "text_hash", F.expr(f"pos div {WORD_BITS}").cast("int").alias("block"))
            .agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id", "text_hash")
            .agg(F.map_from_entries(F.collect_list(F.struct("block", F.bitwise_not("bits")))).alias("keep"),
                 F.sum(F.bit_count("bits")).alias("n_dropped")))


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with each text reduced to its kept lines, plus ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before dropping.  All columns and rows stay; a text
    that loses nothing is returned as it was (null stays null), one that loses every line
    becomes empty.  Input columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    own = unused_prefix(docs.columns)
    doc, digest, keep, dropped, lines, blocks = (own + c for c in ("id", "hash", "keep", "dropped", "lines", "blocks"))
    marks = bitmaps.select(F.col("doc_id").alias(doc), F.col("text_hash").alias(digest), F.col("keep").alias(keep),
                           F.col("n_dropped").alias(dropped)).hint("shuffle_hash")
    same = F.xxhash64(docs.text).eqNullSafe(F.col(digest)) & docs.doc_id.eqNullSafe(F.col(doc))
    all_blocks = F.expr(f"transform(sequence(0, array_max(map_keys({keep}))), b -> coalesce({keep}[b], -1L))")
    kept = F.expr(f"""filter({lines}, (line, i) ->
        shiftrightunsigned(coalesce(get({blocks}, cast(i div {WORD_BITS} as int)), -1L), i % {WORD_BITS}) & 1L = 1L)""")
    return (docs.join(marks, same, "left")
            .withColumn(lines, text_lines(F.col("text")))
            .withColumn(blocks, all_blocks)
            .withColumn("text", F.when(F.col(keep).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.coalesce(dropped, F.lit(0)).cast("long"))
            .drop(doc, digest, keep, dropped, lines, blocks))
