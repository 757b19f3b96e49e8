"""Phrases whose words belong together, mined from sorted streams of counts.

A phrase is no more frequent than any two neighbours in it, so text is first cut where such a pair is too rare.
Every place left gives the run of up to ``longest`` words that starts there.  Sorted by their words, these
runs bring all occurrences of any phrase together as neighbours, so one pass counts phrases of every length.
The counts are then kept in two orders: merge joins walk them by first words for the counts of left parts,
and by last words for those of right parts and of phrases one word longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from creditreg.llm.components import stored
from creditreg.llm.words import row_blocks
from creditreg.session import new_work_dir

BREAK = b"\xff"  # between pieces; never part of UTF-8 text
BREAKS = b".,;:!?\n\x0b\x0c\r"
NO_LANG = "und"
MASK_BITS = 1 << 26  # of each table of common words or pairs that tasks get: 8 MB
HASH_SEED = 42
PAIR_FACTOR = 0x2545F4914F6CDD1D  # odd, so that no information is lost
_BYTES = bytes(b + 32 if 65 <= b <= 90 else 255 if b in BREAKS else b for b in range(256))


def _pieces(blocks: Iterator[pa.RecordBatch], size: int = 8 << 20) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words, with ``BREAK`` between pieces, of texts of about ``size`` bytes at a time.

    A longer text is cut at a break, so only a single piece can make a block larger.
    """
    for block in row_blocks(blocks, block_bytes=size):
        langs = np.array(block.column("lang").to_pylist(), object)
        texts = block.column("text")
        for lang in dict.fromkeys(langs):
            own = texts.take(pa.array(np.nonzero(langs == lang)[0]))
            data = BREAK.join(t.as_buffer().to_pybytes() for t in own).translate(_BYTES)
            start = 0
            while start < len(data):
                end = data.find(BREAK, start + size) if len(data) - start > size else -1
                end = len(data) if end < 0 else end
                yield lang, data[start:end].replace(BREAK, b" \xff ").split()
                start = end


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), "text").where("text is not null")


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (a word) and ``f``, its occurrences; the row of the empty phrase counts all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, tokens in _pieces(batches):
            counted = pa.array(tokens, pa.binary()).value_counts()
            words, n = counted.field("values"), counted.field("counts")
            own = pc.not_equal(words, BREAK)
            words, n = words.filter(own), n.filter(own)
            total = pa.array([pc.sum(n).as_py() or 0], pa.int64())
            yield pa.record_batch([pa.array([lang] * (len(words) + 1)),
                                   pa.concat_arrays([words.cast(pa.string()), pa.array([""])]),
                                   pa.concat_arrays([n, total])], ["lang", "phrase", "f"])

    return _texts(docs).mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(
        F.sum("f").alias("f"))


def _mask(hashes: DataFrame) -> np.ndarray:
    """One bit per value of ``hash`` modulo ``MASK_BITS``, in 64-bit words: equally large however many there are."""
    bit = F.pmod("hash", F.lit(MASK_BITS))
    rows = (hashes.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow())
    mask = np.zeros(MASK_BITS // 64, np.int64)
    mask[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return mask


def _has(mask: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & (MASK_BITS - 1)
    return (mask[bit >> 6] >> (bit & 63)) & 1 == 1


def _hashed(lang: str, tokens: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words, their hashes, the number of each token's word, and the hash of each pair of neighbours."""
    encoded = pa.array(tokens, pa.binary()).dictionary_encode()
    words, place = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
    seed = xxhash.xxh64_intdigest(lang.encode(), HASH_SEED)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words)).view(np.int64)
    mixed = hashes[place]
    pairs = (mixed[:-1] * PAIR_FACTOR) ^ mixed[1:]
    return words, hashes, place, pairs ^ (pairs >> 32)


def common_pairs(docs: DataFrame, common: DataFrame, min_count: int) -> DataFrame:
    """``hash`` of every pair of neighbouring common words that occurs ``min_count`` times, and of few others."""
    shared = docs.sparkSession.sparkContext.broadcast(_mask(common.select(F.xxhash64("lang", "phrase").alias("hash"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, tokens in _pieces(batches):
            words, hashes, place, pairs = _hashed(lang, tokens)
            known = (_has(shared.value, hashes) & np.array([w != BREAK for w in words], bool))[place]
            # 32 bits are enough to tell rare pairs from common ones, and halve what is shuffled.
            found, n = np.unique(pairs[known[:-1] & known[1:]].astype(np.int32), return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(n)], ["hash", "n"])

    return (_texts(docs).mapInArrow(run, "hash int, n long").groupBy("hash").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count).select("hash"))


def _merged(rows: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of numbers up to ``top`` in order, and how often each occurs."""
    bits = max(top.bit_length(), 1)
    per_key = 63 // bits
    keys = []
    for at in range(0, rows.shape[1], per_key):
        key = np.zeros(len(rows), np.int64)
        for column in rows[:, at:at + per_key].T:
            key = key << bits | column
        keys.append(key)
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    first = np.nonzero(new)[0]
    return rows[order[first]], np.diff(np.append(first, len(order)))


def phrase_runs(docs: DataFrame, pairs: DataFrame, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f``: runs of 2 to ``longest`` words, one for each place where one starts.

    Any two neighbours in a run are among ``pairs`` (from ``common_pairs``), and every word in ``phrase`` is followed
    by a space.  Equal runs of a block of text come as one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_mask(pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, tokens in _pieces(batches):
            words, _, place, hashes = _hashed(lang, tokens)
            inside = np.array([w != BREAK for w in words], bool)[place]
            go_on = np.zeros(len(place) + longest, bool)  # whether a word and the next one are a pair
            go_on[:len(hashes)] = _has(shared.value, hashes) & inside[:-1] & inside[1:]
            starts = np.nonzero(go_on)[0]
            if not len(starts):
                continue
            used = np.unique(np.append(place[starts], place[starts + 1]))
            names = sorted((words[i], i) for i in used.tolist())
            number = np.zeros(len(words), np.int64)
            number[[i for _, i in names]] = np.arange(1, len(names) + 1)
            ids = np.append(number[place], np.zeros(longest, np.int64))
            rows = np.column_stack([ids[starts + k] for k in range(longest)])
            chain = np.logical_and.accumulate(np.column_stack([go_on[starts + k] for k in range(longest - 1)]), axis=1)
            rows[:, 1:] *= chain
            rows, n = _merged(rows, len(names))
            texts = pa.array([None, *(w for w, _ in names)], pa.binary()).cast(pa.string())
            phrase = pc.binary_join_element_wise(*(texts.take(pa.array(c)) for c in rows.T), " ", null_handling="skip")
            yield pa.record_batch([pa.array([lang] * len(n)), pc.binary_join_element_wise(phrase, "", " "), pa.array(n)],
                                  ["lang", "phrase", "f"])

    return _texts(docs).mapInArrow(run, "lang string, phrase string, f long")


def count_beginnings(runs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of every phrase that starts at least ``min_count`` of the ``runs``.

    Runs that start with the same words are neighbours once sorted.  A phrase whose runs reach an end of a
    batch may go on in the next one, so its parts are passed on and added up afterwards.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = pc.split_pattern(batch.column("phrase"), " ")
            words, at = parts.flatten(), parts.offsets.to_numpy()
            codes, sizes, n = words.dictionary_encode().indices.to_numpy(), np.diff(at) - 1, batch.column("f").to_numpy()
            table = np.full((len(n), longest + 1), -1)
            table[:, 0] = batch.column("lang").dictionary_encode().indices.to_numpy()
            for k in range(longest):
                has = np.nonzero(sizes > k)[0]
                table[has, k + 1] = codes[at[has] + k]
            new = np.ones(table.shape, bool)
            new[1:] = np.logical_or.accumulate(table[1:] != table[:-1], axis=1)
            for k in range(2, longest + 1):
                first = np.nonzero(new[:, k])[0]
                f = np.add.reduceat(n, first)
                kept = f >= min_count
                kept[[0, -1]] = True
                kept &= sizes[first] >= k
                first, f = first[kept], f[kept]
                phrase = pc.binary_join_element_wise(*(words.take(pa.array(at[first] + j)) for j in range(k)), " ")
                yield pa.record_batch([batch.column("lang").take(pa.array(first)), phrase, pa.array(f)],
                                      ["lang", "phrase", "f"])

    by_first_words = runs.repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase")
    return (by_first_words.mapInArrow(run, "lang string, phrase string, f long")
            .groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count))


def _words(start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together far more often than by chance.

    Texts (A-Z lower-cased) are cut into pieces at ``. , ; : ! ?`` and line ends, and those into words at spaces and
    tabs.  A phrase has 2 to ``longest`` words and occurs ``a >= min_count`` times within pieces.  Cut in two, with
    parts that occur ``l`` and ``r`` times among ``n`` words, it scores ``floor(1000 * a * n / (l * r))``; its lowest
    cut counts, the first of several.  Phrases that only occur inside one longer phrase are left out.

    Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to the
    greater ``a``, then to the first phrase by bytes.  Null and empty texts hold nothing; rows count each time.
    """
    spark = docs.sparkSession
    words = stored(word_counts(docs).where((F.col("f") >= min_count) | (F.col("phrase") == "")))
    common = words.where("phrase <> ''")
    folder = new_work_dir(spark, "phrases")
    phrase_runs(docs, common_pairs(docs, common, min_count), longest).write.parquet(folder)
    phrases = stored(count_beginnings(spark.read.parquet(folder), min_count, longest))
    counts = common.union(phrases)

    cuts = (phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", F.col("f").alias("a"), "size", "k", _words(1, F.col("k")).alias("left"),
                    _words(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")))
    by_left = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    by_right = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    cuts = stored(cuts.join(by_left.hint("merge"), ["lang", "left"]).join(by_right.hint("merge"), ["lang", "right"]))

    # A phrase inside a longer one that is as frequent is also inside one with a single word more.
    inside = (cuts.where("k = size - 1 and k > 1 and a >= l").select("lang", F.col("left").alias("phrase"))
              .union(cuts.where("k = 1 and size > 2 and a >= r").select("lang", F.col("right").alias("phrase"))).distinct())
    totals = words.where("phrase = ''").select("lang", F.col("f").alias("n"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (cuts.join(totals, "lang")
              .withColumns({"above": whole("a") * whole("n") * F.lit(1000), "below": whole("l") * whole("r")})
              .withColumn("score", F.expr("above div below"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("cut"))
              .join(inside, ["lang", "phrase"], "left_anti").select("lang", "phrase", "cut.*"))
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (scored.withColumn("rank", place).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
