"""URL filtering with cascades of Bloom filters that give exact answers.

A single Bloom filter sometimes says yes to a key that is not listed.  Here the complete set
of keys to be asked is known, so a second filter holds those false positives, a third the
listed keys that the second wrongly catches, and so on until nobody is left.  Pages are then
judged by built-in functions on their own row, without a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditreg.llm.columns import ascii_lower, unused_prefix
from creditreg.llm.components import stored

MAX_LISTED = 10_000_000  # listed keys of one cascade; its filters then take some 20 MB
BITMAP_BITS = 8 * 4096  # what one group of ``bitmap_construct_agg`` holds
USED_BITS = 7  # of each byte, so that every byte is an ASCII character and ``ascii`` reads it


def _bit(key: Column, level: int, k: int, size: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), F.lit(k), key), F.lit(size * USED_BITS))


@dataclass(frozen=True)
class BloomLevel:
    """One filter: its number in the cascade, its bits as a binary literal of ``size`` bytes, and its hashes."""

    number: int
    bits: Column
    size: int
    hashes: int

    def has(self, key: Column) -> Column:
        found = F.lit(True)
        for k in range(self.hashes):
            bit = _bit(key, self.number, k, self.size)
            byte = F.substring(self.bits, (F.floor(bit / USED_BITS) + 1).cast("int"), 1)
            found &= F.getbit(F.ascii(byte.cast("string")).cast("long"), (bit % USED_BITS).cast("int")) == 1
        return found


def _bloom_level(keys: DataFrame, n: int, others: int, number: int) -> BloomLevel:
    """Filter of ``n`` keys that lets through about ``n`` / 8 of the ``others``, however many they are.

    Only the finished filter reaches the driver, in pieces of 4 kB.
    """
    hashes = max(1, math.ceil(math.log2(8 * max(others, 1) / n)))
    size = math.ceil(n * hashes / math.log(2) / USED_BITS)
    slots = F.array(*(_bit(F.col("key"), number, k, size) for k in range(hashes)))
    place = F.floor(F.col("slot") / USED_BITS) * 8 + F.col("slot") % USED_BITS
    pieces = (keys.select(F.explode(slots).alias("slot")).select(place.alias("place"))
              .groupBy(F.floor(F.col("place") / BITMAP_BITS).alias("piece"))
              .agg(F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bits")).collect())
    bits = bytearray(-(-size * 8 // BITMAP_BITS) * BITMAP_BITS // 8)
    for row in pieces:
        at = row.piece * BITMAP_BITS // 8
        bits[at:at + len(row.bits)] = row.bits
    return BloomLevel(number, F.lit(bytes(bits[:size])), size, hashes)


@dataclass(frozen=True)
class Cascade:
    """Exact membership for every key of the universe it was built over."""

    levels: list[BloomLevel]

    def has(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            # Odd levels hold listed keys, even ones keys that are not: whoever a level misses is the opposite.
            answer = F.when(level.has(key), answer).otherwise(F.lit(level.number % 2 == 0))
        return answer


def _judged_keys(universe: DataFrame, listed: Column) -> DataFrame:
    return stored(universe.where("key is not null").select("key", F.coalesce(listed, F.lit(False)).alias("listed")).distinct())


def build_cascade(universe: DataFrame, listed: Column) -> Cascade:
    """Cascade over ``universe.key`` for the keys where ``listed`` is true.

    ``universe`` may repeat keys, but must not call one both listed and not; null keys are ignored.
    The filters' size follows the number of listed keys, and only its logarithm that of the others.
    """
    return _cascade(_judged_keys(universe, listed))


def _cascade(keys: DataFrame) -> Cascade:
    levels: list[BloomLevel] = []
    inside, others = keys.where("listed"), keys.where("not listed")
    n, m = inside.count(), others.count()
    while n:
        level = _bloom_level(inside, n, m, len(levels) + 1)
        levels.append(level)
        inside, others = others.where(level.has(F.col("key"))), inside
        n, m = inside.count(), n
    return Cascade(levels)


def mark_listed(rows: DataFrame, key: str, listed: Column, name: str, max_listed: int = MAX_LISTED) -> DataFrame:
    """Add to ``rows`` the boolean column ``name``: whether the row's ``key`` is listed.

    ``listed`` is a condition on ``key``, asked once for each distinct value.  A list of over ``max_listed`` keys
    is cut into shards by a hash.  Each shard has its own cascade and judges its rows in a pass of its own, so
    that no task ever holds more than one shard's filters.
    """
    keys = _judged_keys(rows.select(key).withColumn("key", F.col(key)), listed)
    shards = max(1, -(-keys.where("listed").count() // max_listed))
    shard = lambda k: F.pmod(F.xxhash64(F.lit("shard"), F.col(k)), F.lit(shards))
    rows = rows.withColumn(name, F.lit(False))
    for s in range(shards):
        cascade = _cascade(keys.where(shard("key") == s))
        rows = rows.withColumn(name, F.when(shard(key) == s, cascade.has(F.col(key))).otherwise(F.col(name)))
        if s + 1 < shards:
            rows = stored(rows)
    return rows


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    scheme_end = F.instr(url, "://")
    after = F.when(scheme_end > 0, F.substr(url, scheme_end + 3)).otherwise("")
    return ascii_lower(F.regexp_extract(after, r"^[^/?#]*", 0)), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class Rule:
    """Block or allow a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path


def _rule_keys(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Every rule key that could fit: the host's endings and the path's beginnings, of the lengths rules have."""
    labels = F.size(F.split(host, r"\.", -1))
    keys = []
    for n in sorted({r.host.count(".") + 1 for r in rules}):
        for size in sorted({len(r.path) for r in rules}):
            fits = (labels >= n) & (F.char_length(path) >= size) & (host != "")
            keys.append(F.when(fits, F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, size))))
    return F.array_compact(F.array(*keys))


def filter_urls(pages: DataFrame, rules: list[Rule], blocked_hosts: Column, max_listed: int = MAX_LISTED) -> DataFrame:
    """Judge every page's ``url`` by rules, and by a list of blocked hosts where no rule fits.

    ``blocked_hosts`` is a condition on a column ``host`` that tells which of the corpus's hosts are
    listed; it is asked once per host (see ``mark_listed``, also for ``max_listed``).  The longest fitting rule wins.  Adds
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (``block`` or ``allow``) to ``pages``,
    replacing columns of these names.  A null or malformed URL has no host and is allowed.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    keys = unused_prefix(pages.columns) + "keys"
    host, path = url_parts(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path}).withColumn(
        keys, _rule_keys(F.col("host"), F.col("path"), rules) if rules else F.array().cast("array<string>"))
    asked = judged.select(F.explode(keys).alias("key"))
    members = {v: build_cascade(asked, F.col("key").isin([r.key for r in rules if r.verdict == v]))
               for v in ("block", "allow")}
    fitting = F.filter(keys, lambda k: members["block"].has(k) | members["allow"].has(k))
    longest = F.reduce(fitting, F.lit(None).cast("string"), lambda best, k: F.when(
        best.isNull() | (F.char_length(k) > F.char_length(best)), k).otherwise(best))
    return (mark_listed(judged.withColumn("rule", longest), "host", blocked_hosts, "verdict", max_listed)
            .withColumn("verdict", F.when(F.col("rule").isNull(), F.col("verdict"))
                        .otherwise(members["block"].has(F.col("rule"))))
            .withColumn("verdict", F.when(F.col("verdict"), "block").otherwise("allow")).drop(keys))
