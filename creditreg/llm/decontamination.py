"""Benchmark passages in training documents, found with suffix arrays over the documents.

Each task treats a block of documents as one shard: it sorts the shard's word suffixes
and finds every benchmark suffix in them by binary search.  A window cannot start where
fewer consecutive words than the shortest window belong to the benchmark's vocabulary, so
those suffixes are left out of the array.  No document text is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditreg.llm.components import stored
from creditreg.llm.words import row_blocks, words

SUFFIXES_PER_ARRAY = 500_000
MATCHES = "array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>"


@dataclass
class BenchmarkSuffixes:
    """The benchmark's windows: every item suffix of at least ``window`` words, or a shorter item whole."""

    vocabulary: dict[bytes, int]
    windows: dict[bytes, list[tuple[int, int]]]  # window as big-endian word numbers -> (item, first word)
    items: list[str]
    shortest: int


def benchmark_suffixes(items: list[tuple[str, str | None]], window: int) -> BenchmarkSuffixes:
    vocabulary: dict[bytes, int] = {}
    windows: dict[bytes, list[tuple[int, int]]] = {}
    shortest = window
    for k, (_, text) in enumerate(items):
        ids = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(text)], ">u4")
        if not len(ids):
            continue
        size = min(window, len(ids))
        shortest = min(shortest, size)
        for at in range(len(ids) - size + 1):
            windows.setdefault(ids[at:at + size].tobytes(), []).append((k, at))
    return BenchmarkSuffixes(vocabulary, windows, [i for i, _ in items], shortest)


def _occurrences(ids: np.ndarray, tests: BenchmarkSuffixes, window: int) -> Iterator[tuple[int, bytes]]:
    """Every (first word, benchmark window) that occurs in ``ids``; 0 stands for a word no item has."""
    known = np.concatenate(([0], np.cumsum(ids != 0)))
    starts = np.nonzero(known[tests.shortest:] - known[:-tests.shortest] == tests.shortest)[0]
    raw = ids.astype(">u4").tobytes()
    for block in np.array_split(starts, len(starts) // SUFFIXES_PER_ARRAY + 1):
        suffixes = sorted((raw[4 * p:4 * (p + window)], p) for p in block.tolist())
        for test in tests.windows if suffixes else ():
            at = bisect_left(suffixes, (test,))
            while at < len(suffixes) and suffixes[at][0].startswith(test):
                yield suffixes[at][1], test
                at += 1


def _longest(found: list[tuple[int, int, int]], window: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """Join overlapping window matches (item, item word, document word) into longest verbatim matches."""
    out: list[list[int]] = []
    for item, at, p in sorted(found, key=lambda m: (m[0], m[2] - m[1], m[2])):
        last = out[-1] if out else None
        if last and last[0] == item and last[2] - last[1] == p - at and p == last[2] + last[3] - window[item] + 1:
            last[3] += 1
        else:
            out.append([item, at, p, window[item]])
    return [tuple(m) for m in out]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                            part_bytes: int = 8 << 20) -> DataFrame:
    """Where documents repeat ``window`` or more consecutive words of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased.
    An item of fewer words counts when it occurs whole; null and empty items match nothing.  The words of an
    item without an id are hit like any other's, but no id is listed for it.
    The benchmark is the query set, sent to every task.  One of over ``part_bytes`` of text is searched in parts
    of about that size, one pass over the documents each; the places found are joined, so the result is the same.

    Adds to ``docs``, or replaces: ``n_words``; ``n_hit``, how many words lie inside any match;
    ``item_ids``, the matched items' ids as sorted distinct strings; ``matches``, the longest verbatim
    matches with their word positions in the item and the document.  A null text has no words.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    docs = docs.drop("n_words", "n_hit", "item_ids", "matches")
    for k in range(parts):
        docs = _add_matches(docs if k == 0 else stored(docs), [tuple(r) for r in items.where(part == k).collect()], window)
    return docs


def _n_hit(matches: list[dict]) -> int:
    """Number of document words inside any match."""
    hit = end = 0
    for start, n in sorted((m["doc_word"], m["n_words"]) for m in matches):
        hit += max(0, start + n - max(start, end))
        end = max(end, start + n)
    return hit


def _add_matches(docs: DataFrame, items: list[tuple[str, str | None]], window: int) -> DataFrame:
    """Find ``items`` in ``docs``; matches that ``docs`` brings from other items are kept and count as well."""
    tests = docs.sparkSession.sparkContext.broadcast(benchmark_suffixes(items, window))
    added = ("n_words", "n_hit", "item_ids", "matches")
    kept = [f for f in docs.schema if f.name.lower() not in added]
    types = dict(n_words=pa.int64(), n_hit=pa.int64(), item_ids=pa.list_(pa.string()), matches=pa.list_(pa.struct(
        [("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = tests.value
        number = suffixes.vocabulary.get
        for block in row_blocks(batches):
            texts = block.column("text").to_pylist()
            numbers = []
            for text in texts:
                numbers.append(np.array([number(w, 0) for w in words(text)], np.uint32))
                numbers.append(np.zeros(1, np.uint32))  # no match crosses from one document to the next
            ends = np.cumsum([len(n) for n in numbers])[1::2]
            found: dict[int, list[tuple[int, int, int]]] = {}
            sizes: dict[int, int] = {}
            for p, test in _occurrences(np.concatenate(numbers), suffixes, window) if suffixes.windows else ():
                doc = int(np.searchsorted(ends, p, "right"))
                for item, at in suffixes.windows[test]:
                    sizes[item] = len(test) // 4
                    found.setdefault(doc, []).append((item, at, p - (int(ends[doc - 1]) if doc else 0)))
            matches = block.column("matches").to_pylist() if "matches" in block.schema.names else [[] for _ in texts]
            for d, places in found.items():
                matches[d] += [dict(item_id=suffixes.items[i], item_word=a, doc_word=p, n_words=n)
                               for i, a, p, n in _longest(places, sizes)]
            new = {
                "n_words": [len(n) for n in numbers[::2]],
                "n_hit": [_n_hit(m) for m in matches],
                "item_ids": [sorted({m["item_id"] for m in doc} - {None}) for doc in matches],
                "matches": matches,
            }
            yield pa.RecordBatch.from_arrays(
                [*(block.column(f.name) for f in kept), *(pa.array(v, types[k]) for k, v in new.items())],
                [*(f.name for f in kept), *new])

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.mapInArrow(run, f"{columns}n_words long, n_hit long, item_ids array<string>, matches {MATCHES}")


def is_contaminated(min_share_inverse: int = 20):
    """A document is contaminated if matches cover at least one word in ``min_share_inverse``."""
    return (F.col("n_hit") > 0) & (min_share_inverse * F.col("n_hit") >= F.col("n_words"))
