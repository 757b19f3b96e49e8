"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are split into pieces without a regular expression.  Every character becomes a
symbol (letter, digit, space...), every symbol a transition function of a small automaton,
and an associative scan composes the functions of neighbouring characters.  After three or
four characters the composition no longer depends on where it started, so the scan ends
after a few passes over the array whatever the text's length.  The pieces are then merged
by byte-pair ranks, with a cache.  The pieces are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import product

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditreg.llm.words import row_blocks

CACHED_PIECES = 400_000
LONG_PIECE = 200
BLOCK_BYTES = 1 << 20  # text encoded at once; the arrays over its characters take some 50 times as much
NO_PAIR = 1 << 40

# Character classes.
OTHER, LETTER, NUMBER, WHITE, END = range(5)
# Symbols: the classes, white space told apart by what follows it, and an apostrophe that opens
# a contraction of one or two letters.
BLANK_INSIDE, BLANK_JOINING, BLANK_ALONE, SHORT_FORM, LONG_FORM = range(5, 10)
SYMBOLS = 10
# States after a character: nothing open, in a run of one class, after a space that joins the next
# piece, in white space, or with one or two letters of a contraction still to come.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHER, JOINING, IN_BLANKS, ONE_MORE, TWO_MORE = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a piece starts at it."""
    if symbol == END:
        return CLOSED, False
    if symbol == LETTER and state == TWO_MORE:
        return ONE_MORE, False
    if symbol == LETTER and state == ONE_MORE:
        return CLOSED, False
    if symbol in (SHORT_FORM, LONG_FORM):
        if state not in (JOINING, IN_OTHER):
            return (ONE_MORE if symbol == SHORT_FORM else TWO_MORE), True
        return IN_OTHER, False
    if symbol in (LETTER, NUMBER, OTHER):
        run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER}[symbol]
        return run, state not in (run, JOINING)
    if symbol == BLANK_INSIDE:
        return IN_BLANKS, state != IN_BLANKS
    return (JOINING if symbol == BLANK_JOINING else CLOSED), True


def _transition_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the symbols' functions: each symbol's function, the composition table,
    each constant function's value (-1 for the others), and where pieces start by (state, symbol)."""
    functions = [tuple(_step(s, symbol)[0] for s in range(8)) for symbol in range(SYMBOLS)]
    number = {}
    for f in functions:
        number.setdefault(f, len(number))
    of_symbol = np.array([number[f] for f in functions], np.uint8)
    known = list(number)
    for f in known:  # grows while it is read
        for g in functions:
            composed = tuple(g[s] for s in f)
            if composed not in number:
                number[composed] = len(number)
                known.append(composed)
    table = np.zeros((len(known), len(known)), np.uint8)
    for (i, f), (j, g) in product(enumerate(known), repeat=2):
        table[i, j] = number[tuple(g[s] for s in f)]
    constant = np.array([f[0] if len(set(f)) == 1 else -1 for f in known], np.int8)
    starts = np.array([[_step(s, symbol)[1] for symbol in range(SYMBOLS)] for s in range(8)])
    return of_symbol, table, constant, starts


FUNCTION_OF_SYMBOL, COMPOSED, CONSTANT, STARTS = _transition_functions()


def piece_bounds(joined: str, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pieces start in ``joined``, plus the positions ``ends``, in order.

    ``joined`` holds texts with one character of any kind before the first, between two and
    after the last, at the positions ``ends``; no piece crosses them.
    """
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    symbols = classes[points]
    symbols[ends] = END
    blanks = np.nonzero(symbols == WHITE)[0]
    follows = symbols[blanks + 1]
    symbols[blanks] = np.where((follows == WHITE) | (follows == END), BLANK_INSIDE,
                               np.where(points[blanks] == 32, BLANK_JOINING, BLANK_ALONE))
    quotes = np.nonzero((points == ord("'")) & (symbols != END))[0]
    if len(quotes):
        one = points[quotes + 1]
        two = points[np.minimum(quotes + 2, len(points) - 1)]
        inside = symbols[quotes + 1] != END
        short = inside & np.isin(one, [ord(c) for c in "stmd"])
        long = inside & (symbols[np.minimum(quotes + 2, len(points) - 1)] != END) & (
            ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l"))))
        symbols[quotes[short]] = SHORT_FORM
        symbols[quotes[long]] = LONG_FORM

    scanned = FUNCTION_OF_SYMBOL[symbols]
    reach = 1
    while (CONSTANT[scanned] < 0).any():
        scanned[reach:] = COMPOSED[scanned[:-reach], scanned[reach:]]
        reach *= 2
    before = CONSTANT[scanned[:-1]]
    bounds = np.concatenate(([True], STARTS[before, symbols[1:]]))
    bounds[ends] = True
    return np.nonzero(bounds)[0]


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Byte-pair merging of one piece: always the pair of lowest rank, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return _merge_long_piece(piece, ranks)
    rank = ranks.get
    starts = list(range(len(piece) + 1))
    pairs = [rank(piece[i:i + 2], NO_PAIR) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) != NO_PAIR:
        i = pairs.index(lowest)
        del starts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank(piece[starts[i]:starts[i + 2]], NO_PAIR)
        if i:
            pairs[i - 1] = rank(piece[starts[i - 1]:starts[i + 1]], NO_PAIR)
    return [ranks[piece[a:b]] for a, b in zip(starts, starts[1:])]


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges from a heap, whose cost grows with a piece's length and not its square."""
    size, rank = len(piece), ranks.get
    end = list(range(1, size + 1))  # end of the part that starts here; 0 once it is merged away
    before = list(range(-1, size))
    heap = [(r, i, i + 2) for i in range(size - 1) if (r := rank(piece[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, e = heappop(heap)
        j = end[i]
        if not j or j >= size or end[j] != e:
            continue
        end[i], end[j] = e, 0
        if e < size:
            before[e] = i
            if (r := rank(piece[i:end[e]])) is not None:
                heappush(heap, (r, i, end[e]))
        p = before[i]
        if p >= 0 and (r := rank(piece[p:e])) is not None:
            heappush(heap, (r, p, e))
    return [ranks[piece[i:e]] for i, e in enumerate(end) if e]


class PieceCache(dict):
    """Token ids of pieces as packed 32-bit integers, merged when first met; emptied when full."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(merge_piece(piece.encode(), self.ranks), np.int32).tobytes()
        if len(piece) <= 64:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


@dataclass
class Vocabulary:
    """A tokenizer's ranks, as read from its file, with the character classes of its pattern."""

    rank_file: bytes
    classes: bytes

    def open(self) -> Vocabulary:
        """Parse the file's lines (base64 token, rank) once per Python worker."""
        if not hasattr(self, "ranks"):
            self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, self.rank_file.splitlines()) if t}
            self.tokens = [b""] * (max(self.ranks.values()) + 1)
            for token, r in self.ranks.items():
                self.tokens[r] = token
            self.sizes = np.array([len(t) for t in self.tokens], np.int32)
            self.class_of = np.frombuffer(self.classes, np.uint8)
            self.cache = PieceCache(self.ranks)
        return self


def _characters(pattern: str, ranks: dict[bytes, int]) -> np.ndarray:
    """Code points that ``pattern`` matches, by the Unicode tables of the tokenizer library itself."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    matcher = tiktoken.Encoding("characters", pat_str=f"{pattern}{{1,32}}", mergeable_ranks=ranks, special_tokens={})
    found = matcher.decode_bytes(matcher.encode_ordinary(every)).decode()
    return np.frombuffer(found.encode("utf-32-le"), np.uint32)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file (a base64 token and its rank per line) on the driver."""
    with open(path, "rb") as f:
        rank_file = f.read()
    single = {bytes([b]): b for b in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", WHITE)):
        classes[_characters(pattern, single)] = kind
    return Vocabulary(rank_file, classes.tobytes())


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, each token's byte offset in its text, and where texts begin
    in them (one more entry than texts)."""
    v = vocabulary.open()
    texts = [t or "" for t in texts]
    ends = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    joined = "\n" + "\n".join(texts) + "\n"
    bounds = piece_bounds(joined, ends, v.class_of)
    at, cache = bounds.tolist(), v.cache
    is_end = np.isin(bounds, ends, assume_unique=True)
    packed = [b"" if e else cache[joined[a:b]] for e, a, b in zip(is_end.tolist(), at, at[1:] + at[-1:])]
    ids = np.frombuffer(b"".join(packed), np.int32)
    counts = np.concatenate(([0], np.cumsum(np.fromiter(map(len, packed), np.int64, len(packed)) // 4)))
    begins = counts[np.nonzero(is_end)[0]]
    offsets = np.concatenate(([0], np.cumsum(v.sizes[ids], dtype=np.int64)))
    offsets = offsets[:-1] - np.repeat(offsets[begins[:-1]], np.diff(begins))
    return ids, offsets, begins


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with its texts as tokens: ``text`` is replaced by ``token_ids`` and ``token_offsets``.

    ``token_offsets`` holds each token's first byte in the UTF-8 text.  A null or empty text has
    no tokens.  Strings of special tokens are ordinary text.  Other columns stay, but
    input columns with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = docs.drop("token_ids", "token_offsets")
    kept = [f for f in docs.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, block_bytes=BLOCK_BYTES):
            ids, offsets, begins = encode_texts(block.column("text").to_pylist(), shared.value)
            lists = [pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(v, pa.int32()))
                     for v in (ids, offsets)]
            yield pa.RecordBatch.from_arrays([*(block.column(f.name) for f in kept), *lists],
                                             [*(f.name for f in kept), "token_ids", "token_offsets"])

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.mapInArrow(run, f"{columns}token_ids array<int>, token_offsets array<int>")


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``tokens`` with a binary column ``decoded``: the bytes that ``token_ids`` stand for.

    Null ids give null.  An id outside the vocabulary is an error.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)
    tokens = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.open().tokens.__getitem__
        for batch in batches:
            decoded = [None if ids is None else b"".join(map(token, ids.tolist()))
                       for ids in (x.values and x.values.to_numpy() for x in batch.column("token_ids"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in tokens.schema)
    return tokens.mapInArrow(run, f"{columns}decoded binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Replace ids and decoded bytes by their number and SHA-256 digests."""
    return tokens.select(
        *(c for c in tokens.columns if c not in ("token_ids", "token_offsets", "decoded")),
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
