"""Byte-level word splitting shared by the operators that read text in Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

_LETTERS_AND_DIGITS = frozenset(b"abcdefghijklmnopqrstuvwxyz0123456789")

# ASCII capitals become small letters, other ASCII becomes a space unless it is a
# letter or digit; bytes of characters beyond ASCII stay.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or b in _LETTERS_AND_DIGITS else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) runs of letters, digits and characters beyond ASCII."""
    return text.encode().translate(WORD_BYTES).split() if text else []


def row_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
               block_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a block's texts stay near ``block_bytes`` in total.

    Every row comes out once and in order; a longer single text makes a block of its own.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > block_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)
