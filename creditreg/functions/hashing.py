"""Deterministic per-key schedule derived from an MD5 digest.

The register never stores a client's delays: they are a pure function of the
key.  ``H(x)`` is the MD5 digest of the UTF-8 bytes of ``x`` read as an
unsigned 128-bit integer, big-endian by default or little-endian for lakes
written by the other implementation.  No Spark numeric type holds 128 bits, so
``H(x) mod m`` is folded over the four 32-bit chunks of the hex digest:
``r = (r * 2^32 + chunk) mod m``, which stays inside ``bigint`` for ``m < 2^31``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes hashed with the key for each schedule component.
PAYMENT_PREFIX = "pay:"
RADIATION_DRAW_PREFIX = "radp:"
RADIATION_DELAY_PREFIX = "radd:"
DRAW_MODULUS = 10000


def _little_endian_hex(hex_digest: Column) -> Column:
    """Reverse the byte order of a 32-character hex digest."""
    return F.concat(*[F.substring(hex_digest, 31 - 2 * i, 2) for i in range(16)])


def digest_hex(text: Column, byte_order: Column | str = "big") -> Column:
    """Hex digest of ``text`` in the requested byte order ('big' or 'little')."""
    h = F.md5(text)
    if isinstance(byte_order, str):
        return _little_endian_hex(h) if byte_order == "little" else h
    return F.when(byte_order == F.lit("little"), _little_endian_hex(h)).otherwise(h)


def hex_mod(hex_digest: Column, modulus: Column | int) -> Column:
    """``int(hex_digest, 16) mod modulus`` for a 128-bit hex value, as bigint."""
    m = modulus if isinstance(modulus, Column) else F.lit(modulus)
    m = m.cast("bigint")
    r = F.lit(0).cast("bigint")
    for i in range(4):
        chunk = F.conv(F.substring(hex_digest, 1 + 8 * i, 8), 16, 10).cast("bigint")
        r = (r * F.lit(1 << 32) + chunk) % m
    return r
