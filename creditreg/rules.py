"""Lifecycle rules: delays, radiation share and daily quotas of a rule set.

A rule set is either held as plain values (one named set applied to a feed)
or as columns (each lake root carries its own set, joined per row).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditreg.functions import hashing as H


@dataclass(frozen=True)
class Rules:
    payment_delay_min: int = 31
    payment_delay_max: int = 37
    radiation_share: float = 0.70
    radiation_delay_min: int = 18
    radiation_delay_max: int = 24
    byte_order: str = "big"
    daily_events: int = 300
    direct_share: float = 0.30
    daily_consultations: int = 1000
    known_share: float = 0.60

    @classmethod
    def from_mapping(cls, m: dict, byte_order: str | None = None) -> "Rules":
        fields = {k: m[k] for k in cls.__dataclass_fields__ if k in m and m[k] is not None}
        if byte_order is not None:
            fields["byte_order"] = byte_order
        return cls(**fields)


def _param(rules, name: str):
    """A rule parameter as a literal (``Rules``) or a column (per-row rules)."""
    if isinstance(rules, Rules):
        return getattr(rules, name)
    return F.col(name)


def _digest_columns(rules) -> dict[str, Column]:
    bo = _param(rules, "byte_order")
    key = F.col("cle_bdf")
    return {
        "_h_pay": H.digest_hex(F.concat(F.lit(H.PAYMENT_PREFIX), key), bo),
        "_h_radp": H.digest_hex(F.concat(F.lit(H.RADIATION_DRAW_PREFIX), key), bo),
        "_h_radd": H.digest_hex(F.concat(F.lit(H.RADIATION_DELAY_PREFIX), key), bo),
    }


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _span(rules, lo: str, hi: str):
    a, b = _param(rules, lo), _param(rules, hi)
    return a, (b - a + 1)


def schedule_columns(rules, inline: bool = False) -> dict[str, Column]:
    """payment_delay, draw, will_radiate and radiation_delay from the digest columns.

    ``rules`` is a ``Rules`` value, or ``None`` meaning the frame carries the
    rule columns itself (``payment_delay_min``, ..., ``byte_order``).  With ``inline`` the columns
    need nothing but ``cle_bdf``: they can be built once and used on many frames.
    """
    digest = _digest_columns(rules) if inline else {h: F.col(h) for hs in _NEEDS.values() for h in hs}
    p_lo, p_n = _span(rules, "payment_delay_min", "payment_delay_max")
    r_lo, r_n = _span(rules, "radiation_delay_min", "radiation_delay_max")
    share = _param(rules, "radiation_share")
    share = share if isinstance(share, Column) else F.lit(float(share))
    draw = H.hex_mod(digest["_h_radp"], H.DRAW_MODULUS).cast("int")
    return {
        "payment_delay": (_lit(p_lo) + H.hex_mod(digest["_h_pay"], p_n)).cast("int"),
        "draw": draw,
        "will_radiate": ((draw if inline else F.col("draw")) / F.lit(float(H.DRAW_MODULUS))) < share,
        "radiation_delay": (_lit(r_lo) + H.hex_mod(digest["_h_radd"], r_n)).cast("int"),
    }


_NEEDS = {"payment_delay": ["_h_pay"], "draw": ["_h_radp"], "will_radiate": ["_h_radp"],
          "radiation_delay": ["_h_radd"]}


def with_schedule(df: DataFrame, rules, *names: str) -> DataFrame:
    """Add the requested schedule columns (all four by default) for ``cle_bdf``.

    Each digest is computed once per row as a helper column, then folded.
    """
    names = names or ("payment_delay", "draw", "will_radiate", "radiation_delay")
    digests = _digest_columns(rules)
    needed = sorted({h for n in names for h in _NEEDS[n]})
    df = df.withColumns({h: digests[h] for h in needed})
    cols = schedule_columns(rules)
    had_draw = "draw" in df.columns
    if "will_radiate" in names and "draw" not in names and not had_draw:
        df = df.withColumn("draw", cols["draw"])
    for n in names:
        df = df.withColumn(n, cols[n])
    drop = list(needed)
    if "will_radiate" in names and "draw" not in names and not had_draw:
        drop.append("draw")
    return df.drop(*drop)
