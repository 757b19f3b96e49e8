"""Client-key and incident-type validation.

A client key is 8 ASCII capital letters followed by 5 ASCII digits.  Feeds may
send keys in lower case or padded with spaces and tabs; those are repaired by
trimming and upper-casing.  Anything else (empty, too short or long, Unicode
digits, dashes, non-breaking spaces) is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_PATTERN = r"^[A-Z]{8}[0-9]{5}$"
# Accepts either case; checked before upper-casing so that only ASCII letters
# can become valid (no Unicode case mapping sneaks a character into A-Z).
KEY_PATTERN_ANY_CASE = r"^[A-Za-z]{8}[0-9]{5}$"
INCIDENT_TYPES = ("PAIEMENT", "SURENDETTEMENT")


def trim_blanks(c: Column) -> Column:
    """Remove leading and trailing ASCII spaces and tabs (a character trim, no regex)."""
    return F.btrim(c, F.lit(" \t"))


def is_register_key(c: Column) -> Column:
    """True when the value, as it is, is a well-formed key (null -> false)."""
    return F.coalesce(c.rlike(KEY_PATTERN), F.lit(False))


def repairable_key(c: Column) -> Column:
    """True when trimming and upper-casing turns the value into a valid key."""
    return F.coalesce(trim_blanks(c).rlike(KEY_PATTERN_ANY_CASE), F.lit(False))


def normalise_key(c: Column) -> Column:
    """Trimmed, upper-cased key (only meaningful where ``repairable_key`` holds)."""
    return F.upper(trim_blanks(c))


def normalise_type(c: Column) -> Column:
    """Incident type with surrounding spaces removed and upper-cased."""
    return F.upper(F.trim(c))


def is_incident_type(c: Column) -> Column:
    return F.coalesce(normalise_type(c).isin(*INCIDENT_TYPES), F.lit(False))
