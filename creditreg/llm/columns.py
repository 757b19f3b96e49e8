"""Column expressions shared by the operators that run on built-in functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def unused_prefix(columns: list[str]) -> str:
    """Underscores that no name in ``columns`` starts with, for helper columns beside them."""
    return "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in columns), default=0))


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character unchanged (``lower`` alone also changes É)."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
