"""Date parsing for file names and row values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name_date(file_name: Column) -> Column:
    """Date of a daily file: its first 10 characters as a real yyyy-MM-dd date.

    Null for names that are not '*.csv' (case-sensitive) or whose prefix is not
    a real calendar date (e.g. 'notes.csv', '2025-02-30.csv').
    """
    return F.when(
        file_name.endswith(".csv"),
        F.try_to_date(F.substring(file_name, 1, 10), "yyyy-MM-dd"),
    )


def row_date(text: Column) -> Column:
    """Parse a row value written year-month-day with 1- or 2-digit month and day."""
    return F.try_to_date(text, "yyyy-M-d")
