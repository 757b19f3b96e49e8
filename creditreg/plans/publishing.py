"""Jobs that publish register days as files."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditreg.plans.register import DEFAULT_END, DEFAULT_START, Feeds, backfill_rows
from creditreg.session import cut_lineage, new_work_dir
from creditreg.sources import writer as W
from creditreg.sources.tables import read_table


def write_area_files(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, lake_path: str | None = None):
    """Write backfill rows of start..end as one file per area and day; describe each file."""
    rows = cut_lineage(backfill_rows(Feeds(spark, tables_dir), start, end))
    target = lake_path or new_work_dir(spark, "files")
    W.publish_days(spark, rows, target, start, end, overwrite=True)
    return W.written_files(rows, spark, start, end)


def publish_days(spark, tables_dir, root: str | None = None, start=DEFAULT_START, end=DEFAULT_END,
                 overwrite: bool = False, lake_path: str | None = None):
    """Publish backfill rows of start..end into a lake whose listing is the lake_files rows of ``root``.

    A day's file for an area exists when the listing has exactly
    'YYYY-MM-DD.csv' in that area.  With ``lake_path`` the files already in that folder
    count instead, and the new ones are written there.
    """
    rows = backfill_rows(Feeds(spark, tables_dir), start, end)
    if lake_path:
        return W.publish_days(spark, rows, lake_path, start, end, overwrite)
    lakes = read_table(spark, tables_dir, "lakes")
    if root is None:
        # One name from the lakes table, fetched with a bounded limit.
        root = lakes.select("root").orderBy("root").limit(1).collect()[0]["root"]
    listing = (read_table(spark, tables_dir, "lake_files")
               .where((F.col("root") == root) & F.col("file_name").rlike(r"^\d{4}-\d{2}-\d{2}\.csv$"))
               .select("area", F.substring("file_name", 1, 10).alias("day")).distinct()
               .where(F.col("day").between(str(start), str(end)))
               .groupBy("day").agg(F.count("*").alias("n")))
    # At most one row per day of the range.
    existing = {r["day"]: int(r["n"]) for r in listing.collect()}
    return W.publish_days(spark, rows, new_work_dir(spark, "publish"), start, end, overwrite, existing=existing)
