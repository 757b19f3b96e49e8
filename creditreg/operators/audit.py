"""Structural audit of lakes: names, readability, headers, widths, gaps, copies.

Inputs are file tables (one row per file with its bytes, see
``creditreg.sources.lake``).  Per-file checks are projections over the file
row (higher-order functions over its lines, no explode or shuffle); checks
across files group by (root, area) or (root, md5), whose groups are bounded
by the number of files of a lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditreg.functions import csvtext as C
from creditreg.functions.dates import file_name_date
from creditreg.schemas import AREAS
from creditreg.sources.lake import dated_files, file_inventory

PREVIEW_DAYS = 20


def expected_headers(area_columns: DataFrame) -> DataFrame:
    """Per area: expected column names in order, and the width."""
    return (area_columns.dropDuplicates(["area", "position"])
            .groupBy("area")
            .agg(F.array_sort(F.collect_list(F.struct("position", "column_name"))).alias("cols"))
            .select("area", F.transform("cols", lambda c: c["column_name"]).alias("expected"),
                    F.size("cols").alias("width")))


def missing_areas(lakes: DataFrame, files: DataFrame) -> DataFrame:
    """(root, area) of every known root with no file at all in that area."""
    want = lakes.select("root", F.explode(F.array(*[F.lit(a) for a in AREAS])).alias("area"))
    have = files.select("root", "area").distinct()
    return want.join(have, ["root", "area"], "left_anti")


def bad_filenames(files: DataFrame) -> DataFrame:
    """'*.csv' files whose first 10 characters are not a real yyyy-MM-dd date."""
    return (files.where(F.col("file_name").endswith(".csv") & file_name_date(F.col("file_name")).isNull())
            .select("root", "area", "file_name"))


def unreadable_files(files: DataFrame) -> DataFrame:
    """Dated files that are empty or not valid UTF-8."""
    return (dated_files(files).where(~F.col("readable"))
            .select("root", "area", "file_name",
                    F.when(F.col("size_bytes") == 0, F.lit("empty")).otherwise(F.lit("invalid_utf8"))
                    .alias("reason")))


def header_mismatches(files: DataFrame, area_columns: DataFrame) -> DataFrame:
    """Readable dated files whose first line differs from the area's columns."""
    df = dated_files(files).where(F.col("readable"))
    # area_columns is the fixed layout table (one row per area and position).
    exp = F.broadcast(expected_headers(area_columns))
    first = F.try_element_at("lines", F.lit(1))
    return (df.join(exp, "area", "left")
            .where(F.col("expected").isNull() | ~(C.csv_fields(first) == F.col("expected")))
            .select("root", "area", "file_name", first.alias("header")))


def bad_width_rows(files: DataFrame, area_columns: DataFrame) -> DataFrame:
    """Per readable dated file, data records whose field count is not the area's width."""
    df = dated_files(files).where(F.col("readable"))
    exp = F.broadcast(expected_headers(area_columns))
    data = F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))
    bad = F.size(F.filter(data, lambda ln: F.size(C.raw_fields(ln)) != F.col("width")))
    return (df.join(exp, "area", "left")
            .select("root", "area", "file_name", bad.cast("bigint").alias("bad_rows"))
            .where(F.col("bad_rows") > 0))


def duplicate_dates(inventory: DataFrame) -> DataFrame:
    return (inventory.groupBy("root", "area", "file_date")
            .agg(F.count("*").alias("n_files"), F.array_sort(F.collect_list("file_name")).alias("file_names"))
            .where(F.col("n_files") > 1))


def missing_days(inventory: DataFrame) -> DataFrame:
    """Per (root, area): days with no inventory file between the first and last file."""
    g = (inventory.groupBy("root", "area")
         .agg(F.min("file_date").alias("first_date"), F.max("file_date").alias("last_date"),
              F.collect_set("file_date").alias("present")))
    missing = F.array_sort(F.array_except(F.sequence("first_date", "last_date"), F.col("present")))
    return (g.withColumn("missing", missing)
            .where(F.size("missing") > 0)
            .select("root", "area", "first_date", "last_date", F.size("missing").cast("bigint").alias("n_missing"),
                    F.slice("missing", 1, PREVIEW_DAYS).alias("preview")))


def duplicate_content(inventory: DataFrame) -> DataFrame:
    """Groups of files with identical bytes within a root (reported, never a failure)."""
    return (inventory.groupBy("root", "md5")
            .agg(F.count("*").alias("n_files"), F.bool_and("is_empty").alias("header_only"),
                 F.array_sort(F.collect_list(F.concat_ws("/", "area", "file_name"))).alias("files"))
            .where(F.col("n_files") > 1))


def lake_summary(inventory: DataFrame, roots: DataFrame) -> DataFrame:
    """Per root: a row per area with files, plus a total row (area null)."""
    per_area = inventory.groupBy("root", "area").agg(
        F.count("*").alias("n_files"), F.sum("data_rows").alias("n_rows"),
        F.min("file_date").alias("first_date"), F.max("file_date").alias("last_date"))
    totals = per_area.groupBy("root").agg(
        F.sum("n_files").alias("n_files"), F.sum("n_rows").alias("n_rows"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    totals = (roots.select("root").distinct().join(totals, "root", "left")
              .select("root", F.lit(None).cast("string").alias("area"),
                      F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                      F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "first_date", "last_date"))
    return per_area.select("root", "area", F.col("n_files").cast("bigint"), F.col("n_rows").cast("bigint"),
                           "first_date", "last_date").unionByName(totals)


def per_file_findings(files: DataFrame, area_columns: DataFrame) -> DataFrame:
    """Findings that depend on one file only: name, readability, header, widths."""
    parts = [
        bad_filenames(files).select("root", F.lit("bad_filename").alias("check"), "area", "file_name",
                                    F.lit("file name does not start with a date").alias("detail")),
        unreadable_files(files).select("root", F.lit("unreadable").alias("check"), "area", "file_name",
                                       F.concat(F.lit("cannot read file: "), F.col("reason")).alias("detail")),
        header_mismatches(files, area_columns).select(
            "root", F.lit("header_mismatch").alias("check"), "area", "file_name",
            F.concat(F.lit("header is "), F.col("header")).alias("detail")),
        bad_width_rows(files, area_columns).select(
            "root", F.lit("bad_width").alias("check"), "area", "file_name",
            F.concat(F.col("bad_rows").cast("string"), F.lit(" row(s) with wrong column count")).alias("detail")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def multi_file_findings(lakes: DataFrame, presence: DataFrame, inventory: DataFrame) -> DataFrame:
    """Findings across files: missing areas, duplicate dates, missing days.

    ``presence``: (root, area) pairs with at least one file of any name.
    """
    null_name = F.lit(None).cast("string")
    want = lakes.select("root", F.explode(F.array(*[F.lit(a) for a in AREAS])).alias("area"))
    missing = want.join(presence.select("root", "area").distinct(), ["root", "area"], "left_anti")
    return (missing.select("root", F.lit("missing_area").alias("check"), "area", null_name.alias("file_name"),
                           F.concat(F.lit("missing folder "), F.col("area")).alias("detail"))
            .unionByName(duplicate_dates(inventory).select(
                "root", F.lit("duplicate_date").alias("check"), "area", null_name.alias("file_name"),
                F.concat(F.lit("files for "), F.col("file_date").cast("string"), F.lit(": "),
                         F.array_join("file_names", ", ")).alias("detail")))
            .unionByName(missing_days(inventory).select(
                "root", F.lit("missing_days").alias("check"), "area", null_name.alias("file_name"),
                F.concat(F.col("n_missing").cast("string"), F.lit(" missing day(s) between "),
                         F.col("first_date").cast("string"), F.lit(" and "), F.col("last_date").cast("string"),
                         F.lit(": "), F.array_join(F.transform("preview", lambda d: d.cast("string")), ", "))
                .alias("detail"))))


def lake_audit(lakes: DataFrame, files: DataFrame, area_columns: DataFrame) -> DataFrame:
    """Every structural problem as (root, check, area, file_name, detail)."""
    return per_file_findings(files, area_columns).unionByName(
        multi_file_findings(lakes, files.select("root", "area"), file_inventory(files)))


def audit_verdicts(lakes: DataFrame, problems: DataFrame) -> DataFrame:
    """Per root: number of problems and pass/fail (duplicate content never fails)."""
    n = problems.groupBy("root").agg(F.count("*").alias("n_problems"))
    return (lakes.select("root").join(n, "root", "left")
            .select("root", F.coalesce("n_problems", F.lit(0)).alias("n_problems"))
            .withColumn("verdict", F.when(F.col("n_problems") == 0, F.lit("pass")).otherwise(F.lit("fail"))))
