"""Comparing lakes by stored hash trees, down to the rows that differ.

A lake's tree has a digest for every file, every month of an area and every area.  Two
lakes are compared from the top: only areas that differ have their months read, only months
that differ their files, and only files that differ are parsed.  Comparing a lake with its copy thus
costs as much as what changed, not as much as the lakes hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditreg.functions.dates import file_name_date
from creditreg.sources.lake import file_records

UNDATED = "undated"


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(F.array_sort(parts), "\n"), 256)


def write_tree(files: DataFrame, path: str) -> None:
    """Store the trees of all roots in ``files`` (a file table) as three tables under the new folder ``path``.

    Files without a date in their name belong to the month ``undated``.  A file given more than once counts
    with the set of its contents.
    """
    spark = files.sparkSession
    month = F.coalesce(F.date_format(file_name_date(F.col("file_name")), "yyyy-MM"), F.lit(UNDATED))
    leaves = (files.select("root", "area", month.alias("month"), "file_name", F.sha2("content", 256).alias("digest"))
              .groupBy("root", "area", "month", "file_name").agg(_digest(F.collect_set("digest")).alias("digest")))
    # Together by month, so that a month is one file of the table.
    leaves.repartition("area", "month").write.partitionBy("area", "month").parquet(f"{path}/files")
    months = (read_level(spark, path, "files").groupBy("root", "area", "month")
              .agg(_digest(F.collect_list(F.concat_ws(" ", "file_name", "digest"))).alias("digest")))
    months.repartition("area").write.partitionBy("area").parquet(f"{path}/months")
    (read_level(spark, path, "months").groupBy("root", "area")
     .agg(_digest(F.collect_list(F.concat_ws(" ", "month", "digest"))).alias("digest")).write.parquet(f"{path}/areas"))


def read_level(spark: SparkSession, path: str, level: str) -> DataFrame:
    """One level of the trees under ``path``: ``areas``, ``months`` or ``files``."""
    columns = {"areas": "", "months": "month string, ", "files": "month string, file_name string, "}[level]
    return spark.read.schema(f"root string, area string, {columns}digest string").parquet(f"{path}/{level}")


def _differing(nodes: DataFrame, keys: list[str], root_a: str, root_b: str) -> DataFrame:
    """Nodes that only one root has, or both with different digests, with their ``status``."""
    of = lambda root: F.max(F.when(F.col("root") == root, F.col("digest")))
    both = nodes.where(F.col("root").isin(root_a, root_b)).groupBy(*keys).agg(of(root_a).alias("a"), of(root_b).alias("b"))
    status = (F.when(F.col("b").isNull(), "only_a").when(F.col("a").isNull(), "only_b")
              .when(F.col("a") != F.col("b"), "different"))
    return both.select(*keys, status.alias("status")).where("status is not null")


def changed_files(spark: SparkSession, path: str, root_a: str, root_b: str) -> DataFrame:
    """``area``, ``month``, ``file_name`` and ``status`` of every file that differs between two roots' trees.

    The driver gets the areas and months that differ (a calendar's worth) and names them as partitions
    to read, so the others are never opened.
    """
    areas = [r.area for r in _differing(read_level(spark, path, "areas"), ["area"], root_a, root_b).collect()]
    months = _differing(read_level(spark, path, "months").where(F.col("area").isin(areas)), ["area", "month"],
                        root_a, root_b).collect()
    changed = F.lit(False)
    for area in areas:
        changed |= (F.col("area") == area) & F.col("month").isin([r.month for r in months if r.area == area])
    return _differing(read_level(spark, path, "files").where(changed), ["area", "month", "file_name"], root_a, root_b)


def changed_rows(files: DataFrame, changed: DataFrame, root_a: str, root_b: str) -> DataFrame:
    """The data rows by which ``changed`` files differ: ``line``, and how often each root's file has it.

    A file whose rows are all the same (another header, other line ends, unreadable) has one row without a line.
    """
    names = ["area", "file_name"]
    contents = (files.where(F.col("root").isin(root_a, root_b)).select("root", *names, "content")
                .join(changed.select(*names), names, "left_semi").distinct())
    count = lambda root: F.count(F.when(F.col("root") == root, 1))
    rows = (file_records(contents).groupBy(*names, "line").agg(count(root_a).alias("n_a"), count(root_b).alias("n_b"))
            .where("n_a <> n_b"))
    return (changed.join(rows, names, "left")
            .select(*names, "status", "line", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_a", "n_b"))))
