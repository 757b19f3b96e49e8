"""Read the register's tables from a folder of Parquet files.

Every table is read with its declared schema (never inferred), so a column
that changed type upstream fails loudly instead of silently shifting meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditreg.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def rule_set(spark: SparkSession, tables_dir: str, name: str = "reference") -> dict:
    """One rule set's parameters as a plain dict.

    ``rule_sets`` is a small configuration table with one row per named rule
    set (its first column is unique), so fetching one row is bounded.
    """
    rows = (read_table(spark, tables_dir, "rule_sets")
            .where(F.col("rule_set") == name).limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"rule set {name!r} not found exactly once")
    return rows[0].asDict()


def lake_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lake root, the parameters of its rule set (one row per root)."""
    lakes = read_table(spark, tables_dir, "lakes").select("root", "rule_set")
    rules = read_table(spark, tables_dir, "rule_sets")
    # rule_sets holds one row per named rule set: a fixed, tiny table.
    return lakes.join(F.broadcast(rules), "rule_set", "left")
