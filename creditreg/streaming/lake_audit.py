"""Audit lake files as they land.

The file table is read as a stream.  Per-file findings (name, readability,
header, widths) and each file's inventory row are computed once per file in
its micro-batch and stored under the batch id.  Findings across files
(missing areas, duplicate dates, missing days) are recomputed from the stored
inventory, so a gap later filled disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from creditreg.operators import audit as AU
from creditreg.schemas import LAKE_FILES_SCHEMA
from creditreg.sources.lake import FILE_TABLE_COLUMNS, file_inventory
from creditreg.streaming.common import feed_stream, read_batches, run_available, write_batch

FINDING_SCHEMA = "root string, check string, area string, file_name string, detail string"
INVENTORY_SCHEMA = ("root string, area string, file_name string, file_date date, data_rows bigint, md5 string, "
                    "is_empty boolean, size_bytes bigint")


def _audit_batch(spark, state_root: str, area_columns: DataFrame, batch: DataFrame, batch_id: int) -> None:
    files = batch.select(*FILE_TABLE_COLUMNS)
    write_batch(AU.per_file_findings(files, area_columns), f"{state_root}/findings", batch_id)
    write_batch(file_inventory(files), f"{state_root}/inventory", batch_id)
    write_batch(files.select("root", "area").distinct(), f"{state_root}/presence", batch_id)


def lake_audit_view(spark: SparkSession, state_root: str, lakes: DataFrame) -> DataFrame:
    findings = read_batches(spark, f"{state_root}/findings", FINDING_SCHEMA).drop("batch_id")
    inventory = read_batches(spark, f"{state_root}/inventory", INVENTORY_SCHEMA).drop("batch_id")
    presence = read_batches(spark, f"{state_root}/presence", "root string, area string").drop("batch_id")
    return findings.unionByName(AU.multi_file_findings(lakes, presence, inventory))


def stream_lake_audit(spark: SparkSession, files_path: str, state_root: str, lakes: DataFrame,
                      area_columns: DataFrame, files_per_batch: int | None = 1) -> DataFrame:
    """Audit every available file of the stream; return the current problem list."""
    q = (feed_stream(spark, files_path, LAKE_FILES_SCHEMA, files_per_batch).writeStream
         .foreachBatch(lambda df, bid: _audit_batch(spark, state_root, area_columns, df, bid))
         .option("checkpointLocation", f"{state_root}/checkpoints/audit")
         .trigger(availableNow=True).start())
    run_available(q)
    return lake_audit_view(spark, state_root, lakes)


