"""Intake of the raw incident and lookup-request feeds.

Feeds arrive with resent copies (same id, identical values), keys in the wrong
case or padded with blanks, unknown incident types and missing dates.  Intake
keeps one row per feed id, repairs what can be repaired, and splits accepted
rows from quarantined ones with the first failing check as the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditreg.functions import keys as K
from creditreg.session import cut_lineage

FEED_COLUMNS = {
    "incidents": ["incident_id", "cle_bdf", "date_incident", "type_incident", "received_at"],
    "requests": ["request_id", "cle_bdf", "date_consultation", "received_at"],
}

ACCEPTED = "accepted"
REJECTED = "rejected"
TABLE_OF_STATUS = {ACCEPTED: "accepted", REJECTED: "quarantine"}


def incident_checks(df: DataFrame) -> DataFrame:
    """Add normalised values, ``status`` and ``reason`` to raw incident rows."""
    key_ok = K.repairable_key(F.col("cle_bdf"))
    type_ok = K.is_incident_type(F.col("type_incident"))
    reason = (F.when(~key_ok, F.lit("bad_key"))
              .when(F.col("date_incident").isNull(), F.lit("bad_date"))
              .when(~type_ok, F.lit("bad_type")))
    return (df
            .withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)))
            .withColumn("cle_bdf", F.when(F.col("reason").isNull(), K.normalise_key(F.col("cle_bdf")))
                        .otherwise(F.col("cle_bdf")))
            .withColumn("type_incident", F.when(F.col("reason").isNull(), K.normalise_type(F.col("type_incident")))
                        .otherwise(F.col("type_incident"))))


def incident_intake(incidents: DataFrame) -> DataFrame:
    """One row per distinct incident_id with its validation outcome.

    Resent copies are identical in every column, so de-duplicating whole
    rows keeps exactly one row per id.  It runs as a hash aggregate (partial
    on the map side, so copies in one input split collapse before the
    shuffle); keeping "any row per id" instead would need a sort-based
    aggregate over string buffers.
    """
    once = incidents.select(*FEED_COLUMNS["incidents"]).distinct()
    return (incident_checks(once)
            .select("incident_id", "cle_bdf", "date_incident", "type_incident",
                    "received_at", "status", "reason"))


def accepted_incidents(incidents: DataFrame) -> DataFrame:
    """Accepted incidents: (incident_id, cle_bdf, date_incident, type_incident, received_at)."""
    return (incident_intake(incidents)
            .where(F.col("status") == ACCEPTED)
            .drop("status", "reason"))


def request_checks(df: DataFrame) -> DataFrame:
    key_ok = K.repairable_key(F.col("cle_bdf"))
    reason = (F.when(~key_ok, F.lit("bad_key"))
              .when(F.col("date_consultation").isNull(), F.lit("bad_date")))
    return (df
            .withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)))
            .withColumn("cle_bdf", F.when(F.col("reason").isNull(), K.normalise_key(F.col("cle_bdf")))
                        .otherwise(F.col("cle_bdf"))))


def request_intake(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id with its validation outcome.

    Distinct request ids for the same key and day are separate lookups and all
    stay; only resent copies (same id) collapse.
    """
    once = requests.select(*FEED_COLUMNS["requests"]).distinct()
    return (request_checks(once)
            .select("request_id", "cle_bdf", "date_consultation", "received_at", "status", "reason"))


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests: (request_id, cle_bdf, date_consultation, received_at)."""
    return (request_intake(requests)
            .where(F.col("status") == ACCEPTED)
            .drop("status", "reason"))


def accepted_request_days(requests: DataFrame) -> DataFrame:
    """Distinct (normalised key, day) pairs of accepted requests, from the raw feed.

    Resent copies share key and day, so no per-id de-duplication is needed:
    a distinct on the pair combines map-side and ships one row per pair and
    input split, however many lookups a hot key receives.
    """
    return (request_checks(requests.select("request_id", "cle_bdf", "date_consultation", "received_at"))
            .where(F.col("status") == ACCEPTED).select("cle_bdf", "date_consultation").distinct())


def write_intake(intake: DataFrame, path: str) -> DataFrame:
    """Write accepted and quarantined rows as the tables ``path/accepted`` and ``path/quarantine``.

    Overwrite mode makes a rerun produce the same tables.  Returns the rows of both.
    """
    intake = cut_lineage(intake)
    for status, table in TABLE_OF_STATUS.items():
        intake.where(F.col("status") == status).write.mode("overwrite").parquet(f"{path}/{table}")
    return intake_tables(intake.sparkSession, path)


def intake_tables(spark: SparkSession, path: str) -> DataFrame:
    """Accepted and quarantined rows of the intake tables under ``path``."""
    accepted, quarantine = (spark.read.parquet(f"{path}/{table}") for table in TABLE_OF_STATUS.values())
    return accepted.unionByName(quarantine)


def merge_intake(path: str, intake: DataFrame, key: str) -> None:
    """Add the rows whose ``key`` neither table under ``path`` holds yet.

    New rows become new files; existing ones are not rewritten.  Repeating a merge adds nothing.
    """
    known = intake_tables(intake.sparkSession, path).select(key)
    new = cut_lineage(intake.join(known, key, "left_anti"))
    for status, table in TABLE_OF_STATUS.items():
        new.where(F.col("status") == status).write.mode("append").parquet(f"{path}/{table}")
