"""Catching up an existing lake folder after days without a run.

The missed days are computed together: the lake's history is read once, however many
days are missing, and gives the same files as the daily job run on each of them in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditreg.operators import lifecycle as L
from creditreg.plans.daily import first_root, root_rules
from creditreg.rules import Rules, with_schedule
from creditreg.schemas import INSCRIT, PAIEMENT, SURENDETTEMENT, SURVEILLANCE
from creditreg.session import cut_lineage
from creditreg.sources import intake as I
from creditreg.sources import lake as LK
from creditreg.sources import writer as W
from creditreg.sources.tables import read_table

COLUMNS = ("area string, file_date date, cle_bdf string, statut_ficp string, type_incident string, "
           "date_consultation date, date_surveillance date, date_inscription date, date_radiation date")


def missed_days(history: DataFrame, rules: Rules, incidents: DataFrame, requests: DataFrame, first, last) -> DataFrame:
    """Register rows (area-tagged) that the daily job would write on each day of first..last, in order.

    ``history``: typed inscription rows of all files in the lake, with their ``file_date``; a file counts from
    the day after its date on, so one dated inside the range (a copy under another name) joins in late.
    ``incidents`` and ``requests``: accepted feed rows dated first..last.  A promotion or removal that fell
    due before ``first`` was missed for good.
    """
    first, last = F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")
    cases = cut_lineage(L.open_cases(incidents).drop("incident_id"))
    opened = F.coalesce("date_surveillance", "date_inscription")
    columns = ["cle_bdf", "statut_ficp", "type_incident", "date_surveillance", "date_inscription"]
    # Rows by the first run that finds them in a file; lookups see the day's own cases at once.
    known = (history.select(*columns, F.greatest(F.date_add("file_date", 1), first).alias("found"))
             .withColumn("asked_from", F.col("found"))
             .unionByName(cases.select(*columns, F.date_add(opened, 1).alias("found"), opened.alias("asked_from")))
             .where("cle_bdf is not null and found <= date'9999-12-31'"))
    watches = known.where((F.col("statut_ficp") == SURVEILLANCE) & F.col("date_surveillance").isNotNull())
    listings = known.where((F.col("statut_ficp") == INSCRIT) & F.col("date_inscription").isNotNull())

    by_run = Window.partitionBy("cle_bdf").orderBy("found")
    latest = (watches.groupBy("cle_bdf", "found").agg(F.max("date_surveillance").alias("watch"))
              .select("cle_bdf", "found", F.lead("found").over(by_run).alias("until"),
                      F.max("watch").over(by_run.rowsBetween(Window.unboundedPreceding, 0)).alias("date_surveillance")))
    due = (with_schedule(latest, rules, "payment_delay")
           .withColumn("due", F.date_add("date_surveillance", F.col("payment_delay")))
           .where((F.col("due") >= F.col("found")) & (F.col("due") <= last)
                  & (F.col("until").isNull() | (F.col("due") < F.col("until"))))
           .groupBy("cle_bdf").agg(F.min("due").alias("due"), F.min_by("date_surveillance", "due").alias("date_surveillance")))
    listed = listings.groupBy("cle_bdf").agg(F.min(F.greatest("found", "date_inscription")).alias("listed_from"))
    promotions = cut_lineage(due.join(listed, "cle_bdf", "left")
                             .where(F.col("listed_from").isNull() | (F.col("listed_from") > F.col("due")))
                             .select("cle_bdf", F.lit(INSCRIT).alias("statut_ficp"), F.lit(PAIEMENT).alias("type_incident"),
                                     "date_surveillance", F.col("due").alias("date_inscription"),
                                     F.date_add("due", 1).alias("found"), F.date_add("due", 1).alias("asked_from")))
    listings = listings.unionByName(promotions)
    removals = (with_schedule(listings, rules, "will_radiate", "radiation_delay")
                .withColumn("date_radiation", F.date_add("date_inscription", F.col("radiation_delay")))
                .where(F.col("will_radiate") & (F.col("date_radiation") > F.col("date_inscription"))
                       & (F.col("date_radiation") >= F.col("found")) & (F.col("date_radiation") <= last))
                .select("cle_bdf", "type_incident", "date_inscription", "date_radiation"))

    direct = F.coalesce((F.col("type_incident") == SURENDETTEMENT).cast("int"), F.lit(0))
    events = (watches.select("cle_bdf", F.greatest("asked_from", "date_surveillance").alias("eff_date"),
                             F.lit(None).cast("bigint").alias("best"), F.col("date_surveillance").alias("last_surv"))
              .unionByName(listings.select(
                  "cle_bdf", F.greatest("asked_from", "date_inscription").alias("eff_date"),
                  L.listing_code(F.col("date_inscription"), direct, F.col("date_surveillance")).alias("best"),
                  F.lit(None).cast("date").alias("last_surv")))
              .groupBy("cle_bdf", "eff_date").agg(F.max("best").alias("best"), F.max("last_surv").alias("last_surv")))
    answers = L.answer_requests(requests.select("cle_bdf", "date_consultation"), events)

    parts = [cases.withColumn("area", F.lit("inscription")),
             promotions.drop("found", "asked_from").withColumn("area", F.lit("inscription")),
             removals.withColumn("area", F.lit("radiation")), answers.withColumn("area", F.lit("consultation"))]
    empty = history.sparkSession.createDataFrame([], COLUMNS).drop("file_date")
    for part in parts:
        empty = empty.unionByName(part, allowMissingColumns=True)
    return empty


def last_published_day(files: DataFrame) -> dt.date | None:
    """The latest day for which an area has a file of the exact name ``YYYY-MM-DD.csv``."""
    day = F.when(F.col("file_name").rlike(r"\A\d{4}-\d{2}-\d{2}\.csv\z"),
                 F.try_to_date(F.substring("file_name", 1, 10), "yyyy-MM-dd"))
    return files.agg(F.max(day)).first()[0]


def catch_up(spark: SparkSession, lake_path: str, rules: Rules, incidents: DataFrame, requests: DataFrame, end) -> DataFrame:
    """Publish every day after the last one in ``lake_path`` up to ``end``; return the rows written.

    ``incidents`` and ``requests`` are accepted feed rows.  Files that are there keep their bytes, and
    gaps before the last day stay.  A publication that was stopped half-way is completed first; its
    days then count as published.  A lake without any dated file has no day to go on from, and stays as it is.
    """
    W.complete_interrupted(spark, lake_path)
    files = LK.list_lake_folder(spark, lake_path, "lake")
    last = last_published_day(files)
    end = dt.date.fromisoformat(str(end))
    if last is None or last >= end:
        return spark.createDataFrame([], COLUMNS)
    first = last + dt.timedelta(days=1)
    history = cut_lineage(LK.load_area_rows(files, "inscription", before=end))
    rows = cut_lineage(missed_days(history, rules, incidents.where(F.col("date_incident").between(first, end)),
                                   requests.where(F.col("date_consultation").between(first, end)), first, end))
    W.publish_days(spark, rows, lake_path, first, end)
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    return rows.withColumn("file_date", W.row_day()).select(*names)


def catch_up_lake(spark: SparkSession, tables_dir: str, lake_path: str, root: str | None = None, end="2025-06-30"):
    """Continue the lake folder of ``root`` (by default the first by name) from the feeds in ``tables_dir``."""
    rules = root_rules(spark, tables_dir, root or first_root(spark, tables_dir))
    return catch_up(spark, lake_path, rules, I.accepted_incidents(read_table(spark, tables_dir, "incidents")),
                    I.accepted_requests(read_table(spark, tables_dir, "requests")), end)
