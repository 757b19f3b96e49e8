"""Lookup answers that late incidents have changed since they were given."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditreg.operators import analytics as A
from creditreg.operators import lifecycle as L
from creditreg.session import cut_lineage

ANSWER = {"statut_ficp": "statut", "date_surveillance": "surveillance", "date_inscription": "inscription"}
BEFORE_ALL = "0001-01-01 00:00:00"


def _latest_arrivals(known: DataFrame, asked: DataFrame) -> DataFrame:
    """Per asked (key, day): when the last incident dated on or before that day arrived."""
    by_day = known.groupBy("cle_bdf", F.col("date_incident").alias("date_consultation")).agg(
        F.max("arrived").alias("arrived"))
    upto = Window.partitionBy("cle_bdf").orderBy("date_consultation", "is_asked").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (by_day.withColumn("is_asked", F.lit(False))
            .unionByName(asked.withColumns({"arrived": F.lit(None).cast("timestamp"), "is_asked": F.lit(True)}))
            .withColumn("arrived", F.max("arrived").over(upto))
            .where("is_asked and arrived is not null")
            .select("cle_bdf", "date_consultation", F.col("arrived").alias("settled_at")))


def revised_answers(requests: DataFrame, incidents: DataFrame, rules, asked: DataFrame | None = None) -> DataFrame:
    """Requests whose answer from all incidents differs from the one known when they came in.

    Only an incident dated on or before the asked day can change its answer, so requests that
    came after the last such arrival are left out first.  For the others the register is derived once
    per key and state of knowledge (the last arrival before the request).  Both are bounded by the
    key's distinct incident days, however often the key is looked up.  ``asked`` may give the
    distinct (key, day) pairs of ``requests`` where they are cheaper to get.
    """
    if asked is None:
        asked = requests.select("cle_bdf", "date_consultation").distinct()
    known = cut_lineage(incidents.groupBy("cle_bdf", "type_incident", "date_incident")
                        .agg(F.min("received_at").alias("arrived"), F.min("incident_id").alias("incident_id")))
    # Written out: only then does Spark split the requests of a hot key in the join.
    arrivals = cut_lineage(known.groupBy("cle_bdf").agg(F.collect_set("arrived").alias("arrivals")))
    earlier = F.array_max(F.filter("arrivals", lambda a: a <= F.col("received_at")))
    early = cut_lineage(
        requests.join(_latest_arrivals(known, asked), ["cle_bdf", "date_consultation"])
        .where(F.col("received_at") < F.col("settled_at"))
        .join(arrivals, "cle_bdf")
        .select("request_id", "cle_bdf", "date_consultation",
                F.coalesce(earlier, F.lit(BEFORE_ALL).cast("timestamp")).alias("known_until")))

    version = ["cle_bdf", "known_until"]
    then_known = (early.select(*version).distinct().join(known, "cle_bdf")
                  .where(F.col("arrived") <= F.col("known_until")))
    then_events = L.lookup_events(L.derive_register(L.open_cases(then_known, version), rules, keys=version), version)
    then = L.status_at_dates(early.select(*version, "date_consultation").distinct(), then_events, keys=version)
    now_known = known.join(early.select("cle_bdf").distinct(), "cle_bdf", "left_semi")
    now_events = L.lookup_events(L.derive_register(L.open_cases(now_known), rules))
    now = L.status_at_dates(early.select("cle_bdf", "date_consultation").distinct(), now_events)

    changed = (then.withColumnsRenamed({c: f"{name}_then" for c, name in ANSWER.items()})
               .join(now.withColumnsRenamed({c: f"{name}_now" for c, name in ANSWER.items()}),
                     ["cle_bdf", "date_consultation"])
               .where(" or ".join(f"not ({name}_then <=> {name}_now)" for name in ANSWER.values())))
    return early.join(changed, [*version, "date_consultation"]).select(
        "request_id", "cle_bdf", "date_consultation",
        *(f"{name}_{when}" for when in ("then", "now") for name in ANSWER.values()))


def status_versions(accepted: DataFrame, rules, end) -> DataFrame:
    """Each client's status intervals with the time during which the register held them.

    ``accepted``: accepted incidents with ``received_at``.  An interval is known from the moment an incident brought it
    in until one changes it (``known_to``, null while it stands).  Only the first report of a (client, day,
    type) can change anything, so a client has at most two versions per calendar day, however often it is declared.
    """
    facts = (accepted.groupBy("cle_bdf", "date_incident", "type_incident").agg(F.min("received_at").alias("received_at")))
    facts = cut_lineage(facts)
    in_order = Window.partitionBy("cle_bdf").orderBy("known_at")
    versions = cut_lineage(facts.select("cle_bdf", F.col("received_at").alias("known_at")).distinct()
                           .withColumn("version", F.row_number().over(in_order))
                           .withColumn("next_at", F.lead("known_at").over(in_order)))
    keys = ["cle_bdf", "version"]
    known = (facts.join(versions, "cle_bdf").where("received_at <= known_at")
             .select(F.lit(None).cast("bigint").alias("incident_id"), *keys, "date_incident", "type_incident"))
    register = L.derive_register(cut_lineage(L.open_cases(known, keys)), rules, keys=keys)
    intervals = A.client_status_intervals(register, end, keys)
    same = [c for c in intervals.columns if c != "version"]
    # Consecutive versions that hold the same interval make one stretch of time.
    place = F.row_number().over(Window.partitionBy(*same).orderBy("version"))
    return (intervals.withColumn("stretch", F.col("version") - place).join(versions, keys)
            .groupBy(*same, "stretch").agg(F.min("known_at").alias("known_from"),
                                           F.max_by("next_at", "version").alias("known_to"))
            .select(*same, "known_from", "known_to"))
