"""Business-rule checks over published lake rows.

Every check returns *all* violating rows (never just the first), compared
within a root, case-sensitive, over the whole lake with no date cut-off.
Inputs are typed lake rows from ``load_area_rows`` (lenient).  Checks are
equi semi/anti joins on (root, cle_bdf) - plus a date-interval condition for
the payment delay - so they shuffle only on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditreg.schemas import AREA_COLUMNS, INSCRIT, PAIEMENT, SURVEILLANCE

RK = ["root", "cle_bdf"]
INS_OUT = ["root", "file_name", "cle_bdf", "statut_ficp", "type_incident", "date_surveillance", "date_inscription"]
RAD_OUT = ["root", "file_name", "cle_bdf", "date_inscription", "date_radiation", "type_incident"]
CONS_OUT = ["root", "file_name", "cle_bdf", "date_consultation", "statut_ficp", "date_surveillance",
            "date_inscription"]

RULES = ["payment_without_surveillance", "payment_delay_violations", "surveillance_type_violations",
         "radiation_order_violations", "orphan_radiations", "radiation_date_mismatches",
         "consultation_future_dates", "consultation_status_violations", "malformed_date"]


def _payment_listings(ins: DataFrame) -> DataFrame:
    return ins.where((F.col("statut_ficp") == INSCRIT) & (F.col("type_incident") == PAIEMENT))


def payment_without_surveillance(ins: DataFrame) -> DataFrame:
    watched = ins.where(F.col("statut_ficp") == SURVEILLANCE).select(*RK)
    return _payment_listings(ins).join(watched, RK, "left_anti").select(*INS_OUT)


def payment_delay_violations(ins: DataFrame, delay_min: int = 31, delay_max: int = 37) -> DataFrame:
    """Payment listings whose key has watch periods, none delay_min..delay_max days before."""
    watch = (ins.where((F.col("statut_ficp") == SURVEILLANCE) & F.col("date_surveillance").isNotNull())
             .select(*RK, F.col("date_surveillance").alias("s")).distinct())
    listings = _payment_listings(ins).where(F.col("date_inscription").isNotNull())
    has_watch = listings.join(watch.select(*RK).distinct(), RK, "left_semi")
    in_window = ((has_watch["root"] == watch["root"]) & (has_watch["cle_bdf"] == watch["cle_bdf"])
                 & F.datediff(has_watch["date_inscription"], watch["s"]).between(delay_min, delay_max))
    return has_watch.join(watch, in_window, "left_anti").select(*INS_OUT)


def surveillance_type_violations(ins: DataFrame) -> DataFrame:
    return (ins.where((F.col("statut_ficp") == SURVEILLANCE) & ~F.col("type_incident").eqNullSafe(PAIEMENT))
            .select(*INS_OUT))


def radiation_order_violations(rad: DataFrame) -> DataFrame:
    return rad.where(F.col("date_radiation") <= F.col("date_inscription")).select(*RAD_OUT)


def orphan_radiations(rad: DataFrame, ins: DataFrame) -> DataFrame:
    listed = ins.where(F.col("statut_ficp") == INSCRIT).select(*RK)
    return rad.join(listed, RK, "left_anti").select(*RAD_OUT)


def radiation_date_mismatches(rad: DataFrame, ins: DataFrame) -> DataFrame:
    listed = ins.where(F.col("statut_ficp") == INSCRIT)
    dates = listed.select(*RK, "date_inscription").where(F.col("date_inscription").isNotNull()).distinct()
    return (rad.join(listed.select(*RK).distinct(), RK, "left_semi")
            .join(dates, [*RK, "date_inscription"], "left_anti").select(*RAD_OUT))


def consultation_future_dates(cons: DataFrame) -> DataFrame:
    d = F.col("date_consultation")
    later = ((F.col("date_surveillance").isNotNull() & (F.col("date_surveillance") > d))
             | (F.col("date_inscription").isNotNull() & (F.col("date_inscription") > d)))
    return cons.where(F.coalesce(later, F.lit(False))).select(*CONS_OUT)


def consultation_status_violations(cons: DataFrame) -> DataFrame:
    s = F.col("statut_ficp")
    bad = (((s == SURVEILLANCE) & (F.col("date_surveillance").isNull() | F.col("date_inscription").isNotNull()))
           | ((s == INSCRIT) & F.col("date_inscription").isNull()))
    return cons.where(F.coalesce(bad, F.lit(False))).select(*CONS_OUT)


def malformed_dates(records: DataFrame) -> DataFrame:
    """Rows of the right width whose needed dates are empty or unparseable.

    ``records`` are raw records (``file_records``) of all areas.  Needed:
    inscription - date_surveillance of SURVEILLANCE rows, date_inscription of
    INSCRIT rows; radiation - both dates; consultation - date_consultation,
    and the other two when non-empty.
    """
    def raw(area, name):
        return F.try_element_at("fields", F.lit(AREA_COLUMNS[area].index(name)) + 1)

    def bad(area, name, required=True):
        v = raw(area, name)
        unparseable = (v != F.lit("")) & F.try_to_date(v, "yyyy-M-d").isNull()
        return (v == F.lit("")) | unparseable if required else unparseable

    a = F.col("area")
    ins_bad = ((raw("inscription", "statut_ficp") == SURVEILLANCE) & bad("inscription", "date_surveillance")) | \
              ((raw("inscription", "statut_ficp") == INSCRIT) & bad("inscription", "date_inscription"))
    rad_bad = bad("radiation", "date_inscription") | bad("radiation", "date_radiation")
    cons_bad = (bad("consultation", "date_consultation") | bad("consultation", "date_surveillance", False)
                | bad("consultation", "date_inscription", False))
    width = (F.when(a == "inscription", len(AREA_COLUMNS["inscription"]))
             .when(a == "radiation", len(AREA_COLUMNS["radiation"]))
             .when(a == "consultation", len(AREA_COLUMNS["consultation"])))
    cond = (F.when(a == "inscription", ins_bad).when(a == "radiation", rad_bad)
            .when(a == "consultation", cons_bad).otherwise(F.lit(False)))
    return (records.where((F.col("line") != F.lit("")) & (F.size("fields") == width) & F.coalesce(cond, F.lit(False)))
            .select(F.lit("malformed_date").alias("rule"), "root", "area", "file_name",
                    F.try_element_at("fields", F.lit(1)).alias("cle_bdf")))


def coherence_violations(ins: DataFrame, rad: DataFrame, cons: DataFrame, records: DataFrame) -> DataFrame:
    """All violations as (rule, root, area, file_name, cle_bdf), repeats kept."""
    def tag(df, rule, area):
        return df.select(F.lit(rule).alias("rule"), "root", F.lit(area).alias("area"), "file_name", "cle_bdf")
    parts = [
        tag(payment_without_surveillance(ins), "payment_without_surveillance", "inscription"),
        tag(payment_delay_violations(ins), "payment_delay_violations", "inscription"),
        tag(surveillance_type_violations(ins), "surveillance_type_violations", "inscription"),
        tag(radiation_order_violations(rad), "radiation_order_violations", "radiation"),
        tag(orphan_radiations(rad, ins), "orphan_radiations", "radiation"),
        tag(radiation_date_mismatches(rad, ins), "radiation_date_mismatches", "radiation"),
        tag(consultation_future_dates(cons), "consultation_future_dates", "consultation"),
        tag(consultation_status_violations(cons), "consultation_status_violations", "consultation"),
        malformed_dates(records),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def coherence_counts(violations: DataFrame, roots: DataFrame) -> DataFrame:
    """Violations per (rule, root), zeros included."""
    grid = roots.select("root").distinct().select(
        "root", F.explode(F.array(*[F.lit(r) for r in RULES])).alias("rule"))
    n = violations.groupBy("rule", "root").agg(F.count("*").alias("n"))
    return grid.join(n, ["rule", "root"], "left").select(
        "rule", "root", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


