"""The register's lifecycle: watch periods, listings, removals and status.

Rules (all dates are whole days):

* A missed payment (PAIEMENT) opens a watch period (SURVEILLANCE) on its date;
  over-indebtedness (SURENDETTEMENT) lists the client (INSCRIT) at once.
* A watched client is promoted to INSCRIT/PAIEMENT ``payment_delay`` days after
  its latest watch-period start, unless it is already listed.  A newer watch
  period restarts the clock; a same-day listing does not block a promotion.
  At most one promotion per key: once listed, always listed.
* Every listing row of a key whose draw says it radiates gets a removal
  ``radiation_delay`` days later.  Removal never clears a status.
* A lookup on day d sees watch periods and direct listings dated on or before
  d, and promotions dated strictly before d (a promotion is published with the
  day's files, after that day's lookups were answered).

Delays and the radiation decision are pure functions of the key (see
``creditreg.functions.hashing``), so no per-client state table is kept.

All operators here are keyed by ``keys`` (``["cle_bdf"]`` for one register, or
``["root", "cle_bdf"]`` when many lakes are processed together): every window
and aggregate partitions on those columns, and per-key windows only ever see
distinct dates, so their size is bounded by the calendar, not by traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditreg.rules import Rules, with_schedule
from creditreg.schemas import INSCRIT, NON_INSCRIT, PAIEMENT, SURENDETTEMENT, SURVEILLANCE

KEY = ["cle_bdf"]


def client_schedule(keys: DataFrame, rules) -> DataFrame:
    """Per key: payment_delay, draw, will_radiate and radiation_delay (no shuffle)."""
    return with_schedule(keys, rules).select(
        *keys.columns, "payment_delay", "draw", "will_radiate", "radiation_delay")


def open_cases(accepted: DataFrame, keys=KEY) -> DataFrame:
    """Accepted incidents -> inscription-area rows (one per incident, repeats kept)."""
    pay = F.col("type_incident") == PAIEMENT
    return accepted.select(
        "incident_id", *keys,
        F.when(pay, F.lit(SURVEILLANCE)).otherwise(F.lit(INSCRIT)).alias("statut_ficp"),
        "type_incident",
        F.when(pay, F.col("date_incident")).cast("date").alias("date_surveillance"),
        F.when(~pay, F.col("date_incident")).cast("date").alias("date_inscription"),
    )


def surveillance_rows(rows: DataFrame) -> DataFrame:
    """SURVEILLANCE rows with a watch-period start (type ignored)."""
    return rows.where((F.col("statut_ficp") == SURVEILLANCE) & F.col("date_surveillance").isNotNull())


def direct_rows(rows: DataFrame) -> DataFrame:
    """Direct listings: INSCRIT/SURENDETTEMENT rows with a listing date."""
    return rows.where((F.col("statut_ficp") == INSCRIT) & (F.col("type_incident") == SURENDETTEMENT)
                      & F.col("date_inscription").isNotNull())


def promotions(surveillances: DataFrame, directs: DataFrame, keys=KEY, rules=None,
               end=None) -> DataFrame:
    """Closed-form promotions (what running the daily job day by day emits).

    ``surveillances``: keys + date_surveillance (+ rule columns when ``rules``
    is None).  ``directs``: keys + date_inscription.  For each key take its
    distinct watch-period starts s with ``due = s + payment_delay``; s is a
    candidate when the next later start is absent or on/after ``due``.  The
    earliest candidate is promoted on ``due`` unless a direct listing is dated
    strictly before ``due``.  Returns keys, date_surveillance, date_inscription.
    """
    rule_cols = [] if isinstance(rules, Rules) else [
        c for c in ("payment_delay_min", "payment_delay_max", "byte_order") if c in surveillances.columns]
    starts = surveillances.select(*keys, "date_surveillance", *rule_cols).distinct()
    starts = with_schedule(starts, rules, "payment_delay") \
        .withColumn("due", F.date_add("date_surveillance", F.col("payment_delay")))
    w = Window.partitionBy(*keys).orderBy("date_surveillance")
    cands = (starts.withColumn("next_start", F.lead("date_surveillance").over(w))
             .where(F.col("next_start").isNull() | (F.col("next_start") >= F.col("due"))))
    # min / min_by over dates keep fixed-width buffers, so this is a hash aggregate.
    first = cands.groupBy(*keys).agg(F.min("date_surveillance").alias("date_surveillance"),
                                     F.min_by("due", "date_surveillance").alias("due"))
    first_direct = directs.groupBy(*keys).agg(F.min("date_inscription").alias("first_direct"))
    promo = (first.join(first_direct, keys, "left")
             .where(F.col("first_direct").isNull() | (F.col("first_direct") >= F.col("due")))
             .select(*keys, "date_surveillance", F.col("due").alias("date_inscription")))
    if end is not None:
        promo = promo.where(F.col("date_inscription") <= F.lit(end).cast("date"))
    return promo


def promotion_rows(promo: DataFrame, keys=KEY) -> DataFrame:
    return promo.select(*keys, F.lit(INSCRIT).alias("statut_ficp"), F.lit(PAIEMENT).alias("type_incident"),
                        "date_surveillance", "date_inscription")


def radiations(inscriptions: DataFrame, rules=None, keys=KEY) -> DataFrame:
    """A removal for every listing row (repeats kept) of a key that radiates.

    ``inscriptions``: keys + date_inscription + type_incident (+ rule columns).
    Pure projection and filter: no shuffle.
    """
    df = with_schedule(inscriptions, rules, "will_radiate", "radiation_delay")
    return (df.where(F.col("will_radiate"))
            .select(*keys, "date_inscription",
                    F.date_add("date_inscription", F.col("radiation_delay")).alias("date_radiation"),
                    "type_incident"))


# A listing's rank for "the greatest visible listing" - later listing date,
# then direct before promotion, then later watch-period start - packed into
# one order-preserving bigint, so max() runs as a hash aggregate and a cheap
# window function instead of comparing structs.  Days are counted from
# 0001-01-01 (< 2^22 up to year 9999); a missing watch date packs as 0.
_EPOCH = "0001-01-01"
_S_BITS = 1 << 22


def listing_code(i: F.Column, direct, s: F.Column) -> F.Column:
    i_days = F.datediff(i, F.lit(_EPOCH).cast("date")).cast("bigint")
    s_code = F.coalesce(F.datediff(s, F.lit(_EPOCH).cast("date")).cast("bigint") + 1, F.lit(0).cast("bigint"))
    d = direct if isinstance(direct, F.Column) else F.lit(direct)
    return F.when(i.isNotNull(), (i_days * 2 + d.cast("bigint")) * _S_BITS + s_code)


def listing_date(code: F.Column) -> F.Column:
    return F.date_add(F.lit(_EPOCH).cast("date"), F.floor(code / (_S_BITS * 2)).cast("int"))


def listing_watch_date(code: F.Column) -> F.Column:
    s_code = code % _S_BITS
    return F.when(s_code > 0, F.date_add(F.lit(_EPOCH).cast("date"), (s_code - 1).cast("int")))


def status_events(surveillances: DataFrame, directs: DataFrame, promos: DataFrame, keys=KEY,
                  promotion_lag: int = 1) -> DataFrame:
    """Events that change what a lookup sees, one row per key and effective day.

    Columns: keys, eff_date, best (greatest listing visible from eff_date),
    last_surv (latest watch-period start visible from eff_date).  Promotions
    become visible ``promotion_lag`` days after their date.
    """
    null_listing = F.lit(None).cast("bigint")
    no_date = F.lit(None).cast("date")
    ev = (surveillances.select(*keys, F.col("date_surveillance").alias("eff_date"),
                               null_listing.alias("best"), F.col("date_surveillance").alias("last_surv"))
          .unionByName(directs.select(*keys, F.col("date_inscription").alias("eff_date"),
                                      listing_code(F.col("date_inscription"), 1, no_date).alias("best"),
                                      no_date.alias("last_surv")))
          .unionByName(promos.select(*keys, F.date_add("date_inscription", promotion_lag).alias("eff_date"),
                                     listing_code(F.col("date_inscription"), 0, F.col("date_surveillance"))
                                     .alias("best"),
                                     no_date.alias("last_surv"))))
    # Collapse repeats before any per-key window: at most one row per key and day.
    return ev.groupBy(*keys, "eff_date").agg(F.max("best").alias("best"), F.max("last_surv").alias("last_surv"))


def status_columns(best: F.Column, last_surv: F.Column) -> list[F.Column]:
    """Status columns from the best listing code and the latest watch date."""
    return [
        F.when(best.isNotNull(), F.lit(INSCRIT)).when(last_surv.isNotNull(), F.lit(SURVEILLANCE))
        .otherwise(F.lit(NON_INSCRIT)).alias("statut_ficp"),
        F.when(best.isNotNull(), listing_watch_date(best)).otherwise(last_surv).alias("date_surveillance"),
        F.when(best.isNotNull(), listing_date(best)).alias("date_inscription"),
    ]


def status_at_dates(pairs: DataFrame, events: DataFrame, date_col: str = "date_consultation",
                    keys=KEY) -> DataFrame:
    """As-of join: status of each distinct (keys, date) pair from ``status_events``.

    Events and asked dates are unioned and sorted per key (events first on
    the same day); a running max carries the best listing and latest watch
    period forward.  Callers pass *distinct* pairs, so a key looked up
    millions of times costs one row per day it was looked up.
    """
    asked = pairs.select(*keys, F.col(date_col).alias("eff_date"),
                         F.lit(None).cast("bigint").alias("best"),
                         F.lit(None).cast("date").alias("last_surv"), F.lit(1).alias("is_ask"))
    ev = events.select(*keys, "eff_date", "best", "last_surv", F.lit(0).alias("is_ask"))
    w = (Window.partitionBy(*keys).orderBy("eff_date", "is_ask")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run = (ev.unionByName(asked)
           .withColumn("best", F.max("best").over(w))
           .withColumn("last_surv", F.max("last_surv").over(w))
           .where(F.col("is_ask") == 1))
    return run.select(*keys, F.col("eff_date").alias(date_col), *status_columns(F.col("best"), F.col("last_surv")))


def answer_requests(requests: DataFrame, events: DataFrame, keys=KEY, pairs: DataFrame | None = None) -> DataFrame:
    """Answer every request row (repeats kept) by its own date.

    The as-of join runs on distinct (key, date) pairs and the answers are
    joined back on (key, date): a hot key's traffic is never sorted per key.
    ``pairs`` may be given when they are cheaper to get elsewhere (for
    example from the raw feed, before de-duplication).
    """
    if pairs is None:
        pairs = requests.select(*keys, "date_consultation").distinct()
    answers = status_at_dates(pairs, events, "date_consultation", keys)
    return requests.join(answers, [*keys, "date_consultation"], "inner")


def status_snapshot(key_set: DataFrame, surveillances: DataFrame, listings: DataFrame, day,
                    keys=KEY) -> DataFrame:
    """Status of every key on ``day`` with no publication lag.

    ``listings``: keys, date_inscription, date_surveillance, is_direct (0/1).
    Latest listing on or before ``day`` wins over any watch period.
    """
    d = F.lit(day).cast("date")
    best = (listings.where(F.col("date_inscription") <= d)
            .groupBy(*keys).agg(F.max(listing_code(F.col("date_inscription"), F.col("is_direct"),
                                                   F.col("date_surveillance"))).alias("best")))
    last = (surveillances.where(F.col("date_surveillance") <= d)
            .groupBy(*keys).agg(F.max("date_surveillance").alias("last_surv")))
    return (key_set.join(best, keys, "left").join(last, keys, "left")
            .select(*keys, *status_columns(F.col("best"), F.col("last_surv"))))


def derive_register(cases: DataFrame, rules, end=None, keys=KEY) -> dict[str, DataFrame]:
    """All register rows implied by incident cases (``open_cases`` output).

    Returns frames ``surveillances`` (inscription-area SURVEILLANCE rows),
    ``directs`` (INSCRIT/SURENDETTEMENT rows), ``promotions`` (INSCRIT/PAIEMENT
    rows), ``inscriptions`` (directs plus promotions, repeats kept) and
    ``radiations``.  Only promotions depend on ``end`` (none after it);
    radiations are not cut here.
    """
    surv = surveillance_rows(cases)
    directs = direct_rows(cases)
    promo = promotions(surv, directs, keys, rules, end)
    inscriptions = (directs.select(*keys, "date_inscription", "type_incident", "date_surveillance",
                                   F.lit(1).alias("is_direct"))
                    .unionByName(promo.select(*keys, "date_inscription", F.lit(PAIEMENT).alias("type_incident"),
                                              "date_surveillance", F.lit(0).alias("is_direct"))))
    return {
        "surveillances": surv,
        "directs": directs,
        "promotions": promo,
        "inscriptions": inscriptions,
        "radiations": radiations(inscriptions.select(*keys, "date_inscription", "type_incident"), rules, keys),
    }


def lookup_events(reg: dict[str, DataFrame], keys=KEY) -> DataFrame:
    """Status events for answering lookups (promotions visible the next day)."""
    return status_events(reg["surveillances"].select(*keys, "date_surveillance"),
                         reg["directs"].select(*keys, "date_inscription"),
                         reg["promotions"], keys, promotion_lag=1)
