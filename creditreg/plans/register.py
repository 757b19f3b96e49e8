"""Jobs over the incident and request feeds.

Each job takes ``(spark, tables_dir, **parameters)``, reads the feed tables
with their declared schemas, runs intake (resent copies collapsed, keys and
types validated) and derives the register with the lifecycle operators.
Defaults: rule set 'reference', range 2025-01-01..2025-06-30, snapshot day
2025-03-15.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditreg.operators import analytics as A
from creditreg.operators import feed_quality as FQ
from creditreg.operators import lifecycle as L
from creditreg.operators import revisions as RV
from creditreg.operators import traffic as TR
from creditreg.rules import Rules
from creditreg.session import cut_lineage, new_work_dir
from creditreg.sources import intake as I
from creditreg.sources.tables import read_table, rule_set

DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-06-30"
DEFAULT_DAY = "2025-03-15"
DEFAULT_RULE_SET = "reference"


class Feeds:
    """Accepted feed rows and the rule set of one register."""

    def __init__(self, spark: SparkSession, tables_dir: str, rules_name: str = DEFAULT_RULE_SET,
                 byte_order: str | None = None):
        self.spark = spark
        self.incidents_raw = read_table(spark, tables_dir, "incidents")
        self.requests_raw = read_table(spark, tables_dir, "requests")
        self.rules = Rules.from_mapping(rule_set(spark, tables_dir, rules_name), byte_order)
        self._incidents = None

    @property
    def incidents(self) -> DataFrame:
        """Accepted incidents, materialised once per job.

        The register derives five or six branches from them (watch periods,
        listings, promotions, removals, keys); without the checkpoint each
        branch would repeat the de-duplication shuffle, since different
        filters are pushed below it and the exchanges are no longer identical.
        """
        if self._incidents is None:
            self._incidents = cut_lineage(I.accepted_incidents(self.incidents_raw))
        return self._incidents

    @property
    def requests(self) -> DataFrame:
        """Accepted requests, one row per request id (the largest table: never materialised)."""
        return I.accepted_requests(self.requests_raw)

    def request_days(self) -> DataFrame:
        """Distinct (key, day) pairs of accepted requests, straight from the raw feed."""
        return I.accepted_request_days(self.requests_raw)

    def cases(self, up_to=None) -> DataFrame:
        inc = self.incidents
        if up_to is not None:
            inc = inc.where(F.col("date_incident") <= F.lit(up_to).cast("date"))
        return L.open_cases(inc)

    def register(self, end=None, up_to=None) -> dict[str, DataFrame]:
        return L.derive_register(self.cases(up_to), self.rules, end)

    def keys(self) -> DataFrame:
        """Keys of accepted rows, straight from the raw feeds: copies share their key."""
        incidents, requests = I.incident_checks(self.incidents_raw), I.request_checks(self.requests_raw)
        return (incidents.where(F.col("status") == I.ACCEPTED).select("cle_bdf")
                .unionByName(requests.where(F.col("status") == I.ACCEPTED).select("cle_bdf"))
                .distinct())


# ---- intake and feed quality -------------------------------------------------

def incident_intake(spark, tables_dir, table_path: str | None = None):
    """Write the accepted and quarantined incidents as tables under ``table_path``; return both."""
    return I.write_intake(I.incident_intake(read_table(spark, tables_dir, "incidents")),
                          table_path or new_work_dir(spark, "incidents"))


def request_intake(spark, tables_dir, table_path: str | None = None):
    """Write the accepted and quarantined requests as tables under ``table_path``; return both."""
    return I.write_intake(I.request_intake(read_table(spark, tables_dir, "requests")),
                          table_path or new_work_dir(spark, "requests"))


def key_format_violations(spark, tables_dir):
    return TR.key_format_violations(read_table(spark, tables_dir, "incidents"),
                                    read_table(spark, tables_dir, "requests"))


def duplicate_incidents(spark, tables_dir):
    return TR.duplicate_incidents(I.accepted_incidents(read_table(spark, tables_dir, "incidents")))


def late_incident_report(spark, tables_dir):
    return TR.late_incident_report(I.accepted_incidents(read_table(spark, tables_dir, "incidents")))


def declarant_report(spark, tables_dir):
    """What each declaring institution sent, and how much of it was rejected, late or sent twice."""
    return FQ.declarant_report(read_table(spark, tables_dir, "incidents"))


def quarantine_key_matches(spark, tables_dir):
    """The client probably meant by each feed row that was rejected for its key."""
    return FQ.quarantine_key_matches(read_table(spark, tables_dir, "incidents"),
                                     read_table(spark, tables_dir, "requests"))


# ---- schedule ------------------------------------------------------------------

def client_schedule(spark, tables_dir, byte_order: str = "big"):
    feeds = Feeds(spark, tables_dir, byte_order=byte_order)
    return L.client_schedule(feeds.keys(), feeds.rules)


def byte_order_differences(spark, tables_dir):
    """Keys whose schedule differs between big- and little-endian digest reading."""
    feeds = Feeds(spark, tables_dir)
    cols = ("payment_delay", "will_radiate", "radiation_delay")
    both = feeds.keys()
    for order in ("big", "little"):
        schedule = L.client_schedule(both, Rules(**{**feeds.rules.__dict__, "byte_order": order}))
        both = schedule.drop("draw").withColumnsRenamed({c: f"{c}_{order}" for c in cols})
    # A filter on plain columns would move below the distinct and hash the key of every feed row; one on
    # generated columns stays here, where each key comes once.
    both = both.select(F.inline(F.array(F.struct("cle_bdf", *[f"{c}_{order}" for c in cols for order in ("big", "little")]))))
    diff = F.lit(False)
    for c in cols:
        diff = diff | (F.col(c + "_big") != F.col(c + "_little"))
    return both.where(diff)


def schedule_distribution(spark, tables_dir):
    feeds = Feeds(spark, tables_dir, byte_order="big")
    keys = feeds.incidents.select("cle_bdf").distinct()
    return A.schedule_distribution(spark, L.client_schedule(keys, feeds.rules), feeds.rules)


# ---- lifecycle -------------------------------------------------------------------

def open_cases(spark, tables_dir):
    return L.open_cases(I.accepted_incidents(read_table(spark, tables_dir, "incidents")))


def _answers(feeds: Feeds, reg=None) -> DataFrame:
    reg = reg or feeds.register()
    return L.answer_requests(feeds.requests, L.lookup_events(reg), pairs=feeds.request_days())


def answer_consultations(spark, tables_dir):
    feeds = Feeds(spark, tables_dir)
    return _answers(feeds).select("request_id", "cle_bdf", "date_consultation", "statut_ficp",
                                  "date_surveillance", "date_inscription")


def status_as_of(spark, tables_dir, day=DEFAULT_DAY):
    feeds = Feeds(spark, tables_dir)
    reg = feeds.register(end=day)
    return L.status_snapshot(feeds.keys(), reg["surveillances"].select("cle_bdf", "date_surveillance"),
                             reg["inscriptions"], day)


def backfill_from(incidents: DataFrame, requests: DataFrame, rules: Rules, start, end,
                  request_days: DataFrame | None = None) -> DataFrame:
    """Register rows of start..end from accepted incidents (whole history) and requests.

    The closed form of running the daily job on every day in order: keys are
    independent, so promotions, removals and answers follow from each key's
    dated events without a day loop.
    """
    reg = L.derive_register(L.open_cases(incidents), rules)
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    req = requests.where(F.col("date_consultation").between(s, e))
    pairs = None if request_days is None else request_days.where(F.col("date_consultation").between(s, e))
    return A.register_rows(reg, L.answer_requests(req, L.lookup_events(reg), pairs=pairs), start, end)


def backfill_rows(feeds: Feeds, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every register row of start..end, computed from the whole incident history."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    # Copies of a request share its date, so the range filter may run before intake.
    raw = feeds.requests_raw.where(F.col("date_consultation").between(s, e))
    return backfill_from(feeds.incidents, I.accepted_requests(raw), feeds.rules, start, end,
                         request_days=I.accepted_request_days(raw))


def backfill_range(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, lake_root: str | None = None,
                   overwrite: bool = False):
    """Register rows of start..end, published as one file per area and day.

    The rows are checkpointed once (to the session's checkpoint folder), then
    written to ``lake_root`` (a fresh folder under the checkpoint folder when
    not given) with the idempotent publication of ``publish_days``.
    """
    from creditreg.sources import writer as W
    from creditreg.session import cut_lineage, new_work_dir
    rows = cut_lineage(backfill_rows(Feeds(spark, tables_dir), start, end))
    root = lake_root or new_work_dir(spark, "backfill")
    W.publish_days(spark, rows, root, start, end, overwrite=overwrite)
    return rows


def client_status_intervals(spark, tables_dir, end=DEFAULT_END):
    return A.client_status_intervals(Feeds(spark, tables_dir).register(), end)


def daily_status_counts(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    feeds = Feeds(spark, tables_dir)
    return A.daily_status_counts(spark, feeds.register(), feeds.incidents, start, end)


def due_calendar(spark, tables_dir, day=DEFAULT_DAY, horizon: int = 30):
    feeds = Feeds(spark, tables_dir)
    return A.due_calendar(feeds.register(up_to=day), day, horizon)


def surveillance_outcomes(spark, tables_dir, end=DEFAULT_END):
    feeds = Feeds(spark, tables_dir)
    return A.surveillance_outcomes(feeds.register(), feeds.rules, end)


def listing_durations(spark, tables_dir, end=DEFAULT_END):
    feeds = Feeds(spark, tables_dir)
    return A.listing_durations(feeds.register(end=end), feeds.rules, end)


def waiting_time_curves(spark, tables_dir, end=DEFAULT_END):
    """How long clients stay watched before listing, and listed before removal, open cases included."""
    feeds = Feeds(spark, tables_dir)
    return A.product_limit(A.waiting_cases(feeds.register(), feeds.rules, end))


def status_versions(spark, tables_dir, end=DEFAULT_END):
    """What the register said about each client and day, and when it said so."""
    feeds = Feeds(spark, tables_dir)
    return RV.status_versions(feeds.incidents, feeds.rules, end)


def lookup_declaration_overlap(spark, tables_dir):
    """How many clients are looked up in one month and declared in another (estimates)."""
    feeds = Feeds(spark, tables_dir)
    return TR.lookup_declaration_overlap(feeds.request_days(), feeds.incidents)


def radiation_cohorts(spark, tables_dir, end=DEFAULT_END):
    return A.radiation_cohorts(listing_durations(spark, tables_dir, end))


def same_day_lag_answers(spark, tables_dir):
    """Lookups answered SURVEILLANCE on the day the key was promoted."""
    feeds = Feeds(spark, tables_dir)
    reg = feeds.register()
    req = feeds.requests
    ans = L.status_at_dates(feeds.request_days(), L.lookup_events(reg))
    promo_days = reg["promotions"].select("cle_bdf", F.col("date_inscription").alias("date_consultation"))
    hits = (ans.where(F.col("statut_ficp") == "SURVEILLANCE")
            .join(promo_days, ["cle_bdf", "date_consultation"], "left_semi"))
    return req.join(hits, ["cle_bdf", "date_consultation"]).select(
        "request_id", "cle_bdf", "date_consultation", "date_surveillance")


def stale_listing_answers(spark, tables_dir):
    """Lookups answered INSCRIT although that listing was already removed."""
    feeds = Feeds(spark, tables_dir)
    reg = feeds.register()
    req = feeds.requests
    ans = L.status_at_dates(feeds.request_days(), L.lookup_events(reg)).where(F.col("statut_ficp") == "INSCRIT")
    rad = reg["radiations"].groupBy("cle_bdf", "date_inscription").agg(
        F.min("date_radiation").alias("date_radiation"))
    hits = (ans.join(rad, ["cle_bdf", "date_inscription"])
            .where(F.col("date_radiation") <= F.col("date_consultation"))
            .select("cle_bdf", "date_consultation", "date_inscription", "date_radiation"))
    return req.join(hits, ["cle_bdf", "date_consultation"]).select(
        "request_id", "cle_bdf", "date_consultation", "date_inscription", "date_radiation")


def revised_answers(spark, tables_dir):
    """Lookups whose answer has changed since it was given, with both answers."""
    feeds = Feeds(spark, tables_dir)
    return RV.revised_answers(feeds.requests, feeds.incidents, feeds.rules, feeds.request_days())


def client_dossier(spark, tables_dir, end=DEFAULT_END):
    feeds = Feeds(spark, tables_dir)
    return A.client_dossier(feeds.register(end=end), feeds.incidents, feeds.requests, end)


# ---- lookup traffic ----------------------------------------------------------------

def request_volume_by_day(spark, tables_dir):
    feeds = Feeds(spark, tables_dir)
    return TR.request_volume_by_day(feeds.requests, feeds.incidents)


def top_requested_clients(spark, tables_dir, k: int = 100):
    return TR.top_requested_clients(Feeds(spark, tables_dir).requests, k)


def lookup_bursts(spark, tables_dir, threshold: int = 5):
    return TR.lookup_bursts(Feeds(spark, tables_dir).requests, threshold)


def approx_distinct_clients_by_day(spark, tables_dir):
    # Resent copies cannot change a distinct count, so they stay in.
    checked = I.request_checks(read_table(spark, tables_dir, "requests"))
    return TR.approx_distinct_clients_by_day(checked.where(F.col("status") == I.ACCEPTED))


def approx_lookup_quantiles(spark, tables_dir):
    return TR.approx_lookup_quantiles(Feeds(spark, tables_dir).requests)


def approx_heavy_requesters(spark, tables_dir):
    return TR.approx_heavy_requesters(Feeds(spark, tables_dir).requests)
