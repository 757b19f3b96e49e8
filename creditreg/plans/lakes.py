"""Jobs over published lakes, given as the ``lake_files`` table.

Each job takes ``(spark, tables_dir, **parameters)``.  The same operators run
on a real lake folder via ``creditreg.sources.lake.list_lake_folder``.
Lake rows are read leniently (bad files and rows dropped) unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditreg.operators import audit as AU
from creditreg.operators import coherence as CO
from creditreg.operators import history as HI
from creditreg.operators import lake_metrics as LM
from creditreg.operators import lake_tree as TR
from creditreg.operators import reconcile as RE
from creditreg.session import cut_lineage, new_work_dir
from creditreg.sources import lake as LK
from creditreg.sources import lake_tables as LT
from creditreg.sources.tables import lake_rules, read_table

DEFAULT_DAY = "2025-03-15"


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_files").select(*LK.FILE_TABLE_COLUMNS)


def _rows(spark, tables_dir, area, before=None, strict=False) -> DataFrame:
    return LK.load_area_rows(_files(spark, tables_dir), area, before, strict)


# ---- reading -------------------------------------------------------------------

def load_area_rows(spark, tables_dir, area: str = "inscription", before=None, strict: bool = False):
    return _rows(spark, tables_dir, area, before, strict)


def lake_to_tables(spark, tables_dir, target: str | None = None):
    """Load all lakes into typed tables under ``target`` (a new folder by default); report on every file."""
    files = read_table(spark, tables_dir, "lake_files")
    return LT.load_files(spark, files, target or new_work_dir(spark, "tables")).select(
        "file_id", "root", "area", "file_name", "file_date", "status", "n_loaded", "n_bad_width", "n_bad_date")


def file_inventory(spark, tables_dir):
    return LK.file_inventory(_files(spark, tables_dir))


def lake_catalog(spark, tables_dir):
    """Each lake's columns for a data catalogue: how full, varied and valid they are, and their range."""
    files = _files(spark, tables_dir)
    return LM.lake_catalog(LK.file_inventory(files), LK.file_records(files), read_table(spark, tables_dir, "area_columns"))


# ---- audit -----------------------------------------------------------------------

def missing_areas(spark, tables_dir):
    return AU.missing_areas(read_table(spark, tables_dir, "lakes"), _files(spark, tables_dir))


def bad_filenames(spark, tables_dir):
    return AU.bad_filenames(_files(spark, tables_dir))


def unreadable_files(spark, tables_dir):
    return AU.unreadable_files(_files(spark, tables_dir))


def header_mismatches(spark, tables_dir):
    return AU.header_mismatches(_files(spark, tables_dir), read_table(spark, tables_dir, "area_columns"))


def bad_width_rows(spark, tables_dir):
    return AU.bad_width_rows(_files(spark, tables_dir), read_table(spark, tables_dir, "area_columns"))


def duplicate_dates(spark, tables_dir):
    return AU.duplicate_dates(file_inventory(spark, tables_dir))


def missing_days(spark, tables_dir):
    return AU.missing_days(file_inventory(spark, tables_dir))


def duplicate_content(spark, tables_dir):
    return AU.duplicate_content(file_inventory(spark, tables_dir))


def lake_summary(spark, tables_dir):
    files = _files(spark, tables_dir)
    return AU.lake_summary(LK.file_inventory(files), files.select("root"))


def lake_audit(spark, tables_dir):
    return AU.lake_audit(read_table(spark, tables_dir, "lakes"), _files(spark, tables_dir),
                         read_table(spark, tables_dir, "area_columns"))


def lake_audit_verdicts(spark, tables_dir):
    lakes = read_table(spark, tables_dir, "lakes")
    return AU.audit_verdicts(lakes, lake_audit(spark, tables_dir))


# ---- coherence -------------------------------------------------------------------

def payment_without_surveillance(spark, tables_dir):
    return CO.payment_without_surveillance(_rows(spark, tables_dir, "inscription"))


def payment_delay_violations(spark, tables_dir):
    return CO.payment_delay_violations(_rows(spark, tables_dir, "inscription"))


def surveillance_type_violations(spark, tables_dir):
    return CO.surveillance_type_violations(_rows(spark, tables_dir, "inscription"))


def radiation_order_violations(spark, tables_dir):
    return CO.radiation_order_violations(_rows(spark, tables_dir, "radiation"))


def orphan_radiations(spark, tables_dir):
    return CO.orphan_radiations(_rows(spark, tables_dir, "radiation"), _rows(spark, tables_dir, "inscription"))


def radiation_date_mismatches(spark, tables_dir):
    return CO.radiation_date_mismatches(_rows(spark, tables_dir, "radiation"),
                                        _rows(spark, tables_dir, "inscription"))


def consultation_future_dates(spark, tables_dir):
    return CO.consultation_future_dates(_rows(spark, tables_dir, "consultation"))


def consultation_status_violations(spark, tables_dir):
    return CO.consultation_status_violations(_rows(spark, tables_dir, "consultation"))


def _parsed_lake(spark, tables_dir) -> DataFrame:
    """Raw records of every readable dated file, parsed once and checkpointed.

    The checkpoint (in the session's shared checkpoint folder) lets the nine
    checks read each file's bytes once and survives executor loss.
    """
    return cut_lineage(LK.file_records(_files(spark, tables_dir)))


def coherence_report(spark, tables_dir):
    """All rule violations of every lake as (rule, root, area, file_name, cle_bdf)."""
    records = _parsed_lake(spark, tables_dir)
    ins = LK.typed_rows_from_records(records, "inscription")
    rad = LK.typed_rows_from_records(records, "radiation")
    cons = LK.typed_rows_from_records(records, "consultation")
    return CO.coherence_violations(ins, rad, cons, records)


def coherence_counts(spark, tables_dir):
    files = _files(spark, tables_dir)
    return CO.coherence_counts(coherence_report(spark, tables_dir), files.select("root"))


# ---- history -----------------------------------------------------------------------

def surveillance_events(spark, tables_dir):
    return HI.surveillance_events(_rows(spark, tables_dir, "inscription"))


def inscription_events(spark, tables_dir):
    return HI.inscription_events(_rows(spark, tables_dir, "inscription"))


def latest_surveillance(spark, tables_dir):
    return HI.latest_surveillance(_rows(spark, tables_dir, "inscription"))


def _records(spark, tables_dir, areas=("inscription", "consultation")) -> DataFrame:
    return LK.file_records(_files(spark, tables_dir).where(F.col("area").isin(*areas)))


def known_clients(spark, tables_dir, day=DEFAULT_DAY):
    files = _files(spark, tables_dir).where(F.col("area").isin("inscription", "consultation"))
    files = files.where(LK.file_name_date(F.col("file_name")) < F.lit(day).cast("date"))
    return HI.known_clients(LK.file_records(files), day)


def client_first_seen(spark, tables_dir):
    return HI.client_first_seen(_records(spark, tables_dir))


def known_client_growth(spark, tables_dir):
    return HI.known_client_growth(client_first_seen(spark, tables_dir))


# ---- daily figures -------------------------------------------------------------------

def daily_summary(spark, tables_dir):
    return LM.daily_summary(file_inventory(spark, tables_dir))


def daily_mix(spark, tables_dir):
    records = cut_lineage(_records(spark, tables_dir))
    return LM.daily_mix(file_inventory(spark, tables_dir), LK.typed_rows_from_records(records, "inscription"),
                        LK.typed_rows_from_records(records, "consultation"),
                        HI.key_sightings(records), lake_rules(spark, tables_dir))


# ---- lifecycle on lakes ------------------------------------------------------------------

def due_inscriptions(spark, tables_dir, day=DEFAULT_DAY):
    return RE.due_inscriptions(_rows(spark, tables_dir, "inscription", before=day), lake_rules(spark, tables_dir),
                               day)


def due_radiations(spark, tables_dir, day=DEFAULT_DAY):
    return RE.due_radiations(_rows(spark, tables_dir, "inscription", before=day), lake_rules(spark, tables_dir),
                             day)


def _expected(spark, tables_dir):
    files = _files(spark, tables_dir)
    inv = LK.file_inventory(files)
    ins = cut_lineage(LK.load_area_rows(files, "inscription"))
    return RE.expected_events(ins, lake_rules(spark, tables_dir), RE.lake_span(inv)), inv, ins, files


def lake_reconciliation(spark, tables_dir):
    expected, inv, ins, files = _expected(spark, tables_dir)
    return RE.lake_reconciliation(expected, RE.published_events(ins, LK.load_area_rows(files, "radiation")))


def missed_due_events(spark, tables_dir):
    expected, inv, _, _ = _expected(spark, tables_dir)
    return RE.missed_due_events(expected, inv)


def consultation_replay_mismatches(spark, tables_dir):
    return RE.consultation_replay_mismatches(cut_lineage(_rows(spark, tables_dir, "inscription")),
                                             _rows(spark, tables_dir, "consultation"))


def _two_roots(spark, tables_dir, root_a: str | None, root_b: str | None) -> tuple[str, str]:
    """The roots to compare; by default the first and last by name."""
    if root_a is None or root_b is None:
        names = read_table(spark, tables_dir, "lakes").agg(F.min("root").alias("a"), F.max("root").alias("b")).first()
        root_a, root_b = root_a or names.a, root_b or names.b
    return root_a, root_b


def lake_diff(spark, tables_dir, root_a: str | None = None, root_b: str | None = None):
    """Files differing between two roots (default: the first and last roots by name)."""
    return RE.lake_diff(_files(spark, tables_dir), *_two_roots(spark, tables_dir, root_a, root_b))


def lake_row_changes(spark, tables_dir, root_a: str | None = None, root_b: str | None = None, tree: str | None = None):
    """Rows differing between two roots (default: the first and last by name), found through their hash trees.

    ``tree`` is a folder that ``lake_tree.write_tree`` filled before; without it the trees are built first.
    """
    roots, files = _two_roots(spark, tables_dir, root_a, root_b), _files(spark, tables_dir)
    if tree is None:
        tree = new_work_dir(spark, "tree")
        TR.write_tree(files.where(F.col("root").isin(*roots)), tree)
    return TR.changed_rows(files, TR.changed_files(spark, tree, *roots), *roots)
