"""Lakes compared by hash trees: planted row changes are found, and unchanged branches are not read."""

from glob import glob
from pathlib import Path

from creditreg.operators import lake_tree
from tests.test_audit import clean_lake, csv, day, frame


def test_planted_changes_are_found(spark, work_dir):
    # Made-up copy of a lake of 70 days with a changed row, a repeated row, a lost file and other line ends.
    original, copy = clean_lake("a", 70), {(a, n): c for _, a, n, c in clean_lake("b", 70)}
    row = lambda i, status: f"ABCDEFGH{i:05d},{day(i)},{status},,"
    copy["consultation", f"{day(3)}.csv"] = csv("consultation", [row(3, "INSCRIT")])
    copy["consultation", f"{day(40)}.csv"] = csv("consultation", [row(40, "NON_INSCRIT")] * 2)
    copy["consultation", f"{day(41)}.csv"] = csv("consultation", [row(41, "NON_INSCRIT")], eol="\n")
    del copy["radiation", f"{day(5)}.csv"]
    files = frame(spark, original + [("b", a, n, c) for (a, n), c in copy.items()])
    lake_tree.write_tree(files, f"{work_dir}/tree")
    # Spoilt on purpose: an area and a month without changes are not read, or the job would fail.
    for part in glob(f"{work_dir}/tree/*/area=inscription/**/*.parquet", recursive=True) + glob(
            f"{work_dir}/tree/files/area=consultation/month=2025-03/*.parquet"):
        Path(part).write_bytes(b"not a table")
    changed = lake_tree.changed_files(spark, f"{work_dir}/tree", "a", "b")
    got = {tuple(r) for r in lake_tree.changed_rows(files, changed, "a", "b").collect()}
    assert got == {
        ("consultation", f"{day(3)}.csv", "different", row(3, "NON_INSCRIT"), 1, 0),
        ("consultation", f"{day(3)}.csv", "different", row(3, "INSCRIT"), 0, 1),
        ("consultation", f"{day(40)}.csv", "different", row(40, "NON_INSCRIT"), 1, 2),
        ("consultation", f"{day(41)}.csv", "different", None, 0, 0),
        ("radiation", f"{day(5)}.csv", "only_a", None, 0, 0)}


def test_equal_and_empty_lakes_differ_in_nothing(spark, work_dir):
    files = frame(spark, clean_lake("a", 3) + clean_lake("b", 3))
    for name, table in (("same", files), ("empty", files.limit(0))):
        lake_tree.write_tree(table, f"{work_dir}/{name}")
        changed = lake_tree.changed_files(spark, f"{work_dir}/{name}", "a", "b")
        assert lake_tree.changed_rows(table, changed, "a", "b").count() == 0
