"""Each planted lake fault yields its finding, and a clean lake yields none."""

import datetime as dt

from creditreg.operators import audit as AU
from creditreg.schemas import AREA_COLUMNS
from creditreg.sources import lake as LK

T = dt.datetime(2025, 6, 1)
HDR = {a: ",".join(c) for a, c in AREA_COLUMNS.items()}


def day(n):
    return (dt.date(2025, 1, 1) + dt.timedelta(days=n)).isoformat()


def csv(area, lines, eol="\r\n"):
    return (HDR[area] + eol + "".join(ln + eol for ln in lines)).encode()


def clean_lake(root="r1", days=10):
    # A small made-up lake: each day one consultation row, one watch period, a header-only radiation file.
    files = []
    for i in range(days):
        d = day(i)
        files.append((root, "consultation", f"{d}.csv",
                      csv("consultation", [f"ABCDEFGH{i:05d},{d},NON_INSCRIT,,"])))
        files.append((root, "inscription", f"{d}.csv",
                      csv("inscription", [f"ABCDEFGH{i:05d},SURVEILLANCE,PAIEMENT,{d},"])))
        files.append((root, "radiation", f"{d}.csv", csv("radiation", [])))
    return files


def frame(spark, files):
    return spark.createDataFrame([(r, a, n, bytearray(c), T) for r, a, n, c in files],
                                 "root string, area string, file_name string, content binary, modified_at timestamp")


def area_columns(spark):
    return spark.createDataFrame([(a, i + 1, c, i > 1) for a, cols in AREA_COLUMNS.items() for i, c in enumerate(cols)],
                                 "area string, position int, column_name string, nullable boolean")


def lakes(spark, roots=("r1",)):
    return spark.createDataFrame([(r,) for r in roots], "root string")


def test_clean_lake_has_no_problem(spark):
    files = frame(spark, clean_lake())
    assert AU.lake_audit(lakes(spark), files, area_columns(spark)).count() == 0
    inv = LK.file_inventory(files)
    assert inv.count() == 30
    dup = AU.duplicate_content(inv).collect()
    # Header-only radiation files share their bytes: reported, not a problem.
    assert len(dup) == 1 and dup[0].header_only and dup[0].n_files == 10


def test_planted_faults(spark):
    base = [f for f in clean_lake(days=40) if f[1] != "radiation"]
    gone = {day(i) for i in range(5, 30)}          # 25 mid-range days absent from consultation
    files = [f for f in base if not (f[1] == "consultation" and f[2][:10] in gone)]
    files += [
        ("r1", "inscription", "notes.csv", b"x"), ("r1", "inscription", "_x.csv", b"x"),
        ("r1", "inscription", "2025-02-30.csv", b"x"),
        ("r1", "inscription", "readme.txt", b"x"), ("r1", "inscription", "2025-01-05.CSV", b"x"),
        ("r1", "consultation", f"{day(2)}_copy.csv", dict((f[2], f[3]) for f in files
                                                         if f[1] == "consultation")[f"{day(2)}.csv"]),
    ]
    # Zero bytes and invalid UTF-8 in mid-range inscription days; a BOM and a swapped header.
    files = [f for f in files if not (f[1] == "inscription" and f[2] in (f"{day(3)}.csv", f"{day(4)}.csv",
                                                                          f"{day(6)}.csv", f"{day(7)}.csv",
                                                                          f"{day(8)}.csv"))]
    files += [("r1", "inscription", f"{day(3)}.csv", b""),
              ("r1", "inscription", f"{day(4)}.csv", b"\xff\xfe\x00bad"),
              ("r1", "inscription", f"{day(6)}.csv", "﻿".encode() + csv("inscription", [])),
              ("r1", "inscription", f"{day(7)}.csv",
               b"statut_ficp,cle_bdf,type_incident,date_surveillance,date_inscription\r\n"),
              ("r1", "inscription", f"{day(8)}.csv",
               csv("inscription", ["A,SURVEILLANCE,PAIEMENT", "A,B,C,D,E,F", "", '"A,B",INSCRIT,PAIEMENT,,2025-01-09'],
                   eol="\n"))]
    df = frame(spark, files)
    found = {(r.check, r.area, r.file_name) for r in AU.lake_audit(lakes(spark), df, area_columns(spark)).collect()}
    assert ("missing_area", "radiation", None) in found
    for n in ("notes.csv", "_x.csv", "2025-02-30.csv"):
        assert ("bad_filename", "inscription", n) in found
    assert not any(n in ("readme.txt", "2025-01-05.CSV") for _, _, n in found)
    assert ("unreadable", "inscription", f"{day(3)}.csv") in found
    assert ("unreadable", "inscription", f"{day(4)}.csv") in found
    assert ("header_mismatch", "inscription", f"{day(6)}.csv") in found
    assert ("header_mismatch", "inscription", f"{day(7)}.csv") in found
    assert ("bad_width", "inscription", f"{day(8)}.csv") in found
    assert ("duplicate_date", "consultation", None) in found
    assert ("missing_days", "consultation", None) in found and ("missing_days", "inscription", None) in found
    reasons = {r.file_name: r.reason for r in AU.unreadable_files(df).collect()}
    assert reasons == {f"{day(3)}.csv": "empty", f"{day(4)}.csv": "invalid_utf8"}
    widths = {r.file_name: r.bad_rows for r in AU.bad_width_rows(df, area_columns(spark)).collect()}
    assert widths == {f"{day(8)}.csv": 3}
    inv = {(r.area, r.file_name): r for r in LK.file_inventory(df).collect()}
    assert inv[("inscription", f"{day(8)}.csv")].data_rows == 4
    assert ("inscription", f"{day(6)}.csv") in inv and ("inscription", "notes.csv") not in inv
    gaps = {r.area: r for r in AU.missing_days(LK.file_inventory(df)).collect()}
    assert gaps["consultation"].n_missing == 25 and len(gaps["consultation"].preview) == 20
    assert gaps["consultation"].preview[0] == dt.date(2025, 1, 6)
    assert gaps["inscription"].n_missing == 2
    dups = AU.duplicate_content(LK.file_inventory(df)).collect()
    assert any(sorted(r.files) == [f"consultation/{day(2)}.csv", f"consultation/{day(2)}_copy.csv"] for r in dups)


def test_load_area_rows_lenient_and_strict(spark):
    files = frame(spark, [("r1", "inscription", f"{day(1)}.csv",
                           csv("inscription", ["K1,SURVEILLANCE,PAIEMENT,2025-1-2,", "K2,INSCRIT,PAIEMENT,,2025-13-01",
                                               "", "K3,SURVEILLANCE", '"K,4",INSCRIT,SURENDETTEMENT,,2025-01-02']))])
    rows = {r.cle_bdf: r for r in LK.load_area_rows(files, "inscription").collect()}
    assert set(rows) == {"K1", "K,4"}
    assert rows["K1"].date_surveillance == dt.date(2025, 1, 2) and rows["K1"].date_inscription is None
    assert rows["K1"].file_date == dt.date(2025, 1, 2)
    import pytest
    with pytest.raises(Exception):
        LK.load_area_rows(files, "inscription", strict=True).collect()
    assert LK.load_area_rows(files, "inscription", before="2025-01-02").count() == 0
