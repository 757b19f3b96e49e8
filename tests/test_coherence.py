"""Each planted business-rule fault is reported by its check, and only where it should be."""

import datetime as dt

from creditreg.operators import coherence as CO
from creditreg.sources import lake as LK
from tests.test_audit import csv, frame

D = dt.date


def lake(spark):
    # Made-up lake rows: one key per fault, plus clean keys that must not be reported.
    ins = [
        "OKAY00000001,SURVEILLANCE,PAIEMENT,2025-01-01,",
        "OKAY00000001,INSCRIT,PAIEMENT,2025-01-01,2025-02-05",        # 35 days: fine
        "NOSV00000001,INSCRIT,PAIEMENT,,2025-02-05",                  # no watch period at all
        "EDGE00000030,SURVEILLANCE,PAIEMENT,2025-01-01,",
        "EDGE00000030,INSCRIT,PAIEMENT,2025-01-01,2025-01-31",        # 30 days: too early
        "EDGE00000031,SURVEILLANCE,PAIEMENT,2025-01-01,",
        "EDGE00000031,INSCRIT,PAIEMENT,2025-01-01,2025-02-01",        # 31 days: fine
        "EDGE00000038,SURVEILLANCE,PAIEMENT,2025-01-01,",
        "EDGE00000038,INSCRIT,PAIEMENT,2025-01-01,2025-02-08",        # 38 days: too late
        "TWOS00000001,SURVEILLANCE,PAIEMENT,2025-01-01,",
        "TWOS00000001,SURVEILLANCE,PAIEMENT,2025-01-20,",
        "TWOS00000001,INSCRIT,PAIEMENT,2025-01-20,2025-02-04",        # only the older one in window
        "TYPE00000001,SURVEILLANCE,SURENDETTEMENT,2025-01-01,",
        "TYPE00000002,SURVEILLANCE,,2025-01-01,",
        "TYPE00000003,SURVEILLANCE,paiement,2025-01-01,",
        "DIRE00000001,INSCRIT,SURENDETTEMENT,,2025-01-10",
        "BADD00000001,INSCRIT,SURENDETTEMENT,,2025-13-01",            # malformed date
    ]
    rad = [
        "DIRE00000001,2025-01-10,2025-02-01,SURENDETTEMENT",          # fine
        "DIRE00000001,2025-01-10,2025-01-10,SURENDETTEMENT",          # not after its listing
        "NOLS00000001,2025-01-10,2025-02-01,SURENDETTEMENT",          # key never listed
        "DIRE00000001,2025-01-11,2025-02-01,SURENDETTEMENT",          # wrong listing date
    ]
    cons = [
        "OKAY00000001,2025-02-10,INSCRIT,2025-01-01,2025-02-05",
        "FUTR00000001,2025-01-10,SURVEILLANCE,2025-01-11,",          # later watch date
        "FUTR00000002,2025-01-10,SURVEILLANCE,2025-01-10,",          # equal: fine
        "STAT00000001,2025-01-10,SURVEILLANCE,,",                     # no watch date
        "STAT00000002,2025-01-10,SURVEILLANCE,2025-01-01,2025-01-05",  # listing date on a watch answer
        "STAT00000003,2025-01-10,INSCRIT,2025-01-01,",                # no listing date
        "NONI00000001,2025-01-10,NON_INSCRIT,2025-01-01,2025-01-05",   # not checked
    ]
    return frame(spark, [("r1", "inscription", "2025-02-10.csv", csv("inscription", ins)),
                         ("r1", "radiation", "2025-02-10.csv", csv("radiation", rad)),
                         ("r1", "consultation", "2025-02-10.csv", csv("consultation", cons))])


def keys(df):
    return sorted(r.cle_bdf for r in df.collect())


def test_each_rule(spark):
    files = lake(spark)
    ins, rad, cons = (LK.load_area_rows(files, a) for a in ("inscription", "radiation", "consultation"))
    assert keys(CO.payment_without_surveillance(ins)) == ["NOSV00000001"]
    assert keys(CO.payment_delay_violations(ins)) == ["EDGE00000030", "EDGE00000038"]
    assert keys(CO.surveillance_type_violations(ins)) == ["TYPE00000001", "TYPE00000002", "TYPE00000003"]
    assert [(r.cle_bdf, r.date_radiation) for r in CO.radiation_order_violations(rad).collect()] == \
        [("DIRE00000001", D(2025, 1, 10))]
    assert keys(CO.orphan_radiations(rad, ins)) == ["NOLS00000001"]
    assert [(r.cle_bdf, r.date_inscription) for r in CO.radiation_date_mismatches(rad, ins).collect()] == \
        [("DIRE00000001", D(2025, 1, 11))]
    assert keys(CO.consultation_future_dates(cons)) == ["FUTR00000001"]
    assert keys(CO.consultation_status_violations(cons)) == ["STAT00000001", "STAT00000002", "STAT00000003"]


def test_report_and_counts(spark):
    files = lake(spark)
    records = LK.file_records(files)
    ins, rad, cons = (LK.typed_rows_from_records(records, a) for a in ("inscription", "radiation", "consultation"))
    report = CO.coherence_violations(ins, rad, cons, records)
    assert ("malformed_date", "BADD00000001") in {(r.rule, r.cle_bdf) for r in report.collect()}
    counts = {r.rule: r.n for r in CO.coherence_counts(report, files.select("root")).collect()}
    assert len(counts) == len(CO.RULES) and counts["payment_delay_violations"] == 2
    assert counts["orphan_radiations"] == 1 and counts["malformed_date"] == 1
