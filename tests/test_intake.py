"""Feed intake on hand-made odd rows: repairs, rejections and resent copies."""

import datetime as dt
import os

from pyspark.sql import functions as F
from creditreg.sources import intake as I

T = dt.datetime(2025, 3, 2, 8, 0)
D = dt.date(2025, 3, 1)

# Made-up feed rows for the test, covering each kind of dirt the feeds carry.
INCIDENTS = [
    (1, "ABCDEFGH12345", D, "PAIEMENT", "ETB00001", T),
    (1, "ABCDEFGH12345", D, "PAIEMENT", "ETB00001", T),          # resent copy
    (2, " abcdefgh12345\t", D, " paiement ", "ETB00001", T),     # repairable key and type
    (3, "ABCDEFGH1234", D, "PAIEMENT", None, T),                  # too short
    (4, "ABCDEFGH1234５", D, "PAIEMENT", None, T),            # full-width digit
    (5, "ABCD-FGH12345", D, "PAIEMENT", None, T),
    (6, " ABCDEFGH12345", D, "PAIEMENT", None, T),           # non-breaking space is not trimmed
    (7, None, D, "PAIEMENT", None, T),
    (8, "", D, "PAIEMENT", None, T),
    (9, "ABCDEFGH12345", None, "PAIEMENT", None, T),
    (10, "ABCDEFGH12345", D, "PAIEMENTS", None, T),
    (11, "ABCDEFGH12345", D, None, None, T),
    (12, "ABCDEFGH12345", D, "RETARD", None, T),
    (13, "ABC", None, "N/A", None, T),                            # first failing check wins
    (14, "ABCDEFGH12345", D, "Surendettement", None, T),
]
SCHEMA = ("incident_id bigint, cle_bdf string, date_incident date, type_incident string, declarant string, "
          "received_at timestamp")


def test_incident_intake(spark):
    out = {r.incident_id: r for r in I.incident_intake(spark.createDataFrame(INCIDENTS, SCHEMA)).collect()}
    assert len(out) == 14
    assert (out[2].status, out[2].cle_bdf, out[2].type_incident) == ("accepted", "ABCDEFGH12345", "PAIEMENT")
    assert out[14].type_incident == "SURENDETTEMENT"
    for i in (3, 4, 5, 6, 7, 8):
        assert (out[i].status, out[i].reason) == ("rejected", "bad_key"), i
    assert out[4].cle_bdf == "ABCDEFGH1234５"
    assert out[9].reason == "bad_date"
    for i in (10, 11, 12):
        assert out[i].reason == "bad_type"
    assert out[13].reason == "bad_key" and out[1].reason is None


def test_csv_fields_with_an_empty_first_field(spark):
    from creditreg.functions.csvtext import csv_fields
    lines = [",a,b,c,", ",,,,", '"",a,b,c,d', "a", ""]
    rows = spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "k int, line string")
    got = [r.f for r in rows.select("k", csv_fields(F.col("line")).alias("f")).orderBy("k").collect()]
    assert got == [["", "a", "b", "c", ""], [""] * 5, ["", "a", "b", "c", "d"], ["a"], []]
