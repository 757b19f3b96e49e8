"""Hand-worked lifecycle cases: hash check values, promotions, removals and lookups."""

import datetime as dt

from creditreg.operators import lifecycle as L
from creditreg.plans.register import backfill_from
from creditreg.rules import Rules

D = dt.date


def k(n):
    return f"AAAAAAAA{n:05d}"


def test_schedule_check_values(spark):
    keys = spark.createDataFrame([(k(i),) for i in range(6)], "cle_bdf string")
    big = {r.cle_bdf: (r.payment_delay, r.draw, r.radiation_delay)
           for r in L.client_schedule(keys, Rules()).collect()}
    little = {r.cle_bdf: (r.payment_delay, r.draw, r.radiation_delay)
              for r in L.client_schedule(keys, Rules(byte_order="little")).collect()}
    assert big[k(0)] == (35, 7177, 18) and big[k(3)] == (35, 1052, 20) and big[k(5)] == (32, 8088, 23)
    assert little[k(0)] == (37, 312, 19) and little[k(1)] == (37, 6994, 24) and little[k(3)] == (31, 8312, 18)


def test_golden_scenario(spark):
    incidents = [
        (1, k(0), D(2025, 1, 1), "PAIEMENT"),        # never radiates
        (2, k(1), D(2025, 1, 1), "PAIEMENT"),        # full chain
        (3, k(2), D(2025, 1, 1), "SURENDETTEMENT"),  # direct listing
        (4, k(3), D(2025, 1, 1), "PAIEMENT"),
        (5, k(3), D(2025, 1, 10), "PAIEMENT"),       # clock restart
        (6, k(4), D(2025, 1, 1), "PAIEMENT"),
        (7, k(4), D(2025, 1, 15), "SURENDETTEMENT"),  # earlier listing blocks promotion
        (8, k(5), D(2025, 1, 1), "PAIEMENT"),
        (9, k(5), D(2025, 2, 2), "SURENDETTEMENT"),   # same-day listing does not block
    ]
    requests = [
        (1, k(1), D(2025, 2, 4)), (2, k(1), D(2025, 2, 5)), (3, k(1), D(2025, 3, 1)),
        (4, k(2), D(2025, 1, 1)), (5, k(3), D(2025, 2, 6)), (6, k(4), D(2025, 1, 20)),
        (7, k(5), D(2025, 2, 3)), (8, k(99999), D(2025, 1, 1)),
    ]
    inc = spark.createDataFrame(incidents, "incident_id bigint, cle_bdf string, date_incident date, type_incident string")
    req = spark.createDataFrame(requests, "request_id bigint, cle_bdf string, date_consultation date")
    rows = backfill_from(inc, req, Rules(), "2025-01-01", "2025-04-30").collect()
    promos = {(r.cle_bdf, r.date_inscription) for r in rows
              if r.area == "inscription" and r.statut_ficp == "INSCRIT" and r.type_incident == "PAIEMENT"}
    assert promos == {(k(0), D(2025, 2, 5)), (k(1), D(2025, 2, 4)), (k(3), D(2025, 2, 14)), (k(5), D(2025, 2, 2))}
    rads = {(r.cle_bdf, r.date_radiation) for r in rows if r.area == "radiation"}
    assert rads == {(k(1), D(2025, 2, 27)), (k(2), D(2025, 1, 22)), (k(3), D(2025, 3, 6))}
    ans = {(r.cle_bdf, r.date_consultation): (r.statut_ficp, r.date_surveillance, r.date_inscription)
           for r in rows if r.area == "consultation"}
    assert ans[(k(1), D(2025, 2, 4))] == ("SURVEILLANCE", D(2025, 1, 1), None)
    assert ans[(k(1), D(2025, 2, 5))] == ("INSCRIT", D(2025, 1, 1), D(2025, 2, 4))
    assert ans[(k(1), D(2025, 3, 1))] == ("INSCRIT", D(2025, 1, 1), D(2025, 2, 4))
    assert ans[(k(2), D(2025, 1, 1))] == ("INSCRIT", None, D(2025, 1, 1))
    assert ans[(k(3), D(2025, 2, 6))] == ("SURVEILLANCE", D(2025, 1, 10), None)
    assert ans[(k(4), D(2025, 1, 20))] == ("INSCRIT", None, D(2025, 1, 15))
    assert ans[(k(5), D(2025, 2, 3))] == ("INSCRIT", None, D(2025, 2, 2))
    assert ans[(k(99999), D(2025, 1, 1))] == ("NON_INSCRIT", None, None)


def test_byte_orders_are_compared_once_per_key(spark, small_dir):
    from creditreg.plans.register import byte_order_differences
    plan = byte_order_differences(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Union", 1)
    assert "md5" in above and "md5" not in below
