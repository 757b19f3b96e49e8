"""The closed-form backfill equals running the daily rules day by day."""

import datetime as dt
import random
from collections import Counter

import pytest

from creditreg.plans.register import backfill_from
from creditreg.rules import Rules
from tests.daily_model import run_days

START, END = dt.date(2025, 1, 1), dt.date(2025, 4, 30)


def random_feeds(seed: int):
    rnd = random.Random(seed)
    keys = [f"AAAAAAAA{n:05d}" for n in range(40)]
    incidents, requests = [], []
    for i in range(120):
        k = rnd.choice(keys)
        d = START + dt.timedelta(days=rnd.randrange(0, 100))
        incidents.append((i, k, d, rnd.choice(["PAIEMENT", "PAIEMENT", "SURENDETTEMENT"])))
    # Repeated incidents on one key and day, and clock restarts close together.
    incidents.append((500, keys[0], START, "PAIEMENT"))
    incidents.append((501, keys[0], START, "PAIEMENT"))
    incidents.append((502, keys[0], START + dt.timedelta(days=20), "PAIEMENT"))
    for j in range(400):
        k = rnd.choice(keys + ["ZZZZZZZZ99999"])
        requests.append((j, k, START + dt.timedelta(days=rnd.randrange(0, 120))))
    return incidents, requests


def _norm(rows):
    return Counter(tuple(v.isoformat() if isinstance(v, dt.date) else v for v in r) for r in rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_backfill_equals_day_by_day_model(spark, seed):
    incidents, requests = random_feeds(seed)
    inc = spark.createDataFrame(incidents, "incident_id bigint, cle_bdf string, date_incident date, "
                                           "type_incident string")
    req = spark.createDataFrame(requests, "request_id bigint, cle_bdf string, date_consultation date")
    got = backfill_from(inc, req, Rules(), START.isoformat(), END.isoformat()).collect()
    want = run_days([(k, d, t) for _, k, d, t in incidents], [(k, d) for _, k, d in requests], START, END)
    got_rows = [tuple(r) for r in got]
    assert _norm(got_rows) == _norm(want)
