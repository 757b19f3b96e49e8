"""Status versions, waiting times and monthly overlaps against direct computations."""

import datetime as dt
from collections import defaultdict

import pytest
from creditreg.plans import register
from creditreg.plans.register import Feeds

END = "2025-06-30"


def test_overlap_is_close_to_the_exact_sets(spark, small_dir):
    feeds = Feeds(spark, small_dir)
    asked, told = defaultdict(set), defaultdict(set)
    for r in feeds.request_days().collect():
        asked[r.date_consultation.replace(day=1)].add(r.cle_bdf)
    for r in feeds.incidents.collect():
        told[r.date_incident.replace(day=1)].add(r.cle_bdf)
    rows = register.lookup_declaration_overlap(spark, small_dir).collect()
    assert len(rows) == len(asked) * len(told)
    for r in rows:
        a, b = asked[r.lookup_month], told[r.incident_month]
        assert r.approx_looked_up == pytest.approx(len(a), rel=0.05) and r.approx_declared == pytest.approx(len(b), rel=0.05)
        assert abs(r.approx_both - len(a & b)) <= 0.05 * len(a | b)
