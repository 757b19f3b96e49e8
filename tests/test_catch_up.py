"""Catching up a lake folder: the same files as a run on every missed day, once, and after a stop."""

import datetime as dt
import os
import shutil

import pytest
from creditreg.plans.catch_up import catch_up
from creditreg.plans.register import Feeds
from creditreg.rules import Rules

# Made up for this test: a copy dated inside the missed days, a watch period and a listing that fall due in
# them, listings without a type and with a later date, and a record that doesn't fit.
COPY = (b"cle_bdf,statut_ficp,type_incident,date_surveillance,date_inscription\n"
        b"ZZZZZZZZ00001,SURVEILLANCE,PAIEMENT,2025-02-03,\nZZZZZZZZ00002,INSCRIT,,,2025-02-20\n"
        b"ZZZZZZZZ00003,INSCRIT,PAIEMENT,2025-01-01,2025-03-09\nZZZZZZZZ00003,SURVEILLANCE,PAIEMENT,2025-02-02,\nbad\n")


def contents(lake):
    return {f"{a}/{n}": open(os.path.join(lake, a, n), "rb").read() for a in ("consultation", "inscription", "radiation")
            for n in os.listdir(os.path.join(lake, a)) if n.endswith(".csv")}


@pytest.fixture(scope="module")
def feeds(spark, small_dir):
    feeds = Feeds(spark, small_dir)
    asked = spark.createDataFrame([(-i, f"ZZZZZZZZ0000{1 + i % 3}", dt.date(2025, 3, 4 + i % 9)) for i in range(1, 28)],
                                  "request_id long, cle_bdf string, date_consultation date")
    return feeds.incidents, feeds.requests.select(asked.columns).union(asked).checkpoint()


def test_a_lake_without_dated_files_stays_as_it_is(spark, feeds, work_dir):
    assert catch_up(spark, work_dir, Rules(), *feeds, "2025-03-11").isEmpty() and os.listdir(work_dir) == []
