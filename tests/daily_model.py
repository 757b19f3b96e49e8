"""A plain-Python model of the register's daily job, run one day at a time.

It follows the daily rules literally (history = rows of earlier days only,
promotions before the day's incidents, lookups blind to the day's
promotions) and serves as the brute-force check of the closed-form jobs.
"""

from __future__ import annotations

import datetime as dt
import hashlib


def h_mod(text: str, m: int, byte_order: str = "big") -> int:
    return int.from_bytes(hashlib.md5(text.encode("utf-8")).digest(), byte_order) % m


def payment_delay(key, byte_order="big"):
    return 31 + h_mod("pay:" + key, 7, byte_order)


def will_radiate(key, byte_order="big"):
    return h_mod("radp:" + key, 10000, byte_order) / 10000.0 < 0.70


def radiation_delay(key, byte_order="big"):
    return 18 + h_mod("radd:" + key, 7, byte_order)


def status(key, day, ins_rows, extra_rows=()):
    """(statut, date_surveillance, date_inscription) of ``key`` on ``day`` from inscription rows."""
    rows = [r for r in list(ins_rows) + list(extra_rows) if r[0] == key]
    listings = [r for r in rows if r[1] == "INSCRIT" and r[4] is not None and r[4] <= day]
    if listings:
        best = max(listings, key=lambda r: (r[4], 1 if r[2] == "SURENDETTEMENT" else 0,
                                            r[3] or dt.date.min))
        return ("INSCRIT", best[3], best[4])
    watches = [r[3] for r in rows if r[1] == "SURVEILLANCE" and r[3] is not None and r[3] <= day]
    if watches:
        return ("SURVEILLANCE", max(watches), None)
    return ("NON_INSCRIT", None, None)


def run_days(incidents, requests, start: dt.date, end: dt.date):
    """incidents: (key, date, type); requests: (key, date). Returns area-tagged row tuples."""
    ins_hist, out = [], []
    day = start
    while day <= end:
        new_ins, rads, cons = [], [], []
        keys = {r[0] for r in ins_hist}
        for k in sorted(keys):
            watches = [r[3] for r in ins_hist if r[0] == k and r[1] == "SURVEILLANCE" and r[3] is not None]
            listed = any(r[0] == k and r[1] == "INSCRIT" and r[4] is not None and r[4] <= day for r in ins_hist)
            if watches and not listed:
                s = max(watches)
                if s + dt.timedelta(days=payment_delay(k)) == day:
                    new_ins.append((k, "INSCRIT", "PAIEMENT", s, day))
        cases = []
        for k, d, t in incidents:
            if d == day:
                cases.append((k, "SURVEILLANCE", t, d, None) if t == "PAIEMENT" else (k, "INSCRIT", t, None, d))
        for r in ins_hist:
            if r[1] == "INSCRIT" and r[4] is not None and r[4] < day and will_radiate(r[0]) \
                    and r[4] + dt.timedelta(days=radiation_delay(r[0])) == day:
                rads.append(("radiation", r[0], None, r[2], None, None, r[4], day))
        for k, d in requests:
            if d == day:
                st, s, i = status(k, day, ins_hist, cases)
                cons.append(("consultation", k, st, None, day, s, i, None))
        rows_today = new_ins + cases
        out += [("inscription", r[0], r[1], r[2], None, r[3], r[4], None) for r in rows_today]
        out += rads + cons
        ins_hist += rows_today
        day += dt.timedelta(days=1)
    return out
