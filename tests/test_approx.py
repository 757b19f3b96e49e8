"""Approximate traffic measures stay within their stated error of the exact values."""

from collections import Counter

from creditreg.plans import register


def exact_counts(spark, tables_dir):
    req = register.Feeds(spark, tables_dir).requests.select("cle_bdf", "date_consultation").collect()
    return req


def test_approx_distinct_within_5_percent(spark, small_dir):
    rows = exact_counts(spark, small_dir)
    per_day = {}
    for k, d in rows:
        per_day.setdefault(d, set()).add(k)
    got = {r.date_consultation: r.approx_clients for r in
           register.approx_distinct_clients_by_day(spark, small_dir).collect()}
    assert set(got) == set(per_day)
    for d, keys in per_day.items():
        assert abs(got[d] - len(keys)) <= 0.05 * len(keys), d


def test_quantiles_rank_error(spark, small_dir):
    counts = sorted(Counter(k for k, _ in exact_counts(spark, small_dir)).values())
    n = len(counts)
    for r in register.approx_lookup_quantiles(spark, small_dir).collect():
        at_most = sum(1 for c in counts if c <= r.value)
        assert (r.quantile - 0.01) * n <= at_most <= (r.quantile + 0.01) * n + sum(1 for c in counts if c == r.value)
        assert r.value in counts


def test_heavy_requesters(spark, small_dir):
    counts = Counter(k for k, _ in exact_counts(spark, small_dir))
    total = sum(counts.values())
    got = {r.cle_bdf: r.approx_requests for r in register.approx_heavy_requesters(spark, small_dir).collect()}
    for k, c in counts.items():
        if c >= 0.01 * total:
            assert k in got
        if c < 0.005 * total:
            assert k not in got
    for k, v in got.items():
        assert abs(v - counts[k]) <= 0.001 * total
