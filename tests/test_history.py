"""Laws of the load-time views: as-of, differences and the incremental merge."""

from __future__ import annotations

from datetime import datetime

from tests.oracle import normalized
from tickbars.operators import history as H
from tickbars.sources.tables import read_raw_ticks


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_as_of_latest_load_is_the_fact(spark, sf_small):
    raw = read_raw_ticks(spark, sf_small)
    latest = raw.agg({"_ingested_at": "max"}).first()[0]
    assert _rows(H.daily_prices_as_of(raw, latest)) == _rows(H.fact_from_raw(raw))


def test_diff_matches_changed_keys(spark, sf_small):
    raw = read_raw_ticks(spark, sf_small)
    t1, t2 = datetime(2025, 7, 1), datetime(2025, 10, 1)
    diff = H.fact_diff_between_loads(raw, t1, t2)
    f1 = {(r.symbol, r.trade_date): tuple(r) for r in H.daily_prices_as_of(raw, t1).collect()}
    f2 = {(r.symbol, r.trade_date): tuple(r) for r in H.daily_prices_as_of(raw, t2).collect()}
    expected = {k for k in set(f1) | set(f2) if f1.get(k) != f2.get(k)}
    got = {(r.symbol, r.trade_date) for r in diff.collect()}
    assert got == expected
