"""Approximate summaries against exact answers; models against brute-force versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.helpers import raw_frame
from tickbars import runs
from tickbars.operators import models as M
from tickbars.operators import sketches as K


@pytest.fixture(scope="module")
def ticks(spark, sf_small):
    return runs.clean_ticks(spark, sf_small).cache()


@pytest.fixture(scope="module")
def bars(spark, sf_small):
    return runs.daily_ohlc(spark, sf_small).cache()


def _rank_ok(values, v, q):
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_distinct_symbols_within_five_percent(ticks):
    exact = defaultdict(set)
    for r in ticks.select("symbol", "tick_at").collect():
        exact[r.tick_at.date()].add(r.symbol)
    for r in K.approx_distinct_symbols_per_day(ticks).collect():
        n = len(exact[r.trade_date])
        assert abs(r.symbols_est - n) <= 0.05 * n


def test_return_quantiles_have_valid_ranks(bars):
    series = defaultdict(list)
    for r in bars.where("intraday_return_pct is not null").collect():
        series[r.symbol].append(float(r.intraday_return_pct))
    for r in K.approx_return_quantiles(bars).collect():
        values = series[r.symbol]
        assert r.n == len(values)
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert _rank_ok(values, v, q)


def test_volume_quantiles_have_valid_ranks(ticks):
    per_day = defaultdict(list)
    for r in ticks.where("volume is not null").collect():
        per_day[r.tick_at.date()].append(r.volume)
    for r in K.approx_volume_quantiles(ticks).collect():
        values = per_day[r.trade_date]
        assert r.n == len(values) and _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p95, 0.95)


def test_heavy_hitters_bounds(ticks):
    vol = Counter()
    for r in ticks.where("volume is not null").collect():
        vol[r.symbol] += r.volume
    total = sum(vol.values())
    got = {r.symbol: r for r in K.heavy_hitter_symbols(ticks).collect()}
    for s, v in vol.items():
        if v >= 0.01 * total:
            assert s in got and abs(got[s].volume_est - v) <= 0.001 * total
        if v < 0.009 * total:
            assert s not in got


def test_forecast_matches_polyfit(spark):
    start = date(2025, 1, 6)
    days = [start + timedelta(days=i) for i in range(40) if (start + timedelta(days=i)).weekday() < 5]
    rows = [("LIN", d, 10 + 0.5 * i + (0.1 if i % 3 == 0 else -0.05)) for i, d in enumerate(days)]
    bars_df = spark.createDataFrame(rows, "symbol string, trade_date date, close_price double").withColumn(
        "close_price", __import__("pyspark.sql.functions", fromlist=["col"]).col("close_price").cast("decimal(38,9)")
    )
    out = M.forecast_next_close(bars_df, half_life_days=20).first()
    x = np.array([(d - days[-1]).days for d in days], dtype=float)
    y = np.array([r[2] for r in rows])
    slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(2 ** (x / 20)))
    assert out.n_bars == len(days) and abs(out.slope_per_day - slope) < 1e-9
    h = (out.next_date - days[-1]).days
    assert out.next_date.weekday() < 5
    assert abs(out.forecast_close - (intercept + slope * h)) < 1e-6


def test_impossible_closes_are_anomalies(spark):
    from tickbars.operators.clean import clean_ticks
    closes = {"10:00": 5.0, "10:01": -10.0, "10:02": 0.0, "10:03": 5.0}
    rows = [("BAD", f"2025-01-02 {at}", c, c, c, c, 100, "2025-01-03 06:00", "f") for at, c in closes.items()]
    scored = M.anomalous_tick_detection(clean_ticks(raw_frame(spark, rows))).where("is_anomaly").collect()
    assert {r.tick_at.strftime("%H:%M") for r in scored} >= {"10:01", "10:02"}


def test_anomaly_flags_injected_spike(spark):
    rng = np.random.default_rng(7)
    closes = 100 * np.exp(np.cumsum(rng.normal(0, 1e-3, 300)))
    volumes = np.round(np.exp(rng.normal(5, 0.3, 300))).astype(int)
    rows = []
    for i in range(300):
        minute = f"2025-01-02 {10 + i // 60:02d}:{i % 60:02d}"
        close, volume = round(float(closes[i]), 2), int(volumes[i])
        if i == 150:
            close, volume = round(close * 1.8, 2), 90_000
        rows.append(("SPK", minute, close, close, close, close, volume, "2025-01-03 06:00", "f"))
    from tickbars.operators.clean import clean_ticks
    scored = M.anomalous_tick_detection(clean_ticks(raw_frame(spark, rows)), 6.0)
    flagged = {r.tick_at.strftime("%H:%M") for r in scored.where("is_anomaly").collect()}
    assert "12:30" in flagged
    assert len(flagged) <= 3


def test_blocked_correlation_matches_brute_force(spark):
    import pandas as pd
    rng = np.random.default_rng(3)
    rows = []
    for s in range(30):
        for d in range(60):
            if rng.random() < 0.8:
                value = 0.5 if s == 5 else float(rng.normal())
                rows.append((f"S{s:02d}", date(2025, 1, 1) + timedelta(days=d), value))
    bars_df = spark.createDataFrame(rows, "symbol string, trade_date date, intraday_return_pct double")
    got = {(r.symbol_a, r.symbol_b): (r.n_days, r.correlation) for r in M.return_correlation(bars_df, 20, block_symbols=7).collect()}
    wide = pd.DataFrame(rows, columns=["symbol", "trade_date", "r"]).pivot(index="trade_date", columns="symbol", values="r")
    want = {}
    for a in wide.columns:
        for b in wide.columns:
            both = wide[[a, b]].dropna()
            if a < b and len(both) >= 20:
                flat = both[a].std() == 0 or both[b].std() == 0
                want[(a, b)] = (len(both), None if flat else both[a].corr(both[b]))
    assert got.keys() == want.keys()
    for key, (n, c) in want.items():
        assert got[key][0] == n and (c is None) == (got[key][1] is None)
        if c is not None:
            assert abs(got[key][1] - c) < 1e-9


def test_a_close_too_old_to_weigh_anything_leaves_no_trend(spark):
    rows = [("A", date(1970, 1, 1), Decimal(5)), ("A", date(2025, 1, 2), Decimal(7))]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, close_price decimal(38,9)")
    [row] = M.forecast_next_close(bars).collect()
    assert (row.slope_per_day, row.forecast_close, row.n_bars) == (0.0, 7.0, 2)
