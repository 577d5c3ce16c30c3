"""Hand-computed daily fact for a small raw table with every kind of dirt."""

from __future__ import annotations

from datetime import date

import pytest

from tests.helpers import dec, raw_frame
from tickbars.operators import bars as B
from tickbars.operators import clean as C

A = "2025-01-21 06:00"
B_LOAD = "2025-01-21 07:00"
SRC = "dt=2025-01-21/ticks_2025-01-21.jsonl"

GOLDEN_RAW = [
    (" aaa ", "2025-01-02 14:30", 3, 3.5, 2.9, 3.2, 100, A, SRC),
    ("AAA", "2025-01-02 14:31", 3.2, 9, 3.1, 3.9, 999, A, SRC),
    ("aaa", "2025-01-02 14:31", 3.2, 4.1, 3.1, 4, 200, B_LOAD, SRC),
    ("AAA", "2025-01-03 04:30", 4, 5, 4, 5, 50, A, SRC),
    ("AAA", "2025-01-08 14:30", 5, 5, 4, 4, 10, A, SRC),
    ("AAA", "2025-01-09 14:30", 4, 8, 4, 8, 10, A, SRC),
    ("\tbbb\n", "2025-01-02 14:30", 0, 2, 0, 2, None, A, SRC),
    ("BBB", "2025-01-03 14:30", None, 3, 2, 2.5, 5, A, SRC),
    ("BBB", "2025-01-03 14:31", 2.5, 3, 2.5, 3, None, A, SRC),
    ("BBB", "2025-01-03 14:31", 9, 9, 9, 9, 9, None, SRC),
    (None, "2025-01-02 14:30", 1, 1, 1, 1, 1, A, SRC),
    ("BBB", None, 1, 1, 1, 1, 1, A, SRC),
    ("CCC", "2025-01-02 14:30", 3, 4.1, 3, 4.000000004, 1, A, SRC),
    ("CCC", "2025-01-20 14:30", 10.24, 10.25, 10.24, 10.25, 1, A, SRC),
]

# symbol, trade_date, open, high, low, close, volume, ticks, return, 7-day mean close
GOLDEN_FACT = [
    ("AAA", date(2025, 1, 2), "3", "4.1", "2.9", "4", 300, 2, "0.333333333", "4"),
    ("AAA", date(2025, 1, 3), "4", "5", "4", "5", 50, 1, "0.25", "4.5"),
    ("AAA", date(2025, 1, 8), "5", "5", "4", "4", 10, 1, "-0.2", "4.333333333"),
    ("AAA", date(2025, 1, 9), "4", "8", "4", "8", 10, 1, "1", "5.666666667"),
    ("BBB", date(2025, 1, 2), "0", "2", "0", "2", None, 1, None, "2"),
    ("BBB", date(2025, 1, 3), None, "3", "2", "3", 5, 2, None, "2.5"),
    ("CCC", date(2025, 1, 2), "3", "4.1", "3", "4.000000004", 1, 1, "0.333333335", "4.000000004"),
    ("CCC", date(2025, 1, 20), "10.24", "10.25", "10.24", "10.25", 1, 1, "0.000976563", "10.25"),
]


@pytest.fixture(scope="module")
def golden_raw(spark):
    return raw_frame(spark, GOLDEN_RAW)


def test_clean_ticks_dedups_after_normalizing(golden_raw):
    ticks = C.clean_ticks(golden_raw)
    assert ticks.count() == 10
    aaa = {r.tick_at.strftime("%H:%M"): r for r in ticks.where("symbol = 'AAA' and to_date(tick_at) = '2025-01-02'").collect()}
    assert aaa["14:31"].volume == 200
    bbb = ticks.where("symbol = 'BBB' and tick_at = timestamp'2025-01-03 14:31:00'").collect()
    assert bbb[0].volume is None and bbb[0]._ingested_at is not None


def test_golden_fact(golden_raw):
    fact = B.daily_prices(B.daily_ohlc(C.clean_ticks(golden_raw)))
    got = sorted(tuple(r) for r in fact.collect())
    want = [
        (s, d, dec(o), dec(h), dec(lo), dec(c), v, n, dec(r), dec(a))
        for (s, d, o, h, lo, c, v, n, r, a) in GOLDEN_FACT
    ]
    assert got == sorted(want)


def test_fact_schema(golden_raw):
    fact = B.daily_prices(B.daily_ohlc(C.clean_ticks(golden_raw)))
    assert fact.schema.simpleString() == (
        "struct<symbol:string,trade_date:date,open_price:decimal(38,9),high_price:decimal(38,9),"
        "low_price:decimal(38,9),close_price:decimal(38,9),total_volume:bigint,tick_count:bigint,"
        "intraday_return_pct:decimal(38,9),close_price_7d_avg:decimal(38,9)>"
    )


def test_nonfinite_price_fails(spark):
    bad = raw_frame(spark, [("AAA", "2025-01-02 14:30", float("nan"), 1, 1, 1, 1, A, SRC)])
    with pytest.raises(Exception, match="non-finite"):
        C.clean_ticks(bad).collect()


def test_input_order_does_not_matter(spark, golden_raw):
    shuffled = golden_raw.repartition(5).orderBy("volume")
    a = sorted(tuple(r) for r in C.clean_ticks(golden_raw).collect())
    b = sorted(tuple(r) for r in C.clean_ticks(shuffled).collect())
    assert a == b
