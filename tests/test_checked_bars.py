"""Bars and the counts of the tick checks in one pass. All ticks are made up."""

from __future__ import annotations

from datetime import datetime

from tickbars.operators.bars import daily_ohlc
from tickbars.operators.clean import clean_ticks
from tickbars.operators.quality import TICK_COUNTS, checked_bars
from tickbars.schemas import BAR_COLUMNS, RAW_DDL


def tick(minute, close, symbol="AAA", load=1, opened=0.1, day=2):
    at = datetime(2025, 1, day, 14, minute)
    return (symbol, at, opened, 3.0000000005, None, close, 5, datetime(2025, 1, 9, load), "file")


def test_checked_bars_are_the_daily_bars_with_counts(spark):
    rows = [
        tick(0, 9.0), tick(0, 1.23456789051, " aaa", load=2), tick(1, None), tick(2, 4e-10), tick(3, 6e-10),
        tick(4, -1.0, opened=None), tick(5, 2.0, day=3), tick(6, 2.0, None), tick(0, None, "BBB", opened=None),
    ]
    raw = spark.createDataFrame(rows, RAW_DDL)
    checked = checked_bars(raw)
    assert sorted(checked.select(*BAR_COLUMNS).collect(), key=str) == sorted(daily_ohlc(clean_ticks(raw)).collect(), key=str)
    counts = {(r.symbol, r.trade_date.day): tuple(r[name] for name in TICK_COUNTS) for r in checked.collect()}
    # A close that rounds to zero is not above it.
    assert counts == {("AAA", 2): (0, 0, 1, 2, 0), ("AAA", 3): (0, 0, 0, 0, 0), ("BBB", 2): (0, 0, 1, 0, 0)}
