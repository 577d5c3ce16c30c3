"""Bar versions against bars rebuilt as of every load, and drawdowns of small price histories."""

from __future__ import annotations

import random
from datetime import date, timedelta

from tests.helpers import dec, raw_frame
from tickbars.operators.bars import daily_ohlc
from tickbars.operators.clean import clean_ticks
from tickbars.operators.history import loaded_by
from tickbars.operators.versions import VALUES, bar_version_history

LOADS = [f"2025-01-{day:02d} 06:00" for day in range(3, 14)]


def test_versions_equal_the_bars_as_of_every_load(spark):
    rng = random.Random(5)
    rows = []
    for load in [None, *LOADS]:
        for _ in range(rng.randint(0, 5)):
            price, minute = rng.choice([None, 1, 2, 3]), rng.randint(0, 4)
            symbol = rng.choice(["AAA", " aaa", "BBB"])
            rows.append((symbol, f"2025-01-02 14:3{minute}", price, price, price, price, rng.choice([None, 5]), load, "f"))
    raw = raw_frame(spark, rows)
    versions = bar_version_history(raw).collect()
    moments = spark.createDataFrame([(load,) for load in LOADS], "t string").selectExpr("cast(t AS timestamp) AS t")
    for moment in [r.t for r in moments.collect()]:
        held = {
            (v.symbol, tuple(v[c] for c in VALUES)) for v in versions
            if (v.valid_from is None or v.valid_from <= moment) and (v.valid_to is None or v.valid_to > moment)
        }
        bars = daily_ohlc(clean_ticks(loaded_by(raw, moment.astimezone()))).collect()
        assert held == {(b.symbol, tuple(b[c] for c in VALUES)) for b in bars}


def test_only_changes_make_versions(spark):
    def tick(close, load):
        return ("AAA", "2025-01-02 14:30", 1, 9, 1, close, 5, load, "f")

    raw = raw_frame(spark, [tick(2, None), tick(2, LOADS[0]), tick(3, LOADS[1]), tick(3, LOADS[2]), tick(2, LOADS[3])])
    versions = sorted(bar_version_history(raw).collect(), key=lambda v: v.version)
    assert [(v.version, v.close_price) for v in versions] == [(1, dec("2")), (2, dec("3")), (3, dec("2"))]
    assert versions[0].valid_from is None and versions[2].valid_to is None
    assert [v.valid_to for v in versions[:2]] == [v.valid_from for v in versions[1:]]


def _bars(spark, closes):
    days = [date(2025, 1, 1) + timedelta(days=i) for i in range(len(closes))]
    rows = [("AAA", day, dec(close)) for day, close in zip(days, closes)]
    return days, spark.createDataFrame(rows, "symbol string, trade_date date, close_price decimal(38,9)")
