"""Bad ticks held back from the fact, sessions across midnight, and days that were delivered in part. All rows are made up."""

from __future__ import annotations

from datetime import date, timedelta, timezone

from tests.helpers import dec, raw_frame, ts
from tickbars.operators.audit import partial_days
from tickbars.operators.bars import daily_ohlc, session_bars
from tickbars.operators.clean import clean_ticks
from tickbars.plans.quarantine import quarantine_and_publish

GOOD = [
    ("a", "2025-01-02 14:30", 1, 3, 1, 2, 5, "2025-01-02 20:00", "f1"),
    ("b", "2025-01-02 14:30", None, 3, None, 2, None, "2025-01-02 20:00", "f1"),
]
BAD = [
    ("A", "2025-01-02 14:30", 1, 3, 1, 0, 5, "2025-01-03 20:00", "f2"),  # a later load of a good tick
    ("A", "2025-01-02 14:30", 1, 3, 1, 0, 5, "2025-01-03 20:00", "f2"),
    ("a", "2025-01-02 14:31", "nan", 3, 1, 2, 5, "2025-01-02 20:00", "f1"),
    ("a", "2025-01-02 14:32", 1, "inf", 1, 2, 5, "2025-01-02 20:00", "f1"),
    ("a", "2025-01-02 14:33", 1, 3, 1, None, 5, "2025-01-02 20:00", "f1"),
    ("a", "2025-01-02 14:34", 1, None, 1, 2, 5, "2025-01-02 20:00", "f1"),
    ("a", "2025-01-02 14:35", 1, 1, 3, 2, 5, "2025-01-02 20:00", "f1"),
    ("a", "2025-01-02 14:36", 1, 3, 1, 1e-10, 5, "2025-01-02 20:00", "f1"),  # rounds to 0
    ("c", "2025-01-02 14:30", 1, 3, 1, -2, 5, "2025-01-02 20:00", "f1"),
    (None, "2025-01-02 14:30", 1, 3, 1, -2, 5, "2025-01-02 20:00", "f1"),
]


def test_bad_rows_change_only_their_count(spark, tmp_path):
    clean = quarantine_and_publish(spark, raw_frame(spark, GOOD), f"{tmp_path}/clean").orderBy("symbol").collect()
    mixed = quarantine_and_publish(spark, raw_frame(spark, GOOD + BAD), f"{tmp_path}/mixed").orderBy("symbol").collect()
    assert [row[:-1] for row in clean] == [row[:-1] for row in mixed]
    assert [row.held_back for row in clean] == [0, 0] and [row.held_back for row in mixed] == [8, 0]
    held = spark.read.parquet(f"{tmp_path}/mixed/held_back/*").groupBy("reason").count()
    assert dict(held.collect()) == {
        "price_not_finite": 2, "no_close": 1, "no_high": 1, "close_not_positive": 4, "high_below_low": 1,
    }


def test_sessions_end_with_a_pause_of_more_than_eight_hours(spark):
    times = ["1969-12-31 20:00", "1970-01-01 04:00", "1970-01-01 12:00:01", "1970-01-01 13:00", "1970-01-03 00:00"]
    rows = [("a", time, i, i + 1, i, i + 1, 1, None, None) for i, time in enumerate(times)]
    got = session_bars(clean_ticks(raw_frame(spark, rows))).orderBy("session_start").collect()
    utc = lambda time: time.astimezone(timezone.utc)
    assert [(utc(row.session_start), utc(row.session_end), row.open_price, row.close_price, row.tick_count) for row in got] == [
        (ts(times[0]), ts(times[1]), dec("0"), dec("2"), 2),
        (ts(times[2]), ts(times[3]), dec("2"), dec("4"), 2),
        (ts(times[4]), ts(times[4]), dec("4"), dec("5"), 1),
    ]


def test_thin_and_missing_days(spark):
    """Four ticks each Thursday for four weeks, then two (enough), one, and none while another symbol trades on."""
    day = lambda week: (date(2025, 1, 2) + timedelta(weeks=week)).isoformat()
    counts = {0: 4, 1: 4, 2: 4, 3: 4, 4: 2, 5: 1}
    rows = [("a", f"{day(week)} 14:{i:02}", 1, 1, 1, 1, 1, None, None) for week, n in counts.items() for i in range(n)]
    rows.append(("b", f"{day(9)} 14:00", 1, 1, 1, 1, 1, None, None))
    got = partial_days(daily_ohlc(clean_ticks(raw_frame(spark, rows)))).orderBy("trade_date").collect()
    assert [(row.symbol, row.trade_date.isoformat(), row.ticks, row.usual_ticks) for row in got] == [
        ("A", day(5), 1, 3.5), ("A", day(6), 0, 2.75), ("A", day(7), 0, 7 / 3),
    ]
