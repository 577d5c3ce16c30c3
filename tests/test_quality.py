"""Quality checks and freshness on hand-built rows with known violations."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.helpers import raw_frame
from tickbars.operators import bars as B
from tickbars.operators import clean as C
from tickbars.operators import quality as Q

LOAD = "2025-02-03 20:00"
SRC = "dt=2025-02-04/ticks_2025-02-04.jsonl"

VIOLATIONS = [
    ("NEG", "2025-02-03 14:30", 1, 1, 1, 0, 1, LOAD, SRC),
    ("NEG", "2025-02-03 14:31", 1, 1, 1, -1, 1, LOAD, SRC),
    ("NUL", "2025-02-03 14:30", 1, None, 1, None, 1, LOAD, SRC),
    ("INV", "2025-02-03 14:30", 5, 4, 6, 5, 1, LOAD, SRC),
    ("MSK", "2025-02-03 14:30", 5, 4, 6, 5, 1, LOAD, SRC),
    ("MSK", "2025-02-03 14:31", 5, 7, 3, 5, 1, LOAD, SRC),
    ("  ", "2025-02-03 14:30", 1, 1, 1, 1, 1, LOAD, SRC),
]


@pytest.fixture(scope="module")
def checked(spark):
    ticks = C.clean_ticks(raw_frame(spark, VIOLATIONS))
    fact = B.daily_prices(B.daily_ohlc(ticks))
    return ticks, fact


def test_gate_counts(checked):
    ticks, fact = checked
    report = {r.check_id: r.failures for r in Q.quality_gate(ticks, fact).collect()}
    assert [report[i] for i in range(1, 12)] == [0, 0, 1, 2, 0, 0, 0, 1, 1, 0, 1]
    with pytest.raises(Q.QualityGateError):
        Q.enforce(Q.quality_gate(ticks, fact))


def test_blank_symbol_is_kept(checked):
    ticks, _ = checked
    assert ticks.where("symbol = ''").count() == 1


def test_range_and_expression(checked):
    ticks, fact = checked
    assert sorted(r.symbol for r in Q.check_range(ticks).collect()) == ["NEG", "NEG"]
    assert [r.symbol for r in Q.check_expression(fact).collect()] == ["INV"]


def test_unique_on_raw_forms(spark):
    rows = [
        ("aaa", "2025-01-02 14:31", 1, 1, 1, 1, 1, LOAD, SRC),
        ("AAA", "2025-01-02 14:31", 1, 1, 1, 1, 1, LOAD, SRC),
        ("AAA", "2025-01-02 14:31", 1, 1, 1, 1, 1, LOAD, SRC),
        (None, "2025-01-02 14:31", 1, 1, 1, 1, 1, LOAD, SRC),
        ("AAA", None, 1, 1, 1, 1, 1, LOAD, SRC),
    ]
    found = {(r.form, r.symbol): r.occurrences for r in Q.check_unique(raw_frame(spark, rows)).collect()}
    assert found == {("raw", "AAA"): 2, ("normalized", "AAA"): 3}


@pytest.mark.parametrize(
    "age, status",
    [
        (timedelta(hours=26), "pass"),
        (timedelta(hours=26, seconds=1), "warn"),
        (timedelta(hours=48), "warn"),
        (timedelta(hours=48, seconds=1), "error"),
    ],
)
def test_freshness_boundaries(spark, age, status):
    raw = raw_frame(spark, [("AAA", "2025-01-02 14:31", 1, 1, 1, 1, 1, "2025-01-03 06:00", SRC)])
    as_of = datetime(2025, 1, 3, 6, 0) + age
    row = Q.check_freshness(raw, as_of).first()
    assert row.status == status
    assert row.age_seconds == int(age.total_seconds())


def test_freshness_without_loads(spark):
    raw = raw_frame(spark, [("AAA", "2025-01-02 14:31", 1, 1, 1, 1, 1, None, SRC)])
    assert Q.check_freshness(raw).first().status == "error"
