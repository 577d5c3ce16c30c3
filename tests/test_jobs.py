"""Composed jobs: publication, replays, backfills and resumed loads on small built inputs.

Landed lines and provider responses below are made up for the tests.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.helpers import raw_frame
from tests.oracle import normalized
from tickbars.operators import quality as Q
from tickbars.plans import jobs as J
from tickbars.plans.publish import FactStore

SRC = "seed"
LANDED_DDL = "dt string, file_path string, line_no bigint, line string"


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def line(sym, ts, close, volume=10):
    return f'{{"symbol": "{sym}", "timestamp": "{ts}", "open": 1.0, "high": {max(close, 1.0)}, "low": 1.0, "close": {close}, "volume": {volume}}}'


@pytest.fixture()
def landed(spark):
    rows = [
        ("2025-01-04", "zone/dt=2025-01-04/a.jsonl", 0, line("AAA", "2025-01-03T14:30:00Z", 3)),
        ("2025-01-04", "zone/dt=2025-01-04/a.jsonl", 1, line(" bbb ", "2025-01-03T14:31:00Z", 4)),
        ("2025-01-05", "zone/dt=2025-01-05/a.jsonl", 0, '{"symbol": "AAA", "volume": 1.5}'),
        ("2025-01-06", "zone/dt=2025-01-06/a.jsonl", 0, line("AAA", "2025-01-05T14:30:00Z", 5)),
    ]
    return spark.createDataFrame(rows, LANDED_DDL)


def test_failed_build_keeps_previous_fact(spark, tmp_path):
    store_root = str(tmp_path / "store")
    good = raw_frame(spark, [("AAA", "2025-01-02 14:30", 1, 2, 1, 2, 5, "2025-01-03 06:00", SRC)])
    first = J.build_and_publish_fact(spark, good, store_root)
    assert first.published
    bad = good.unionByName(raw_frame(spark, [("BBB", "2025-01-02 14:30", 1, 2, 1, 0, 5, "2025-01-03 06:00", SRC)]))
    with pytest.raises(Q.QualityGateError):
        J.build_and_publish_fact(spark, bad, store_root)
    store = FactStore(spark, store_root)
    assert store.current_version() == first.version
    assert _rows(store.current()) == _rows(first.candidate)


def test_rebuild_is_repeatable(spark, tmp_path):
    raw = raw_frame(spark, [("AAA", "2025-01-02 14:30", 1, 2, 1, 2, 5, "2025-01-03 06:00", SRC)])
    a = J.build_and_publish_fact(spark, raw, str(tmp_path / "s"))
    b = J.build_and_publish_fact(spark, raw, str(tmp_path / "s"))
    assert _rows(a.candidate) == _rows(b.candidate) and a.version != b.version
