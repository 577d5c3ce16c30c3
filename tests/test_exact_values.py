"""Ratios of extreme prices, failing casts and load times in any time zone, on hand-made rows."""

from __future__ import annotations

import os
import time

import pytest

from tests.helpers import raw_frame
from tickbars.operators import clean as C


def day(spark, open_price, close, volume=100):
    low, high = sorted((open_price, close))
    return C.clean_ticks(raw_frame(spark, [("A", "2025-01-02 10:00", open_price, high, low, close, volume, None, None)]))


def test_casting_fails_on_nan_even_for_a_count(spark):
    raw = raw_frame(spark, [("A", "2025-01-02 10:00", float("nan"), 1, 1, 1, 1, None, None)])
    with pytest.raises(Exception, match="non-finite"):
        C.cast_prices(raw).count()


@pytest.fixture
def tokyo():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    yield
    os.environ.pop("TZ")
    if before is not None:
        os.environ["TZ"] = before
    time.tzset()
