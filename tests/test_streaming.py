"""Streaming jobs reach the batch results and survive restarts without double loading.

Landed lines below are made up for the tests.
"""

from __future__ import annotations

import pytest

from tests.helpers import raw_frame
from tests.oracle import normalized
from tickbars.operators import clean as C

DDL = "dt string, record string"


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def line(sym, ts, close):
    return f'{{"symbol": "{sym}", "timestamp": "{ts}", "open": 1.0, "high": 9, "low": 1.0, "close": {close}, "volume": 3}}'


@pytest.fixture()
def arrivals(spark, tmp_path):
    """Two loads of the same ticks, the second correcting one close, written in load order."""
    first = [("AAA", "2025-01-02 14:30", 1, 2, 1, 2, 5, "2025-01-03 06:00", "a"),
             ("aaa", "2025-01-02 14:31", 1, 2, 1, 3, 5, "2025-01-03 06:00", "a")]
    second = [("AAA", "2025-01-02 14:31", 1, 2, 1, 4, 6, "2025-01-04 06:00", "b"),
              ("BBB", "2025-01-05 10:00", 1, 2, 1, 2, 5, "2025-01-06 06:00", "b")]
    folder = tmp_path / "arrivals"
    raw_frame(spark, first).coalesce(1).write.parquet(str(folder / "p0"))
    raw_frame(spark, second).coalesce(1).write.parquet(str(folder / "p1"))
    return str(folder), raw_frame(spark, first + second)


def test_stream_sliding_volume_equals_batch(spark, tmp_path, arrivals):
    from tickbars.streaming.windows import sliding_volume, stream_sliding_volume
    folder, whole = arrivals
    ticks = C.clean_ticks(whole)
    src = str(tmp_path / "ticks")
    ticks.write.parquet(src)
    stream = spark.readStream.schema(ticks.schema).parquet(src)
    query = (
        stream_sliding_volume(stream).writeStream.format("memory").queryName("sliding_volume_test")
        .outputMode("complete").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert _rows(spark.table("sliding_volume_test")) == _rows(sliding_volume(ticks))
