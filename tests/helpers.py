"""Small builders for hand-made raw rows."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from tickbars.schemas import RAW_DDL


def ts(text: str | None) -> datetime | None:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS]'."""
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def raw_frame(spark, rows):
    """rows: (symbol, 'time', open, high, low, close, volume, 'load time', source_file)."""
    data = [
        (s, ts(t), _f(o), _f(h), _f(lo), _f(c), v, ts(load), src)
        for (s, t, o, h, lo, c, v, load, src) in rows
    ]
    return spark.createDataFrame(data, RAW_DDL)


def _f(x):
    return None if x is None else float(x)


def dec(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text).quantize(Decimal("0.000000001"))
