"""From the append-only raw table to clean ticks.

Raw rows carry untidy symbols, NULL keys and repeated loads of the same minute.
Cleaning drops rows without a key, normalizes the symbol, types the prices as
exact decimals and keeps, per (symbol, minute), the most recently loaded row.

The winner of a key is the row with the greatest (_ingested_at, _source_file,
open, high, low, close, volume), each NULL losing to any value. That tuple plus
the key is the whole output row, so the winner is one ``max`` over a struct:
an aggregation, which Spark runs partially before the shuffle. Repeated copies
of one tick therefore collapse inside each input task, and a hot key (one tick
loaded many times, or one symbol holding a large share of all rows) never
concentrates its copies in a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.decimals import price_from_double
from tickbars.functions.symbols import normalize_symbol
from tickbars.schemas import CLEAN_COLUMNS, PRICE_FIELDS, RAW_COLUMNS

VALUE_FIELDS = PRICE_FIELDS + ["volume"]
NON_FINITE = "non-finite price in a keyed raw row"


def drop_null_keys(raw: DataFrame) -> DataFrame:
    """Raw rows whose symbol and timestamp are both present; everything else is kept as is."""
    return raw.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())


def normalize_symbols(df: DataFrame, column: str = "symbol") -> DataFrame:
    """Replace ``column`` by its normalized spelling (edge whitespace removed, upper case)."""
    return df.withColumn(column, normalize_symbol(column))


def latest_wins(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple (NULL below any value).

    ``order`` lists the ranking columns, most significant first; ``values`` lists
    further payload columns. The result has the key columns, then ``order`` and
    ``values`` flattened back out. Struct comparison ranks NULL fields lowest, so
    ``max`` implements "latest load wins, NULL load times last" directly.
    """
    packed = F.struct(*[F.col(c) for c in order + values]).alias("winner")
    return df.groupBy(*keys).agg(F.max(packed).alias("winner")).select(
        *keys, *[F.col("winner")[c].alias(c) for c in order + values]
    )


def dedup_latest(raw: DataFrame, *by: str) -> DataFrame:
    """One raw row per (normalized symbol, timestamp): the most recently ingested one.

    Ties go to the greatest _source_file, then the greatest open, high, low, close,
    volume; NULL always loses. Values stay raw doubles. ``by`` names columns that tell several raw tables apart.
    """
    keyed = normalize_symbols(drop_null_keys(raw))
    winners = latest_wins(keyed, [*by, "symbol", "timestamp"], ["_ingested_at", "_source_file"] + VALUE_FIELDS, [])
    return winners.select(*by, *RAW_COLUMNS)


def cast_prices(raw: DataFrame) -> DataFrame:
    """Keyed raw rows in the clean schema, without deduplication.

    Symbols are normalized, ``timestamp`` becomes ``tick_at`` and each price
    becomes NUMERIC(38,9); a NaN or infinite price fails the query.
    """
    keyed = fail_on_non_finite(drop_null_keys(raw))
    return keyed.select(
        normalize_symbol("symbol").alias("symbol"),
        F.col("timestamp").cast("timestamp").alias("tick_at"),
        *[price_from_double(c).alias(f"{c}_price") for c in PRICE_FIELDS],
        F.col("volume").cast("long").alias("volume"),
        F.col("_ingested_at"),
        F.col("_source_file"),
    )


def has_non_finite() -> Column:
    """Whether any price of a raw row is NaN or infinite."""
    bad = F.lit(False)
    for c in PRICE_FIELDS:
        bad = bad | F.coalesce(F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf"))), F.lit(False))
    return bad


def fail_on_non_finite(df: DataFrame) -> DataFrame:
    """Fail the query when any price of a row is NaN or infinite; otherwise pass rows through.

    The check is a filter predicate, so it runs however the result is used.
    """
    guard = F.when(has_non_finite(), F.raise_error(F.lit(NON_FINITE))).otherwise(F.lit(True))
    return df.where(guard.cast("boolean"))


def clean_ticks(raw: DataFrame) -> DataFrame:
    """Typed, normalized ticks with one row per (symbol, tick_at), latest load winning.

    Every keyed row is checked for non-finite prices, the winners are picked on
    the raw doubles (compact 8-byte sort and aggregation buffers), and only the
    winners are converted to exact decimals.
    """
    return newest_ticks(fail_on_non_finite(normalize_symbols(drop_null_keys(raw))))


def newest_ticks(keyed: DataFrame, *implied: str) -> DataFrame:
    """The newest version of each tick of keyed rows whose symbols are normalized, typed.

    ``implied`` names columns that follow from symbol and time. They are grouped by as well and kept, so that rows stored
    by them stay where they are.
    """
    keys = ["symbol", *implied, "timestamp"]
    winners = latest_wins(keyed, keys, ["_ingested_at", "_source_file"] + VALUE_FIELDS, [])
    return winners.select(
        "symbol", *implied,
        F.col("timestamp").cast("timestamp").alias("tick_at"),
        *[price_from_double(c).alias(f"{c}_price") for c in PRICE_FIELDS],
        F.col("volume").cast("long").alias("volume"),
        "_ingested_at",
        "_source_file",
    )
