"""The fact through the lens of load time: as of a time, differences, late ticks, incremental merges.

Because the raw table is append-only and every row carries its load time,
the fact as it stood at any earlier time is the fact over the rows loaded by
then. Rows loaded later change only the bars of their (symbol, UTC date) and
the seven-day means of that date and the six following days.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.decimals import price_from_double, round_ratio
from tickbars.functions.symbols import normalize_symbol
from tickbars.operators.bars import calendar_window, daily_ohlc, daily_prices, ohlc_aggregates, price_change
from tickbars.operators.clean import VALUE_FIELDS, clean_ticks, drop_null_keys, fail_on_non_finite, normalize_symbols
from tickbars.schemas import BAR_COLUMNS, FACT_COLUMNS, PRICE_FIELDS

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
FACT_KEY = ["symbol", "trade_date"]
VALUE_COLUMNS = [c for c in FACT_COLUMNS if c not in FACT_KEY]
BAR_VALUES = [c for c in BAR_COLUMNS if c not in FACT_KEY]


def loaded_by(raw: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Raw rows loaded at or before ``as_of``; rows without a load time count as loaded first."""
    return raw.where(_loaded_by(as_of))


def _loaded_by(as_of: datetime | Column) -> Column:
    time = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return F.coalesce(F.col("_ingested_at") <= time, F.col("_ingested_at").isNull())


def fact_from_raw(raw: DataFrame) -> DataFrame:
    return daily_prices(daily_ohlc(clean_ticks(raw)))


def daily_prices_as_of(raw: DataFrame, as_of: datetime) -> DataFrame:
    """The daily price fact built from only the rows loaded by ``as_of``."""
    return fact_from_raw(loaded_by(raw, as_of))


def compare_facts(raw: DataFrame, old: Column, new: Column) -> DataFrame:
    """The facts over two selections of raw rows side by side, from one pass over the rows.

    ``old`` and ``new`` are conditions that are never NULL. Each tick keeps its winner among either selection. Returns one
    row per bar of either fact, with the values of the one as ``old_...`` and of the other as ``new_...``; the tick count of a
    bar that a fact lacks is 0.
    """
    keyed = fail_on_non_finite(normalize_symbols(drop_null_keys(raw.where(old | new))))
    version = F.struct("_ingested_at", "_source_file", *VALUE_FIELDS)
    ticks = keyed.groupBy("symbol", "timestamp").agg(
        F.max(F.when(old, version)).alias("old"), F.max(F.when(new, version)).alias("new")
    )
    sides, week = ("old", "new"), calendar_window("symbol", "trade_date", -6)
    typed = ticks.select(
        "symbol", F.to_date("timestamp").alias("trade_date"),
        *[F.when(F.col(side).isNotNull(), F.col("timestamp")).alias(f"{side}_at") for side in sides],
        *[price_from_double(F.col(side)[name]).alias(f"{side}_{name}_price") for side in sides for name in PRICE_FIELDS],
        *[F.col(side)["volume"].alias(f"{side}_volume") for side in sides],
    )
    bars = typed.groupBy(*FACT_KEY).agg(*[
        value.alias(f"{side}_{name}")
        for side in sides
        for name, value in zip(BAR_VALUES, [
            *ohlc_aggregates(f"{side}_at", f"{side}_"), F.sum(f"{side}_volume"), F.count(f"{side}_at"),
        ])
    ])
    for side in sides:
        first, last = F.col(f"{side}_open_price"), F.col(f"{side}_close_price")
        bars = bars.withColumn(f"{side}_intraday_return_pct", round_ratio(price_change(last, first), first))
    mean = lambda close: round_ratio(F.sum(close).over(week), F.count(close).over(week))
    means = {side: F.when(F.col(f"{side}_tick_count") > 0, mean(f"{side}_close_price")) for side in sides}
    return bars.select("*", *[means[side].alias(f"{side}_close_price_7d_avg") for side in sides])


def _changed(names: list[str]) -> Column:
    """Whether any of the values differs between the two sides of a comparison."""
    return reduce(or_, [~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in names])


def fact_diff_between_loads(raw: DataFrame, t1: datetime, t2: datetime) -> DataFrame:
    """Bars whose values differ between the fact as of ``t1`` and as of ``t2``.

    In an append-only table no key can disappear, so 'removed' cannot occur.
    """
    both = compare_facts(raw, _loaded_by(t1), _loaded_by(t2))
    return both.where(_changed(VALUE_COLUMNS)).select(
        *FACT_KEY, F.when(F.col("old_tick_count") == 0, "added").otherwise("changed").alias("change"),
        F.col("old_close_price").alias("old_close"), F.col("new_close_price").alias("new_close"),
        F.col("old_close_price_7d_avg").alias("old_avg"), F.col("new_close_price_7d_avg").alias("new_avg"),
    )


def _keyed_with_date(raw: DataFrame) -> DataFrame:
    """Keyed raw rows with the normalized symbol and UTC trade date as join keys."""
    return drop_null_keys(raw).withColumn("_sym", normalize_symbol("symbol")).withColumn(
        "_date", F.to_date("timestamp")
    )


def late_tick_impact(raw: DataFrame) -> DataFrame:
    """Bars and means that ticks loaded after a bar's first load changed.

    The bar as first published is built from the rows loaded no later than the
    earliest load time among the bar's clean ticks (rows without a load time
    count as loaded first); its means are those of that first-published fact.
    """
    ticks = clean_ticks(raw)
    first_load = ticks.groupBy(F.col("symbol").alias("_sym"), F.to_date("tick_at").alias("_date")).agg(
        F.min("_ingested_at").alias("_first_load")
    )
    rows = _keyed_with_date(raw).join(first_load, ["_sym", "_date"])
    both = compare_facts(rows, _loaded_by(F.col("_first_load")), F.lit(True))
    bar_changed, avg_changed = _changed(BAR_VALUES), _changed(["close_price_7d_avg"]) | (F.col("old_tick_count") == 0)
    return both.where(bar_changed | avg_changed).select(
        *FACT_KEY, bar_changed.alias("bar_changed"), avg_changed.alias("avg_changed")
    )


def median_load_time(raw: DataFrame) -> datetime:
    """The lower median of the non-NULL load times (exact; buffers hold one count per distinct load)."""
    micros = raw.where(F.col("_ingested_at").isNotNull()).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(_ingested_at))").alias("m")
    ).first()["m"]
    return None if micros is None else EPOCH + timedelta(microseconds=int(micros))


def touched_bars(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """(symbol, trade_date) of the keyed rows loaded after ``cutoff``."""
    late = _keyed_with_date(raw).where(F.col("_ingested_at") > F.lit(cutoff).cast("timestamp"))
    return late.select(F.col("_sym").alias("symbol"), F.col("_date").alias("trade_date")).distinct()


def splice_bars(base_fact: DataFrame, rebuilt: DataFrame, touched: DataFrame, days: int = 7) -> DataFrame:
    """Fact rows after replacing the ``touched`` bars of ``base_fact`` by ``rebuilt`` ones.

    Returns the rows of the touched bars and of the ``days - 1`` days after each,
    with the means recomputed. Only bars that a recomputed mean covers are read
    from ``base_fact``: those of the days around each touched bar.
    """
    kept = base_fact.select(*BAR_COLUMNS).join(touched, FACT_KEY, "left_anti")
    around = kept.join(_days_around(touched, 1 - days, days - 1), FACT_KEY, "left_semi")
    refreshed = daily_prices(around.unionByName(rebuilt.select(*BAR_COLUMNS)), days)
    return refreshed.join(_days_around(touched, 0, days - 1), FACT_KEY, "left_semi")


def _days_around(touched: DataFrame, first: int, last: int) -> DataFrame:
    """The keys from ``first`` to ``last`` days after each touched bar."""
    days = F.sequence(F.date_add("trade_date", first), F.date_add("trade_date", last))
    return touched.select("symbol", F.explode(days).alias("trade_date")).distinct()
