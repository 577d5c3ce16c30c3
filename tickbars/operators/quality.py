"""Data-quality checks on clean ticks and the daily fact, and the gate that enforces them.

Every check returns its violations (or their count) as a DataFrame; nothing is
collected except the final eleven-row report, which is bounded by construction.
Checks that share an input are evaluated in one aggregation pass over it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.decimals import PRICE_TYPE, price_from_double
from tickbars.functions.symbols import normalize_symbol
from tickbars.operators import clean as C
from tickbars.operators.bars import intraday_return_expr, ohlc_aggregates
from tickbars.schemas import BAR_COLUMNS, CLEAN_PRICE_COLUMNS, PRICE_FIELDS

# The eleven checks that guard publication: (id, model, what it counts).
GATE_CHECKS = [
    (1, "clean_ticks", "symbol is NULL"),
    (2, "clean_ticks", "tick_at is NULL"),
    (3, "clean_ticks", "close_price is NULL"),
    (4, "clean_ticks", "close_price is not > 0"),
    (5, "clean_ticks", "(symbol, tick_at) repeated"),
    (6, "fact", "symbol is NULL"),
    (7, "fact", "trade_date is NULL"),
    (8, "fact", "close_price is NULL"),
    (9, "fact", "high_price is NULL"),
    (10, "fact", "(symbol, trade_date) repeated"),
    (11, "fact", "high_price < low_price"),
]

#: What checks 1 to 5 count, as columns of bars.
TICK_COUNTS = ["null_symbols", "null_times", "null_closes", "closes_not_positive", "repeated_ticks"]

NOT_NULL_COLUMNS = [
    ("clean_ticks", "symbol"), ("clean_ticks", "tick_at"), ("clean_ticks", "close_price"),
    ("fact", "symbol"), ("fact", "trade_date"), ("fact", "close_price"), ("fact", "high_price"),
]

FRESHNESS_WARN_HOURS = 26
FRESHNESS_ERROR_HOURS = 48


class QualityGateError(RuntimeError):
    """Raised when at least one gate check has violations; ``failed_checks`` holds their ids."""

    def __init__(self, message: str, failed_checks: list[int]):
        super().__init__(message)
        self.failed_checks = sorted(failed_checks)


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _counts_as_rows(one_row: DataFrame, labels: list[tuple], label_names: list[str]) -> DataFrame:
    """Turn a one-row frame of counts c0, c1, ... into one row per label."""
    parts = []
    for i, label in enumerate(labels):
        cols = [F.lit(v).alias(n) for v, n in zip(label, label_names)]
        parts.append(F.struct(*cols, F.col(f"c{i}").cast("long").alias("failures")))
    return one_row.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


def check_not_null(ticks: DataFrame, fact: DataFrame) -> DataFrame:
    """NULL counts of the seven required columns: (model, column_name, failures, status)."""
    tick_cols = [c for m, c in NOT_NULL_COLUMNS if m == "clean_ticks"]
    fact_cols = [c for m, c in NOT_NULL_COLUMNS if m == "fact"]
    t = ticks.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(tick_cols)])
    f = fact.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(fact_cols)])
    rows = _counts_as_rows(t, [("clean_ticks", c) for c in tick_cols], ["model", "column_name"]).unionByName(
        _counts_as_rows(f, [("fact", c) for c in fact_cols], ["model", "column_name"])
    )
    return rows.withColumn("status", _status(F.col("failures")))


def check_range(ticks: DataFrame, column: str = "close_price", lower=0, inclusive: bool = False) -> DataFrame:
    """Rows whose value is outside the lower bound; NULL passes."""
    c = F.col(column)
    inside = c >= F.lit(lower) if inclusive else c > F.lit(lower)
    return ticks.where(~inside)


def check_unique_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring more than once, with their count (one violation per key)."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def check_unique(raw: DataFrame) -> DataFrame:
    """Repeated (symbol, timestamp) keys of the raw table, before and after normalization."""
    keyed = raw.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    raw_form = check_unique_keys(keyed.select("symbol", F.col("timestamp").alias("tick_at")), ["symbol", "tick_at"])
    norm_form = check_unique_keys(
        keyed.select(normalize_symbol("symbol").alias("symbol"), F.col("timestamp").alias("tick_at")),
        ["symbol", "tick_at"],
    )
    return raw_form.select(F.lit("raw").alias("form"), "symbol", "tick_at", F.col("count").alias("occurrences")).unionByName(
        norm_form.select(F.lit("normalized").alias("form"), "symbol", "tick_at", F.col("count").alias("occurrences"))
    )


def check_expression(fact: DataFrame, expression: str = "high_price >= low_price") -> DataFrame:
    """Rows for which the predicate is false; an unknown (NULL) result passes."""
    return fact.where(~F.expr(expression)).select("symbol", "trade_date", "high_price", "low_price")


def check_freshness(raw: DataFrame, as_of: datetime | None = None, default_lag_hours: int = 30) -> DataFrame:
    """Grade the newest load against ``as_of``: pass, warn past 26 h, error past 48 h.

    Without ``as_of`` the grading time is the newest load plus ``default_lag_hours``.
    """
    newest = raw.agg(F.max("_ingested_at").alias("newest_load"))
    if as_of is None:
        as_of_col = F.col("newest_load") + F.expr(f"INTERVAL {default_lag_hours} HOURS")
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    with_asof = newest.select(as_of_col.alias("as_of"), "newest_load")
    age_us = F.unix_micros("as_of") - F.unix_micros("newest_load")
    hour_us = 3_600_000_000
    status = (
        F.when(F.col("newest_load").isNull() | (age_us > FRESHNESS_ERROR_HOURS * hour_us), F.lit("error"))
        .when(age_us > FRESHNESS_WARN_HOURS * hour_us, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    age_seconds = F.call_function("div", age_us, F.lit(1_000_000))
    return with_asof.select("as_of", "newest_load", age_seconds.cast("long").alias("age_seconds"), status.alias("status"))


def quality_gate(ticks: DataFrame, fact: DataFrame) -> DataFrame:
    """The eleven-check report: (check_id, model, failures, status)."""
    t = ticks.agg(
        F.count_if(F.col("symbol").isNull()).alias("c0"),
        F.count_if(F.col("tick_at").isNull()).alias("c1"),
        F.count_if(F.col("close_price").isNull()).alias("c2"),
        F.count_if(~(F.col("close_price") > 0)).alias("c3"),
    )
    dup_ticks = check_unique_keys(ticks, ["symbol", "tick_at"]).agg(F.count(F.lit(1)).alias("c0"))
    f = fact.agg(
        F.count_if(F.col("symbol").isNull()).alias("c0"),
        F.count_if(F.col("trade_date").isNull()).alias("c1"),
        F.count_if(F.col("close_price").isNull()).alias("c2"),
        F.count_if(F.col("high_price").isNull()).alias("c3"),
        F.count_if(~(F.col("high_price") >= F.col("low_price"))).alias("c4"),
    )
    dup_bars = check_unique_keys(fact, ["symbol", "trade_date"]).agg(F.count(F.lit(1)).alias("c0"))
    names = ["check_id", "model"]
    parts = [
        _counts_as_rows(t, [(1, "clean_ticks"), (2, "clean_ticks"), (3, "clean_ticks"), (4, "clean_ticks")], names),
        _counts_as_rows(dup_ticks, [(5, "clean_ticks")], names),
        _counts_as_rows(f, [(6, "fact"), (7, "fact"), (8, "fact"), (9, "fact"), (11, "fact")], names),
        _counts_as_rows(dup_bars, [(10, "fact")], names),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(F.col("check_id").cast("int"), "model", "failures", _status(F.col("failures")).alias("status"))


def checked_bars(raw: DataFrame, *by: str) -> DataFrame:
    """The bars of a raw table's clean ticks, and in ``TICK_COUNTS`` what the checks of these ticks count in each bar.

    The ticks are grouped by their key first, as deduplication leaves them, so they need no further exchange and only bars
    have to be stored. Rounding keeps the order of prices: they stay doubles up to the bar, and only its four become decimals.
    ``by`` names columns that tell several raw tables apart; each has bars of its own, and the columns are kept.
    """
    newest = C.dedup_latest(C.fail_on_non_finite(C.drop_null_keys(raw)), *by)
    # A price too large for the decimal type fails here, also where its bar would not show it.
    fitting = lambda price: F.when(F.abs(price) < 1e28, price).otherwise(price.cast(PRICE_TYPE).cast("double"))
    prices = [fitting(F.col(name)).alias(f"{name}_price") for name in PRICE_FIELDS]
    volume = F.col("volume").cast("long").alias("volume")
    ticks = newest.select(*by, "symbol", F.col("timestamp").alias("tick_at"), *prices, volume)
    positive = (F.col("close_price") >= 1) | (F.col("close_price").cast(PRICE_TYPE) > 0)
    keys = ticks.groupBy(*by, "symbol", "tick_at").agg(
        *ohlc_aggregates("tick_at"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("close_price").isNull()).alias("no_close"),
        F.count_if(~positive).alias("not_positive"),
    )
    rows_without = lambda name: F.sum(F.when(F.col(name).isNull(), F.col("n")).otherwise(0))
    counts = [
        rows_without("symbol"), rows_without("tick_at"), F.sum("no_close"), F.sum("not_positive"), F.count_if(F.col("n") > 1),
    ]
    bars = keys.groupBy(*by, "symbol", F.to_date("tick_at").alias("trade_date")).agg(
        *ohlc_aggregates("tick_at"),
        F.sum("volume").alias("total_volume"),
        F.sum("n").alias("tick_count"),
        *[count.alias(name) for name, count in zip(TICK_COUNTS, counts)],
    )
    bars = bars.withColumns({name: price_from_double(name) for name in CLEAN_PRICE_COLUMNS})
    return bars.withColumn("intraday_return_pct", intraday_return_expr()).select(*by, *BAR_COLUMNS, *TICK_COUNTS)


def _counts_by_date(keys: DataFrame, first_id: int, counts: list[Column], *by: str) -> DataFrame:
    counted = [F.struct(F.lit(first_id + i).alias("check_id"), n.alias("failures")) for i, n in enumerate(counts)]
    of_dates = keys.groupBy(*by, "trade_date").agg(F.array(*counted).alias("counts"))
    return of_dates.select(*by, "trade_date", F.inline("counts"))


def violations_by_date(checked: DataFrame, bars: DataFrame, *by: str) -> DataFrame:
    """What the gate counts, split by trade date: (trade_date, check_id, failures), zeros included.

    Every check looks at single rows or at keys that hold the date, so the counts of all dates add up to those of the
    whole tables. ``checked`` are the ``checked_bars``. ``bars`` needs no means, as no check looks at them. ``by`` names
    columns that tell the bars of several tables apart; they are kept.
    """
    bar_keys = bars.groupBy(*by, "symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("close_price").isNull()).alias("no_close"),
        F.count_if(F.col("high_price").isNull()).alias("no_high"),
        F.count_if(~(F.col("high_price") >= F.col("low_price"))).alias("inverted"),
    )
    rows_where = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    repeated = F.count_if(F.col("n") > 1)
    of_bars = [
        rows_where(F.col("symbol").isNull()), rows_where(F.col("trade_date").isNull()), F.sum("no_close"), F.sum("no_high"),
        repeated, F.sum("inverted"),
    ]
    of_ticks = [F.sum(name) for name in TICK_COUNTS]
    return _counts_by_date(checked, 1, of_ticks, *by).unionByName(_counts_by_date(bar_keys, 6, of_bars, *by))


def report_from_counts(counts: DataFrame, tables: DataFrame | None = None) -> DataFrame:
    """The eleven-check report from counts by date; one report for each row of ``tables``, whose columns the counts have too."""
    checks = counts.sparkSession.createDataFrame([(i, model) for i, model, _ in GATE_CHECKS], "check_id int, model string")
    by = tables.columns if tables is not None else []
    reported = checks.crossJoin(tables) if by else checks
    totals = reported.join(counts.groupBy(*by, "check_id").agg(F.sum("failures").alias("n")), [*by, "check_id"], "left")
    failures = F.coalesce("n", F.lit(0)).cast("long")
    return totals.select(*by, "check_id", "model", failures.alias("failures"), _status(failures).alias("status"))


def enforce(report: DataFrame) -> list:
    """Collect the (bounded) report and raise QualityGateError if any check failed."""
    rows = report.collect()
    failed = [r for r in rows if r["failures"] != 0]
    if failed:
        detail = ", ".join(f"check {r['check_id']}: {r['failures']}" for r in failed)
        raise QualityGateError(f"quality gate failed ({detail})", [r["check_id"] for r in failed])
    return rows


def quality_report_by_day(ticks: DataFrame, fact: DataFrame) -> DataFrame:
    """Check violations per trade date, so that bad days can be located and rebuilt."""
    per_day_ticks = ticks.groupBy(F.to_date("tick_at").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("close_price").isNull()).alias("null_close_ticks"),
        F.count_if(F.col("close_price") <= 0).alias("nonpositive_close_ticks"),
    )
    per_day_bars = fact.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("close_price").isNull()).alias("null_close_bars"),
        F.count_if(F.col("high_price").isNull()).alias("null_high_bars"),
        F.count_if(F.col("high_price") < F.col("low_price")).alias("inverted_bars"),
    )
    # Both sides hold one row per calendar day, so this join is small whatever the data volume.
    joined = per_day_ticks.join(per_day_bars, "trade_date", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "trade_date", "ticks",
        F.coalesce("bars", zero).alias("bars"),
        "null_close_ticks", "nonpositive_close_ticks",
        F.coalesce("null_close_bars", zero).alias("null_close_bars"),
        F.coalesce("null_high_bars", zero).alias("null_high_bars"),
        F.coalesce("inverted_bars", zero).alias("inverted_bars"),
    )
