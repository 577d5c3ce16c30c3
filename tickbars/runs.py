"""Named datasets over a folder of source tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns the dataset as a lazy DataFrame. They are the entry
points a scheduler or notebook calls; the logic lives in ``operators``,
``sources`` and ``plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars import session
from tickbars.operators import bars as B
from tickbars.operators import clean as C
from tickbars.sources.tables import read_raw_ticks


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_raw_ticks(spark, tables_dir)


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_ticks(_raw(spark, tables_dir))


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.daily_ohlc(_ticks(spark, tables_dir))


# --- cleaning -----------------------------------------------------------------

def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_null_keys(_raw(spark, tables_dir))


def normalize_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators.audit import symbol_map
    return symbol_map(_raw(spark, tables_dir))


def cast_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cast_prices(_raw(spark, tables_dir))


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dedup_latest(_raw(spark, tables_dir))


def clean_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    ticks = _ticks(spark, tables_dir)
    ticks.createOrReplaceTempView("clean_ticks")
    return ticks


# --- bars and the fact ----------------------------------------------------------

def daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = _bars(spark, tables_dir)
    bars.createOrReplaceTempView("daily_bars")
    return bars


def intraday_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.intraday_return(_bars(spark, tables_dir))


def rolling_avg_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.rolling_avg_close(_bars(spark, tables_dir))


def daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.daily_prices(_bars(spark, tables_dir))


def resample_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.resample_bars(_ticks(spark, tables_dir), 15)


def weekly_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.weekly_ohlc(_bars(spark, tables_dir))


def monthly_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.monthly_ohlc(_bars(spark, tables_dir))


# --- quality ---------------------------------------------------------------------

def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.daily_prices(_bars(spark, tables_dir))


def session_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.session_bars(_ticks(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import quality as Q
    ticks = _ticks(spark, tables_dir)
    return Q.check_not_null(ticks, B.daily_prices(B.daily_ohlc(ticks)))


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import quality as Q
    return Q.check_range(_ticks(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import quality as Q
    return Q.check_unique(_raw(spark, tables_dir))


def check_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import quality as Q
    return Q.check_expression(_fact(spark, tables_dir))


def check_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import quality as Q
    return Q.check_freshness(_raw(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven-check report over the tables (the report itself; see plans for enforcement)."""
    from tickbars.operators import quality as Q
    checked = Q.checked_bars(_raw(spark, tables_dir))
    return Q.report_from_counts(Q.violations_by_date(checked, checked))


def quality_report_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import quality as Q
    ticks = _ticks(spark, tables_dir)
    return Q.quality_report_by_day(ticks, B.daily_prices(B.daily_ohlc(ticks)))


# --- audits ------------------------------------------------------------------------

def rejected_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import audit as A
    return A.rejected_raw_rows(_raw(spark, tables_dir))


def superseded_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import audit as A
    return A.superseded_ticks(_raw(spark, tables_dir))


def find_nonfinite_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import audit as A
    return A.find_nonfinite_prices(_raw(spark, tables_dir))


def symbol_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import audit as A
    return A.symbol_variants(_raw(spark, tables_dir))


def raw_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import audit as A
    return A.raw_duplicate_profile(_raw(spark, tables_dir))


def tick_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import audit as A
    return A.tick_corrections(_raw(spark, tables_dir))


def late_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import audit as A
    return A.late_ticks(_ticks(spark, tables_dir), 36)


def load_volume_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import audit as A
    return A.load_volume_by_file(_raw(spark, tables_dir))


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import audit as A
    return A.symbol_coverage(_bars(spark, tables_dir))


def partial_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import audit as A
    return A.partial_days(_bars(spark, tables_dir))


# --- analytics ------------------------------------------------------------------------

def close_to_close_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import analytics as N
    return N.close_to_close_return(_bars(spark, tables_dir))


def daily_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import analytics as N
    return N.daily_vwap(_ticks(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import analytics as N
    return N.rolling_volatility(_bars(spark, tables_dir), 30)


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import analytics as N
    return N.top_movers(_bars(spark, tables_dir), 10)


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import analytics as N
    return N.market_breadth(_bars(spark, tables_dir))


def volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import analytics as N
    return N.volume_spikes(_bars(spark, tables_dir), 20, 3.0)


def trading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import analytics as N
    return N.trading_gaps(_bars(spark, tables_dir), 3)


def intraday_halts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import analytics as N
    return N.intraday_halts(_ticks(spark, tables_dir), 30)


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import analytics as N
    return N.max_drawdown(_bars(spark, tables_dir))


def symbol_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import analytics as N
    return N.symbol_snapshot(B.daily_prices(_bars(spark, tables_dir)))


def trend_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import analytics as N
    return N.trend_backtest(B.daily_prices(_bars(spark, tables_dir)))


# --- ingestion: responses and landing -------------------------------------------------

def unnest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.sources import responses as S
    from tickbars.sources.tables import read_fetch_responses
    session.configure(spark)
    return S.unnest_responses(read_fetch_responses(spark, tables_dir))


def require_complete_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.sources import responses as S
    from tickbars.sources.tables import read_fetch_responses
    session.configure(spark)
    return S.require_complete_fetch(read_fetch_responses(spark, tables_dir))


def require_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.sources import responses as S
    from tickbars.sources.tables import read_fetch_responses
    session.configure(spark)
    return S.require_non_empty(read_fetch_responses(spark, tables_dir))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.sources import responses as S
    from tickbars.sources.tables import read_fetch_responses
    session.configure(spark)
    return S.ingest_counts(read_fetch_responses(spark, tables_dir))


def landed_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which attempt each run date of the newer deployment lands."""
    from tickbars.sources import responses as S
    from tickbars.sources.tables import read_table
    session.configure(spark)
    return S.landed_attempts(read_table(spark, tables_dir, "pilot_responses"))


def trace_provider_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every record that the provider sent to the newer deployment."""
    from tickbars.sources.tables import read_table
    from tickbars.sources.trace import trace_records
    session.configure(spark)
    return trace_records(read_table(spark, tables_dir, "pilot_responses"))


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.sources.tables import read_landed_lines
    session.configure(spark)
    return read_landed_lines(spark, tables_dir)


def latest_loadable_date(landed: DataFrame) -> str | None:
    """The newest landing date whose lines are all valid (one scalar)."""
    from pyspark.sql import functions as F

    from tickbars.sources.landing import date_status
    return date_status(landed).where("loadable").agg(F.max("dt")).first()[0]


def read_landed(spark: SparkSession, tables_dir: str, dt: str | None = None) -> DataFrame:
    """One landed date as typed rows; by default the newest date that loads."""
    from tickbars.sources import landing as L
    landed = _landed(spark, tables_dir)
    return L.read_landed(landed, dt or latest_loadable_date(landed))


def detect_unknown_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.sources import landing as L
    return L.detect_unknown_fields(_landed(spark, tables_dir))


def quarantine_bad_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.sources import landing as L
    return L.quarantine_bad_landed_lines(_landed(spark, tables_dir))


def landing_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.sources import landing as L
    return L.landing_date_mismatch(_landed(spark, tables_dir))


# --- load-time history --------------------------------------------------------------

AS_OF_DEFAULT = "2025-07-01 00:00:00"
DIFF_DEFAULT = ("2025-07-01 00:00:00", "2025-10-01 00:00:00")


def _instant(text: str):
    """The UTC instant, with its zone: one without would be taken as local time of the driver."""
    from datetime import datetime, timezone
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def daily_prices_as_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    from tickbars.operators import history as H
    return H.daily_prices_as_of(_raw(spark, tables_dir), _instant(as_of))


def fact_diff_between_loads(spark: SparkSession, tables_dir: str, t1: str = DIFF_DEFAULT[0], t2: str = DIFF_DEFAULT[1]) -> DataFrame:
    from tickbars.operators import history as H
    return H.fact_diff_between_loads(_raw(spark, tables_dir), _instant(t1), _instant(t2))


def late_tick_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import history as H
    return H.late_tick_impact(_raw(spark, tables_dir))


def bar_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators.versions import bar_version_history
    return bar_version_history(_raw(spark, tables_dir))


# --- sketches -------------------------------------------------------------------------------

def approx_distinct_symbols_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import sketches as K
    return K.approx_distinct_symbols_per_day(_ticks(spark, tables_dir))


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import sketches as K
    return K.approx_return_quantiles(_bars(spark, tables_dir))


def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import sketches as K
    return K.approx_volume_quantiles(_ticks(spark, tables_dir))


def heavy_hitter_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import sketches as K
    return K.heavy_hitter_symbols(_ticks(spark, tables_dir), 0.01)


# --- models and alerts ------------------------------------------------------------------------

def forecast_next_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import models as M
    return M.forecast_next_close(_bars(spark, tables_dir))


def anomalous_tick_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import models as M
    return M.anomalous_tick_detection(_ticks(spark, tables_dir), 6.0)


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import models as M
    return M.return_correlation(_bars(spark, tables_dir), 20)


def price_move_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickbars.operators import models as M
    return M.price_move_alerts(_ticks(spark, tables_dir), "0.05")


def stream_volume_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding one-hour volume per symbol every fifteen minutes, over all clean ticks."""
    from tickbars.streaming.windows import sliding_volume
    return sliding_volume(_ticks(spark, tables_dir))
