"""Lasting names for the layers, so that other sessions find them without knowing any path.

Clean ticks and daily bars are views over the raw table: they always show every complete load, whether it was published or
not. The published fact is a table whose location moves with each publication, in one step of the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import session
from tickbars.operators.history import BAR_VALUES, FACT_KEY
from tickbars.plans.publish import FactStore
from tickbars.schemas import FACT_DDL
from tickbars.sources.raw_table import RawTable

STAGING, MARTS = "staging", "marts"
CLEAN_TICKS, DAILY_BARS, DAILY_PRICES = f"{STAGING}.clean_ticks", f"{STAGING}.daily_bars", f"{MARTS}.daily_prices"

#: The rules of ``clean_ticks``: keyed rows, the newest load of each symbol and minute, exact prices, no NaN or infinity.
CLEAN_TICKS_SQL = r"""
SELECT symbol, tick_at, CAST(newest.open AS DECIMAL(38,9)) AS open_price, CAST(newest.high AS DECIMAL(38,9)) AS high_price,
       CAST(newest.low AS DECIMAL(38,9)) AS low_price, CAST(newest.close AS DECIMAL(38,9)) AS close_price,
       newest.volume, newest._ingested_at, newest._source_file
FROM (
  SELECT upper(regexp_replace(symbol, r'(?U)^\s+|\s+$', '')) AS symbol, timestamp AS tick_at,
         max(struct(_ingested_at, _source_file, open, high, low, close, volume)) AS newest
  FROM parquet.`{rows}`
  WHERE load <= (SELECT max(load) FROM parquet.`{loads}`) AND symbol IS NOT NULL AND timestamp IS NOT NULL
    AND CASE WHEN exists(array(open, high, low, close), price -> isnan(price - price))
             THEN CAST(raise_error('non-finite price in a keyed raw row') AS BOOLEAN) ELSE true END
  GROUP BY ALL
)"""
#: The rules of ``daily_ohlc``. The return is exact: twice the change in billionths of the open, rounded half up by hand.
DAILY_BARS_SQL = f"""
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, total_volume, tick_count,
       CAST(CAST(sign(change) * sign(open_price) * CAST((scaled - scaled % twice) / twice AS DECIMAL(38,0)) AS DECIMAL(28,0))
            * 0.000000001BD AS DECIMAL(38,9)) AS intraday_return_pct
FROM (
  SELECT *, abs(change) * 2000000000BD + abs(CAST(open_price AS DECIMAL(26,9))) AS scaled,
         nullif(abs(CAST(open_price AS DECIMAL(26,9))) * 2BD, 0BD) AS twice
  FROM (
    SELECT *, CAST(close_price AS DECIMAL(26,9)) - CAST(open_price AS DECIMAL(26,9)) AS change
    FROM (
      SELECT symbol, to_date(tick_at) AS trade_date, min_by(open_price, tick_at) AS open_price, max(high_price) AS high_price,
             min(low_price) AS low_price, max_by(close_price, tick_at) AS close_price, sum(volume) AS total_volume,
             count(*) AS tick_count
      FROM {CLEAN_TICKS} GROUP BY symbol, to_date(tick_at)
    )
  )
)"""


def name_layers(raw: RawTable) -> None:
    """Create or replace the views of clean ticks and daily bars over a raw table that holds at least one load."""
    spark = session.configure(raw.spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STAGING}")
    ticks = CLEAN_TICKS_SQL.format(rows=raw.rows_path, loads=raw.log_path)
    spark.sql(f"CREATE OR REPLACE VIEW {CLEAN_TICKS} AS {ticks}")
    spark.sql(f"CREATE OR REPLACE VIEW {DAILY_BARS} AS {DAILY_BARS_SQL}")


def name_fact(store: FactStore) -> None:
    """Let the name of the fact stand for the version published last; before the first one, for an empty table."""
    spark = session.configure(store.spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {MARTS}")
    version = store.current_version()
    path = store.version_path(version or "none")
    if version is None:
        spark.createDataFrame([], FACT_DDL).write.mode("ignore").parquet(path)
    if spark.catalog.tableExists(DAILY_PRICES):
        spark.sql(f"ALTER TABLE {DAILY_PRICES} SET LOCATION '{path}'")
        spark.catalog.refreshTable(DAILY_PRICES)
    else:
        spark.sql(f"CREATE TABLE {DAILY_PRICES} ({FACT_DDL}) USING parquet LOCATION '{path}'")


def pending_fact_changes(bars: DataFrame, fact: DataFrame) -> DataFrame:
    """The bars that the fact lacks or holds with other values, with the closes and tick counts of both."""
    kept = [F.col(name).alias(f"published_{name}") for name in BAR_VALUES]
    published = fact.select(*FACT_KEY, *kept, F.lit(True).alias("published"))
    same = F.col("published").isNotNull()
    for name in BAR_VALUES:
        same &= F.col(name).eqNullSafe(F.col(f"published_{name}"))
    return bars.join(published, FACT_KEY, "left").where(~same).select(
        *FACT_KEY, F.when(F.col("published"), "changed").otherwise("new").alias("change"),
        F.col("published_close_price").alias("published_close"), F.col("close_price").alias("current_close"),
        F.col("published_tick_count").alias("published_ticks"), F.col("tick_count").alias("current_ticks"),
    )


def read_pending_changes(spark: SparkSession) -> DataFrame:
    """What failed checks keep out of the fact, from the named layers alone."""
    return pending_fact_changes(spark.table(DAILY_BARS), spark.table(DAILY_PRICES))
