"""Ticks and bars stored in buckets, so that the fact is built without moving a tick between executors again.

Each raw row moves once, when its load is taken in: to the bucket of its symbol and UTC date. Finding the newest version of
a tick and building the bar of a day then happen inside a bucket. The dates of one symbol are spread over all buckets, so a
symbol with a third of all rows makes no bucket large. Bars are few, one for each symbol and day, and lie in buckets of
their symbol, where the means over several days are computed.

Every intake is a partition of its own, which appears as a whole or not at all: one that broke off is taken in again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import session
from tickbars.operators.bars import daily_ohlc, daily_prices
from tickbars.operators.clean import drop_null_keys, fail_on_non_finite, newest_ticks, normalize_symbols
from tickbars.schemas import BAR_COLUMNS, FACT_DDL, RAW_COLUMNS, RAW_DDL
from tickbars.sources.raw_table import RawTable

BAR_DDL = FACT_DDL.rsplit(", ", 1)[0]


class BucketedFact:
    """The tables ``<name>_ticks`` and ``<name>_bars`` with their files below ``root``, filled by one job at a time.

    ``buckets`` is fixed when the tables are created. It is the number of tasks that read the ticks, so a bucket should
    hold some hundred megabytes of them.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, buckets: int = 200):
        self.spark = session.configure(spark)
        self.ticks_name, self.bars_name, self.buckets = f"{name}_ticks", f"{name}_bars", buckets
        self._create(self.ticks_name, f"{root}/ticks", f"{RAW_DDL}, trade_date date", "symbol, trade_date")
        self._create(self.bars_name, f"{root}/bars", BAR_DDL, "symbol")

    def _create(self, name: str, path: str, columns: str, key: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, last_load int) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (last_load) "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def _taken_to(self, name: str) -> int:
        return self.spark.table(name).agg(F.max("last_load")).first()[0] or 0

    def _fill(self, name: str, rows: DataFrame, last_load: int, *key: str) -> None:
        """Write a partition with one file for each bucket, in place of what an earlier try may have left."""
        placed = rows.repartition(self.buckets, *key).withColumn("last_load", F.lit(last_load))
        placed.write.insertInto(name, overwrite=True)
        self.spark.catalog.refreshTable(name)

    def take_in(self, raw: RawTable) -> None:
        """Add all loads since the last intake, and build the bars of all ticks again."""
        last = raw.last_load()
        since = self._taken_to(self.ticks_name)
        if last > since:
            keyed = normalize_symbols(drop_null_keys(raw.read_after(since)))
            dated = keyed.select(*RAW_COLUMNS, F.to_date("timestamp").alias("trade_date"))
            self._fill(self.ticks_name, dated, last, "symbol", "trade_date")
        if last > self._taken_to(self.bars_name):
            self._fill(self.bars_name, daily_ohlc(self.clean_ticks()), last, "symbol")

    def clean_ticks(self) -> DataFrame:
        """The clean ticks of all loads taken in, with their trade date."""
        return newest_ticks(fail_on_non_finite(self.spark.table(self.ticks_name).drop("last_load")), "trade_date")

    def read(self) -> DataFrame:
        """The daily price fact as of the last intake."""
        bars = self.spark.table(self.bars_name).where(F.col("last_load") == self._taken_to(self.bars_name))
        return daily_prices(bars.select(*BAR_COLUMNS))
