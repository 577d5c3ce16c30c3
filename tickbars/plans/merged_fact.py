"""A stored daily fact, with the counts of its checks, that later loads are merged into.

A merge appends only the rows that it inserts or replaces, with the load time up to which it has taken raw rows in. The
newest row of a key counts, so no stored file is ever written again. The checks are counted for each trade date: a merge
counts again only the dates that it touched, and the gate adds up what is stored. A log names the merges that are complete:
what one that broke off has left is not read, and the next merge writes it again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import session
from tickbars.operators import history as H
from tickbars.operators.bars import daily_prices
from tickbars.operators.quality import checked_bars, report_from_counts, violations_by_date
from tickbars.schemas import BAR_COLUMNS, FACT_COLUMNS, FACT_DDL
from tickbars.sources.raw_table import RawTable
from tickbars.sources.tables import read_if_written


class MergedFact:
    """The fact below ``root``: its rows in ``rows``, violations by date in ``checks``, complete merges in ``merges``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = session.configure(spark)
        root = root.rstrip("/")
        self.rows_path, self.checks_path, self.log_path = f"{root}/rows", f"{root}/checks", f"{root}/merges"

    def merged_to(self) -> datetime | None:
        """The load time up to which raw rows are merged, or None before the first merge."""
        log = read_if_written(self.spark, self.log_path)
        return None if log is None else log.agg(F.max("merged_to")).first()[0].astimezone(timezone.utc)

    def read(self) -> DataFrame:
        """The fact, and in ``merged_to`` the merge that wrote each row last."""
        if self.merged_to() is None:
            return self.spark.createDataFrame([], f"{FACT_DDL}, merged_to timestamp")
        return self._newest(self.rows_path, H.FACT_KEY).select(*FACT_COLUMNS, "merged_to")

    def gate(self) -> DataFrame:
        """The report of all checks over the whole fact and its clean ticks, from the stored counts."""
        return report_from_counts(self._newest(self.checks_path, ["trade_date", "check_id"]))

    def merge(self, raw: RawTable) -> DataFrame:
        """Take in all loads since the last merge; ``rewritten`` marks the rows that this one wrote.

        Only the bars of those loads are rebuilt, and the means of the six days after each. Of the raw table, only loads
        that hold rows of their trade dates are read; the first merge reads all.
        """
        since, newest = self.merged_to(), raw.newest_load_time()
        if since is None and raw.last_load():
            self._add(raw.read(), None, newest or H.EPOCH)
        elif since is not None and newest is not None and newest > since:
            self._add(raw.read_touched_since(since), since, newest)
        rewritten = F.lit(True) if since is None else F.col("merged_to") > F.lit(since).cast("timestamp")
        return self.read().select(*FACT_COLUMNS, rewritten.alias("rewritten"))

    def _add(self, raw: DataFrame, since: datetime | None, merged_to: datetime) -> None:
        time = F.lit(merged_to).cast("timestamp").alias("merged_to")
        with session.staged(checked_bars(raw), "merged-bars") as checked:
            bars = checked.select(*BAR_COLUMNS)
            if since is None:
                fact = daily_prices(bars)
            else:
                touched = H.touched_bars(raw, since)
                fact = H.splice_bars(self.read(), bars.join(touched, H.FACT_KEY, "left_semi"), touched)
            fact.select(*FACT_COLUMNS, time).write.mode("append").parquet(self.rows_path)
            violations_by_date(checked, bars).select("*", time).write.mode("append").parquet(self.checks_path)
        self.spark.range(1).select(time).write.mode("append").parquet(self.log_path)

    def _newest(self, path: str, key: list[str]) -> DataFrame:
        """The newest row of each key among those of complete merges."""
        stored = self.spark.read.parquet(path).where(F.col("merged_to") <= F.lit(self.merged_to()).cast("timestamp"))
        values = [name for name in stored.columns if name not in [*key, "merged_to"]]
        newest = stored.groupBy(*key).agg(F.max(F.struct("merged_to", *values)).alias("row"))
        return newest.select(*key, "row.*")
