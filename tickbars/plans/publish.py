"""Publishing the daily fact: versioned tables and an append-only publish log.

Each build writes its candidate fact as a new version folder. Readers resolve
the fact through the publish log, a small Parquet table with one row per
successful publication; the current fact is the newest logged version. A
failed build never reaches the log, so readers keep seeing the previous fact,
and a publication is a single one-row append: readers see the old or the new
version, never a mix or nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.schemas import FACT_DDL
from tickbars.sources.tables import read_if_written


class FactStore:
    """Versioned fact tables below ``root``: ``versions/version=<id>``, ``reports/version=<id>`` and ``_published``.

    Builds that later ones can start from also have the counts of their checks by date in ``counts``.
    """

    COUNTS = ["trade_date", "check_id", "failures"]
    COUNTS_DDL = "version string, last_load int, trade_date date, check_id int, failures bigint"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_published"

    @property
    def counts_path(self) -> str:
        return f"{self.root}/counts"

    def new_version(self) -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def version_path(self, version: str) -> str:
        return f"{self.root}/versions/version={version}"

    def report_path(self, version: str) -> str:
        return f"{self.root}/reports/version={version}"

    def write_counts(self, counts: DataFrame, version: str, last_load: int) -> DataFrame:
        """Store the check counts of a version that holds all loads of the raw table up to ``last_load``.

        They are one file, which appears as a whole or not at all.
        """
        self.write_all_counts(counts.withColumns({"version": F.lit(version), "last_load": F.lit(last_load)}))
        return self.read_counts(version)

    def write_all_counts(self, counts: DataFrame) -> DataFrame:
        """``write_counts`` for several versions, which ``counts`` names with their last loads; returns all that is stored."""
        counts.select("version", "last_load", *self.COUNTS).coalesce(1).write.mode("append").parquet(self.counts_path)
        return self.spark.read.schema(self.COUNTS_DDL).parquet(self.counts_path)

    def read_counts(self, version: str) -> DataFrame:
        stored = self.spark.read.schema(self.COUNTS_DDL).parquet(self.counts_path)
        return stored.where(F.col("version") == version).select(*self.COUNTS)

    def last_build(self) -> tuple[str | None, int]:
        """The newest version that a later build can start from, published or not, and the last load in it."""
        counts = read_if_written(self.spark, self.counts_path, self.COUNTS_DDL)
        newest = None if counts is None else counts.agg(F.max(F.struct("last_load", "version"))).first()[0]
        return (newest["version"], newest["last_load"]) if newest else (None, 0)

    def write_version(self, fact: DataFrame, version: str) -> DataFrame:
        """Write a candidate fact and return it read back from storage."""
        path = self.version_path(version)
        fact.write.mode("errorifexists").parquet(path)
        return self.read_version(version)

    def write_versions(self, facts: DataFrame, versions: list[str]) -> DataFrame:
        """Write new ``versions``, told apart by the column ``version``, and return them read back from storage."""
        return self._write_by_version(facts, versions, f"{self.root}/versions")

    def write_reports(self, reports: DataFrame, versions: list[str]) -> DataFrame:
        """``write_report`` for several versions, told apart by the column ``version``."""
        return self._write_by_version(reports, versions, f"{self.root}/reports")

    def _write_by_version(self, rows: DataFrame, versions: list[str], path: str) -> DataFrame:
        rows.hint("rebalance", F.col("version")).write.mode("append").partitionBy("version").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).where(F.col("version").isin(versions))

    def read_version(self, version: str) -> DataFrame:
        return self.spark.read.schema(FACT_DDL).parquet(self.version_path(version))

    def write_report(self, report: DataFrame, version: str) -> DataFrame:
        path = self.report_path(version)
        report.coalesce(1).write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(report.schema).parquet(path)

    def publish(self, *versions: str) -> None:
        """Make the last of ``versions`` the current fact, after the others, with one small append to the publish log."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        entries = [(version, now + timedelta(microseconds=i)) for i, version in enumerate(versions)]
        entry = self.spark.createDataFrame(entries, "version string, published_at timestamp")
        entry.coalesce(1).write.mode("append").parquet(self.log_path)

    def current_version(self) -> str | None:
        log = read_if_written(self.spark, self.log_path)
        if log is None:
            return None
        row = log.orderBy(F.desc("published_at"), F.desc("version")).select("version").first()
        return row["version"] if row else None

    def current(self) -> DataFrame | None:
        """The published fact, or None before the first publication."""
        version = self.current_version()
        return self.read_version(version) if version else None
