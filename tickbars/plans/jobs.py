"""Composed batch jobs: build and publish the fact, the daily run, replays and backfills.

Jobs read and write through paths given by the caller: the raw table, the
landing zone and the fact store. Intermediate tables are staged below the
session's shared checkpoint folder (``spark.checkpoint.dir``), which also cuts
lineage: a lost executor recomputes from the staged table, not from the raw
scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import session
from tickbars.operators import bars as B
from tickbars.operators import clean as C
from tickbars.operators import quality as Q
from tickbars.plans.publish import FactStore
from tickbars.schemas import BAR_COLUMNS, FACT_DDL, RAW_COLUMNS
from tickbars.sources import landing as L
from tickbars.sources import raw_table as R
from tickbars.sources import responses as S


class NothingToLand(RuntimeError):
    """A run date whose responses hold no complete, non-empty attempt."""


class InvalidLandedDate(RuntimeError):
    """A landed date with at least one line the fixed schema rejects."""


class BackfillStopped(RuntimeError):
    """A backfill stopped at its first invalid date; earlier dates stay loaded."""

    def __init__(self, dt: str, appended: DataFrame):
        super().__init__(f"backfill stopped at landed date {dt}")
        self.dt = dt
        self.appended = appended


@dataclass
class BuildResult:
    """``stopped_by`` is the error of a run that stopped before its build: it has no report, no version and no rows."""

    candidate: DataFrame
    report: DataFrame | None
    published: bool
    version: str | None
    failures: list
    stopped_by: Exception | None = None


def stage(df: DataFrame, purpose: str, *folders: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder, in folders by the columns ``folders``, and read it back (a lineage cut)."""
    spark = df.sparkSession
    path = session.scratch_path(spark, purpose)
    df.write.partitionBy(*folders).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def build_and_publish_fact(
    spark: SparkSession, raw: DataFrame, store_root: str, raise_on_failure: bool = True
) -> BuildResult:
    """Rebuild the fact from the whole raw table, check it, and publish it only if all checks pass.

    One pass over the clean ticks yields the bars and the counts of the five
    tick-level checks, so no tick is stored. The candidate is written as a new version and the check
    report next to it; the publish log moves only when every check passes, so
    a failing build leaves the previous fact readable and unchanged.
    """
    session.configure(spark)
    store = FactStore(spark, store_root)
    checked = stage(Q.checked_bars(raw), "checked-bars")
    version = store.new_version()
    candidate = store.write_version(B.daily_prices(checked), version)
    report = Q.report_from_counts(Q.violations_by_date(checked, candidate))
    return _check_and_publish(store, version, C.clean_ticks(raw), candidate, report, raise_on_failure)


def refresh_and_publish_fact(raw: R.RawTable, store_root: str, raise_on_failure: bool = True) -> BuildResult:
    """Bring the fact up to the whole raw table, check all of it, and publish it only if all checks pass.

    The result is that of ``build_and_publish_fact``. A load changes only the bars of the trade dates that it holds rows of,
    so these are built again from all their rows, and the other bars and their check counts are taken over from the last
    build. The means are computed anew from all bars. A build that fails is not started from: the next one reads its loads
    again.
    """
    spark = session.configure(raw.spark)
    store = FactStore(spark, store_root)
    earlier, built_to = store.last_build()
    everything, last_load, version = raw.read(), raw.last_load(), store.new_version()
    dates = raw.dates_after(built_to) if earlier else []
    touched, taken_over = F.col("trade_date").isin(dates), ~F.col("trade_date").isin(dates)
    checked = stage(Q.checked_bars(raw.read_dates(dates) if earlier else everything), "checked-bars")
    bars = checked.select(*BAR_COLUMNS)
    if earlier:
        bars = bars.unionByName(store.read_version(earlier).where(taken_over).select(*BAR_COLUMNS))
    candidate = store.write_version(B.daily_prices(bars), version)
    counts = Q.violations_by_date(checked, candidate.where(touched) if earlier else candidate)
    if earlier:
        counts = counts.unionByName(store.read_counts(earlier).where(taken_over))
    counts = store.write_counts(counts, version, last_load)
    return _check_and_publish(
        store, version, C.clean_ticks(everything), candidate, Q.report_from_counts(counts), raise_on_failure
    )


def bars_as_of_loads(raw: R.RawTable) -> tuple[DataFrame, int | None]:
    """The bars that each load changed, with the counts of their checks, as they were after it: ``as_of`` is its number.

    Also returns the first load with a price that isn't finite, or None. No bar can be built from then on. One pass over the
    ticks serves all loads.
    """
    keyed = C.drop_null_keys(raw.read_after(0))
    failing = keyed.where(C.has_non_finite()).agg(F.min("load")).first()[0]
    rows = raw.read_as_of_loads(raw.last_load() if failing is None else failing - 1)
    return stage(Q.checked_bars(rows, "as_of"), "bars-as-of-loads"), failing


def publish_facts_as_of_loads(
    raw: R.RawTable, store_root: str, bars: DataFrame, loads: list[int]
) -> dict[int, Q.QualityGateError | None]:
    """Build the fact as of each of the ``loads`` from ``bars_as_of_loads``, check all of it, and publish it if all checks pass.

    Every load leaves a version of the fact and a report, as ``refresh_and_publish_fact`` does right after it, and the versions
    that pass are published in the order of their loads. Returns for each load the error of its checks, or None.
    """
    store, spark = FactStore(raw.spark, store_root), raw.spark
    versions = {store.new_version(): load for load in loads}
    built = spark.createDataFrame(list(versions.items()), "version string, last_load int")
    held = raw.loads().join(built, F.col("load") <= F.col("last_load"))
    newest = held.groupBy("version", "trade_date").agg(F.max("load").alias("as_of"))
    checked = bars.join(newest, ["trade_date", "as_of"])
    facts = store.write_versions(B.daily_prices(checked, by=["version"]), list(versions))
    counts = store.write_all_counts(Q.violations_by_date(checked, facts, "version").join(F.broadcast(built), "version"))
    failures = {version: [] for version in versions}
    reports = store.write_reports(Q.report_from_counts(counts, built.select("version")), list(versions))
    for row in reports.where("failures <> 0").collect():  # at most eleven rows for each load
        failures[row["version"]].append(row.asDict())
    passed = [version for version in versions if not failures[version]]
    if passed:
        store.publish(*passed)
    last = list(versions)[-1]
    _name_layers(C.clean_ticks(raw.read_after(0).where(F.col("load") <= versions[last])), store.read_version(last), store.current())
    return {load: _gate_error(failures[version]) if failures[version] else None for version, load in versions.items()}


def _name_layers(ticks: DataFrame, candidate: DataFrame, published: DataFrame | None) -> None:
    """Name the layers for this session."""
    ticks.createOrReplaceTempView("clean_ticks")
    candidate.select(*BAR_COLUMNS).createOrReplaceTempView("daily_bars")
    if published is not None:
        published.createOrReplaceTempView("daily_prices")


def _gate_error(failures: list[dict]) -> Q.QualityGateError:
    detail = ", ".join(f"check {f['check_id']}: {f['failures']}" for f in failures)
    return Q.QualityGateError(f"quality gate failed, fact not published ({detail})", [f["check_id"] for f in failures])


def _check_and_publish(
    store: FactStore, version: str, ticks: DataFrame, candidate: DataFrame, report: DataFrame, raise_on_failure: bool
) -> BuildResult:
    """Store the report of a candidate, publish it if all checks pass, and name the layers for this session."""
    report = store.write_report(report, version)
    rows = report.collect()
    failures = [r.asDict() for r in rows if r["failures"] != 0]
    if not failures:
        store.publish(version)
    _name_layers(ticks, candidate, store.current())
    if failures and raise_on_failure:
        raise _gate_error(failures)
    return BuildResult(candidate, report, not failures, version, failures)


def land_run_date(responses: DataFrame, zone_root: str, run_date: date) -> int:
    """Land the records of ``run_date`` as NDJSON under dt=run_date, replacing only that date; returns their number."""
    landed = L.write_landing(S.records_to_land(responses.where(F.col("run_date") == F.lit(run_date))), zone_root)
    if not landed:
        raise NothingToLand(f"run date {run_date} has no complete, non-empty attempt")
    return landed


def load_one_date(lines: DataFrame, raw: R.RawTable, dt: str) -> int:
    """Validate one landed date as a whole and append it with a fresh load time; fail if any line is invalid.

    Returns the number of rows loaded.
    """
    return load_judged_date(stage(L.judged_records(lines.where(F.col("dt") == F.lit(dt))), "judged-date"), raw, dt)


def load_judged_date(day: DataFrame, raw: R.RawTable, dt: str) -> int:
    """``load_one_date`` for the lines of a date that have been validated and stored."""
    status = L.status_of_judged(day).first()
    if status is None:
        raise InvalidLandedDate(f"landed date {dt} has no lines")
    if not status["loadable"]:
        raise InvalidLandedDate(f"landed date {dt} has {status['invalid_lines']} invalid lines")
    load_time = F.lit(R.next_load_time(raw.newest_load_time())).cast("timestamp")
    return raw.append(R.typed_rows(day, load_time))


def latest_run_date(responses: DataFrame) -> date:
    return responses.agg(F.max("run_date")).first()[0]


def run_daily(
    spark: SparkSession,
    responses: DataFrame,
    raw_path: str,
    zone_root: str,
    store_root: str,
    run_date: date | None = None,
    raise_on_failure: bool = True,
) -> BuildResult:
    """One scheduled run: land the run date, load it into the raw table, rebuild, check and publish.

    Stops at the first failing stage: nothing lands when the date has no
    complete non-empty attempt; nothing is appended when a landed line is
    invalid; nothing is published when a check fails. The failure is raised, or
    else part of the result: no rows if nothing was loaded.
    """
    session.configure(spark)
    day = run_date or latest_run_date(responses)
    dt, raw = day.isoformat(), R.RawTable(spark, raw_path)
    try:
        land_run_date(responses, zone_root, day)
        load_one_date(L.read_landing_zone(spark, zone_root), raw, dt)
    except (NothingToLand, InvalidLandedDate) as error:
        if raise_on_failure:
            raise
        return BuildResult(spark.createDataFrame([], FACT_DDL), None, False, None, [], error)
    return refresh_and_publish_fact(raw, store_root, raise_on_failure)


def replay_day(
    spark: SparkSession, landed: DataFrame, raw_path: str, store_root: str, dt: str, raise_on_failure: bool = True
) -> BuildResult:
    """Reload one landed date without calling the provider, then rebuild, check and publish the fact."""
    session.configure(spark)
    raw = R.RawTable(spark, raw_path)
    load_one_date(landed, raw, dt)
    return build_and_publish_fact(spark, raw.read(), store_root, raise_on_failure)


def _judge(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines with their typed records, and the status of each date."""
    judged = stage(L.judged_records(lines), "judged-lines")
    return judged, stage(L.status_of_judged(judged), "date-status")


def _append_dates(spark: SparkSession, judged: DataFrame, raw_path: str, dates: DataFrame) -> DataFrame:
    """Append the lines of ``dates`` (one row per dt) with load times increasing with the date; returns their rows."""
    raw = R.RawTable(spark, raw_path)
    before = raw.last_load()
    raw.append(R.loadable_rows(judged, R.stamp_dates(dates, R.next_load_time(raw.newest_load_time()))))
    return raw.read_after(before).select(*RAW_COLUMNS)


def backfill_landed_range(
    spark: SparkSession,
    landed: DataFrame,
    raw_path: str,
    store_root: str,
    first: str | None = None,
    last: str | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Load every landed date in [first, last] oldest first, stopping at the first invalid date.

    The dates before the first invalid one are validated and appended in a
    single distributed job, each with its own load time. The fact is then rebuilt
    and stored once, and published if it passes its checks. An invalid date or a
    failed check raises once all this is done. Returns the appended rows.
    """
    session.configure(spark)
    lines = landed
    if first:
        lines = lines.where(F.col("dt") >= F.lit(first))
    if last:
        lines = lines.where(F.col("dt") <= F.lit(last))
    judged, status = _judge(lines)
    first_bad = status.where(~F.col("loadable")).agg(F.min("dt")).first()[0]
    todo = status.where(F.col("loadable"))
    if first_bad is not None:
        todo = todo.where(F.col("dt") < F.lit(first_bad))
    appended = _append_dates(spark, judged, raw_path, todo.select("dt"))
    stopped = first_bad is not None
    build_and_publish_fact(spark, R.read_raw(spark, raw_path), store_root, raise_on_failure and not stopped)
    if stopped and raise_on_failure:
        raise BackfillStopped(first_bad, appended)
    return appended


def resume_interrupted_load(spark: SparkSession, landed: DataFrame, raw_path: str) -> tuple[DataFrame, DataFrame]:
    """Append only landed files the raw table does not contain yet; skip and report invalid dates.

    Returns (appended rows, per-date status of the files considered).
    """
    session.configure(spark)
    loaded = R.read_raw(spark, raw_path).where(F.col("_source_file").isNotNull()).select(
        F.col("_source_file").alias("file_path")
    ).distinct()
    pending = landed.join(loaded, "file_path", "left_anti")
    judged, status = _judge(pending)
    appended = _append_dates(spark, judged, raw_path, status.where("loadable").select("dt"))
    return appended, status.where(~F.col("loadable"))


def load_landed_to_raw(spark: SparkSession, landed: DataFrame, raw_path: str) -> tuple[DataFrame, DataFrame]:
    """Validate every landed date and append the loadable ones; returns (appended rows, failing dates)."""
    session.configure(spark)
    judged, status = _judge(landed)
    appended = _append_dates(spark, judged, raw_path, status.where("loadable").select("dt"))
    return appended, status.where(~F.col("loadable"))
