"""Operating a deployment from its first day: the daily run for each run date, oldest first."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import session
from tickbars.operators.clean import NON_FINITE
from tickbars.operators.quality import QualityGateError
from tickbars.plans.jobs import InvalidLandedDate, NothingToLand, bars_as_of_loads, publish_facts_as_of_loads, stage
from tickbars.plans.publish import FactStore
from tickbars.schemas import FACT_DDL
from tickbars.sources import landing as L
from tickbars.sources.raw_table import RawTable, next_load_time, typed_rows
from tickbars.sources.responses import classify_responses, landed_attempts, records_to_land


class PriceNotFinite(RuntimeError):
    """The raw table holds a price that isn't finite, so that no fact can be built from it."""


@dataclass
class RunOutcome:
    """``failed_stage`` is 'land', 'load', 'build' or 'check', or None for a run that published.

    ``failed_checks`` is None if the checks were not reached; ``raw_rows`` counts the raw table after the run.
    """

    run_date: date | None
    failed_stage: str | None = None
    detail: str | None = None
    failed_checks: list[int] | None = None
    raw_rows: int = 0


@dataclass
class Deployment:
    """The fact published after the last run, with the run that published it, and the outcome of every run."""

    fact: DataFrame
    outcomes: list[RunOutcome]


def outcome_of(run_date: date | None, job: Callable[[], object]) -> RunOutcome:
    """Run a job; a failure of its data becomes its outcome, any other error is raised."""
    try:
        job()
    except NothingToLand as error:
        return RunOutcome(run_date, "land", str(error))
    except InvalidLandedDate as error:
        return RunOutcome(run_date, "load", str(error))
    except QualityGateError as error:
        return RunOutcome(run_date, "check", str(error), error.failed_checks)
    except PriceNotFinite as error:
        return RunOutcome(run_date, "build", str(error))
    except PySparkException as error:
        if NON_FINITE not in str(error):
            raise
        return RunOutcome(run_date, "build", NON_FINITE)
    return RunOutcome(run_date, failed_checks=[])


def land_all_dates(responses: DataFrame, zone_root: str) -> tuple[list[tuple[date, bool]], DataFrame | None]:
    """Land every run date and validate what has landed, each in one job.

    Returns the run dates in order, each with whether it landed, and the lines with their typed records (None if no date
    landed). Bodies and lines are parsed once, and every date has a folder of its own.
    """
    answers = stage(classify_responses(responses).drop("body"), "classified-responses")
    runs = landed_attempts(answers).orderBy("run_date").collect()
    dates = [(run.run_date, run.landed_attempt is not None) for run in runs]
    if not L.write_landing(records_to_land(answers), zone_root):
        return dates, None
    lines = L.read_landing_zone(responses.sparkSession, zone_root)
    landed = lines.where(F.col("dt").isin([day.isoformat() for day, has_landed in dates if has_landed]))
    return dates, stage(L.judged_records(landed), "judged-dates", "dt")


def load_all_dates(judged: DataFrame, raw: RawTable) -> tuple[dict[str, int], dict[str, int]]:
    """Append each date whose lines are all valid as a load of its own, oldest first, all in one job.

    Returns the number of each date's load, and the invalid lines of each date that is left out.
    """
    status = L.status_of_judged(judged).orderBy("dt").collect()  # one row per landed date
    first, load_time = raw.last_load() + 1, next_load_time(raw.newest_load_time())
    loads = {dt: first + i for i, dt in enumerate(day["dt"] for day in status if day["loadable"])}
    if loads:
        stamps = [(dt, load, load_time + timedelta(seconds=load - first)) for dt, load in loads.items()]
        stamped = judged.sparkSession.createDataFrame(stamps, "dt string, load int, _ingested_at timestamp")
        rows = typed_rows(judged.join(F.broadcast(stamped), "dt"), F.col("_ingested_at"), "load")
        raw.append_loads(rows, first, max(loads.values()))
    return loads, {day["dt"]: day["invalid_lines"] for day in status if not day["loadable"]}


def publish_all_dates(raw: RawTable, store_root: str, loads: list[int]) -> dict[int, Exception | None]:
    """Build, check and publish the fact as of each load; returns for each the error that stopped it, or None."""
    bars, failing = bars_as_of_loads(raw)
    building = [load for load in loads if failing is None or load < failing]
    errors = publish_facts_as_of_loads(raw, store_root, bars, building) if building else {}
    return {load: PriceNotFinite(NON_FINITE) for load in loads} | errors


def run_all_dates(
    spark: SparkSession, responses: DataFrame, raw_path: str, zone_root: str, store_root: str
) -> Deployment:
    """Run every run date of the stored ``responses`` in turn.

    A run that fails publishes nothing, but what it loaded stays, and the next run starts as usual. The fact has no rows
    if no run ever passed its checks. All responses are there already and no date's landing depends on another, so they
    are landed, validated and loaded together. One pass over the ticks then yields the bars as of every load, from which the
    fact of each run is built, checked and published.
    """
    session.configure(spark)
    dates, judged = land_all_dates(responses, zone_root)
    raw = RawTable(spark, raw_path)
    raw_rows = raw.row_count()
    loads, invalid = load_all_dates(judged, raw) if judged is not None else ({}, {})
    errors = publish_all_dates(raw, store_root, list(loads.values())) if loads else {}

    def finish(day: date, landed: bool) -> None:
        dt = day.isoformat()
        if not landed:
            raise NothingToLand(f"run date {day} has no complete, non-empty attempt")
        if dt in invalid:
            raise InvalidLandedDate(f"landed date {dt} has {invalid[dt]} invalid lines")
        if errors[loads[dt]]:
            raise errors[loads[dt]]

    outcomes, rows = [], raw.rows_of_loads()
    for day, landed in dates:
        outcomes.append(outcome_of(day, lambda: finish(day, landed)))
        raw_rows += rows.get(loads.get(day.isoformat()), 0)
        outcomes[-1].raw_rows = raw_rows
    published = [o.run_date for o in outcomes if o.failed_stage is None]
    fact = FactStore(spark, store_root).current() if published else spark.createDataFrame([], FACT_DDL)
    last = F.lit(published[-1] if published else None).cast("date")
    return Deployment(fact.withColumn("published_run", last), outcomes)


def run_log(responses: DataFrame, outcomes: list[RunOutcome]) -> DataFrame:
    """One row for each run: how far it got, the records it landed, the raw table and the published fact after it."""
    rows, fact_run = [], None
    for run in outcomes:
        fact_run = run.run_date if run.failed_stage is None else fact_run
        checks = None if run.failed_checks is None else ",".join(map(str, run.failed_checks))
        rows.append((run.run_date, run.failed_stage, run.raw_rows, checks, fact_run))
    ddl = "run_date date, failed_stage string, raw_rows bigint, failed_checks string, fact_run date"
    runs = responses.sparkSession.createDataFrame(rows, ddl)
    return runs.join(landed_attempts(responses).select("run_date", "records"), "run_date").select(
        "run_date", "failed_stage", "records", "raw_rows", "failed_checks", "fact_run"
    )
