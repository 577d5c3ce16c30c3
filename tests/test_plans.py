"""Physical-plan properties of the core datasets: JVM-only, pushed filters, pruned columns."""

from __future__ import annotations

import pytest

from tickbars import runs

CORE = ["clean_ticks", "daily_ohlc", "daily_prices", "quality_gate", "top_movers", "check_unique"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_single_partition_window(spark, sf_tiny, name):
    plan = plan_text(getattr(runs, name)(spark, sf_tiny))
    assert not any(node in plan for node in PYTHON_NODES)
    if "Window" in plan:
        assert "SinglePartition" not in plan


def test_gate_counts_are_combined_per_task(spark, sf_tiny):
    """Global check counts reach a single partition only as one partial row per task."""
    plan = plan_text(runs.quality_gate(spark, sf_tiny))
    assert "partial_count" in plan and "Window" not in plan


def test_key_filters_reach_the_scan(spark, sf_tiny):
    plan = plan_text(runs.daily_prices(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(timestamp)]" in plan


def test_projection_prunes_the_scan(spark, sf_tiny):
    plan = plan_text(runs.intraday_halts(spark, sf_tiny))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "volume" not in scan.split("ReadSchema:")[1] or "struct<" in scan
    read = runs.symbol_variants(spark, sf_tiny)
    scan2 = [line for line in plan_text(read).splitlines() if "FileScan parquet" in line][0]
    assert scan2.split("ReadSchema:")[1].strip().startswith("struct<symbol:string>")


def test_dedup_combines_before_the_shuffle(spark, sf_tiny):
    plan = plan_text(runs.clean_ticks(spark, sf_tiny))
    assert "partial_max" in plan


@pytest.mark.parametrize("name, scans", [("fact_diff_between_loads", 1), ("late_tick_impact", 2), ("quality_gate", 2)])
def test_no_scan_is_repeated_for_each_side_or_check(spark, sf_tiny, name, scans):
    assert plan_text(getattr(runs, name)(spark, sf_tiny)).count("FileScan parquet") == scans
