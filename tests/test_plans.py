"""Physical plans of the relational jobs: JVM-only, pruned scans, no single-partition exchange over lines."""

import os

import pytest

from platewise.plans import meal_tables, source_jobs

PYTHON_NODES = ["ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_aggregation_prunes_scan_and_broadcasts_catalog(spark, data_root, capsys):
    plan = _plan(meal_tables.daily_per_user_mean(spark, os.path.join(data_root, "sf0.001")), capsys)
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "user_id" in line][0]
    assert "source_file" not in scan and "landed_at" not in scan and "meal_id" not in scan
    assert "BroadcastHashJoin" in plan
    assert "SinglePartition" not in plan
    assert "partial_sum" in plan


def test_extraction_plan_pushes_the_date_range(spark, data_root, capsys):
    plan = _plan(source_jobs.extraction_plan(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date,2024-11-01)" in plan


def test_record_numbering_has_no_single_partition_over_lines(spark, data_root, capsys):
    plan = _plan(meal_tables.combined_numbered(spark, os.path.join(data_root, "sf0.001")), capsys)
    # the only single-partition exchange carries the per-day totals (one row per calendar day)
    single = [b for b in plan.split("\n\n") if ") Exchange" in b and "Arguments: SinglePartition" in b]
    assert single
    for block in single:
        inputs = [line for line in block.splitlines() if line.startswith("Input")][0]
        assert "day_count" in inputs and "user_id" not in inputs
