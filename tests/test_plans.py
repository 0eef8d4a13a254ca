"""Plan checks: no Python in the curation path, pruned scans, filters at the scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidyfeed.plans import dedup_first, jobs, validate_first
from tidyfeed.sources.tables import read_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_runs_without_python(spark, small_dir):
    for frame in (
        validate_first.curate_validate_first(spark, small_dir),
        validate_first.funnel_metrics(spark, small_dir),
        dedup_first.curate_dedup_first(spark, small_dir),
    ):
        plan = _plan(frame)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_accepted_filter_stays_above_the_rules(spark, small_dir):
    plan = _plan(validate_first.curate_validate_first(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("RLIKE" not in line and "regexp_replace" not in line for line in scans)


def test_training_scan_reads_only_its_columns(spark, small_dir, tmp_path):
    out = jobs.curate_validate_first_job(spark, small_dir, str(tmp_path / "run"), fmt="parquet")
    plan = _plan(jobs.scan_training_columns(spark, out.accepted))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0].split("ReadSchema: ")[1]
    assert schema.startswith("struct<seq:bigint,text:string,quality_score:double>")


def test_day_filter_reaches_the_scan(spark, small_dir):
    start = dt.datetime(2026, 5, 2, tzinfo=dt.timezone.utc)
    day = read_feed(spark, small_dir, spread_rows=False).filter(F.col("landed_at") >= F.lit(start))
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThanOrEqual(landed_at" in _plan(day)
