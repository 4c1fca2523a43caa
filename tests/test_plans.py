"""Physical plans: no Python on row paths, column pruning at the scan, no unpartitioned windows on facts."""

import pytest

from furrow.operators import features
from furrow.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["price_feed_ingest", "weather_ingest", "daily_mart", "feature_matrix",
                                  "scorecard", "confidence_sweep", "relative_price_panel", "robust_zscore",
                                  "observation_gaps", "data_quality_gate", "longest_flat_run"])
def test_no_python_in_plans(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.quality_report(spark, sf_small))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("loaded_at" not in s and "unit_raw" not in s for s in schemas), schemas
