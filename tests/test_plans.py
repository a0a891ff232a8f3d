"""Physical plans of core jobs: no Python per row, no pairs, each body parsed once."""

import os

import pytest

from feedmerge.plans import facts, normalize, reports, scan

# Job -> number of body parses its optimized plan may hold (one per landed table read).
PARSES = {
    facts.fact_load_actions: 1, facts.incremental_filter: 1, facts.high_watermark: 0, scan.paged_scan: 1,
    normalize.flatten_records: 1, normalize.schema_drift_report: 1, reports.application_funnel: 2,
    reports.latest_version_per_key: 1,
}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("job", list(PARSES), ids=lambda j: j.__name__)
def test_plan_shape(spark, data_root, job):
    qe = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution()
    physical = qe.executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in physical
    assert qe.optimizedPlan().toString().count("parseJson") == PARSES[job]
