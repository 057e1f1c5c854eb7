"""Monitoring jobs: check SQL and histogram boundary cases."""

from __future__ import annotations

import datetime as dt

import pytest
from modelcycle.plans import monitoring as jobs

from .oracle import assert_same


@pytest.mark.parametrize("job, sql, key", [
    (jobs.validate_requests, jobs.VALIDATE_REQUESTS_SQL, ["request_id"]),
    (jobs.assign_variant, jobs.ASSIGN_VARIANT_SQL, ["request_id"]),
    (jobs.latency_histogram, jobs.LATENCY_HISTOGRAM_SQL, ["variant", "le"]),
    (jobs.histogram_quantile, jobs.HISTOGRAM_QUANTILE_SQL, ["variant", "q"]),
    (jobs.windowed_rate, jobs.WINDOWED_RATE_SQL, ["window_start", "variant"]),
    (jobs.gauge_last_value, jobs.GAUGE_LAST_VALUE_SQL, ["step_start", "variant", "metric"]),
    (jobs.host_load_summary, jobs.HOST_LOAD_SUMMARY_SQL, ["day", "host", "variant", "metric"]),
    (jobs.event_counters, jobs.EVENT_COUNTERS_SQL, ["counter", "variant", "label"]),
])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_check_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql, key)
