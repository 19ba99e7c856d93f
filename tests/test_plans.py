"""Plan shape: batch jobs stay in the JVM, never pair all rows, and prune scans."""

import pytest

from seatwise.plans import  registration


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_windows_are_partitioned(spark, small_dir):
    from seatwise.sources import Tables
    t = Tables(spark, small_dir)
    plan = _plan(registration.register_requests(t))
    assert "Window" in plan
    assert "SinglePartition" not in plan
