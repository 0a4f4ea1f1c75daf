"""Every batch job's physical plan: no Cartesian product or nested-loop join,
no row-at-a-time Python UDF, and no window without a partition key (which
would send all rows to one task)."""

from __future__ import annotations

import inspect

import pytest

from storelytics.plans import analytics, derived, graphs, ingest, models, questions, sessions

JOBS = [
    (f"{m.__name__.rsplit('.', 1)[1]}.{name}", fn)
    for m in (questions, analytics, graphs, sessions, derived, ingest, models)
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_shape(spark, small_dir, name, job):
    plan = _plan(job(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    for line in plan.split("\n"):
        if line.strip().lstrip("+-: ").startswith("Window ["):
            assert line.count("], [") >= 2, f"window without partition key: {line[:200]}"
