"""Plan shape: no Python evaluation, whole-table windows only over aggregates,
column pruning at the scan."""

from __future__ import annotations

import pytest

from tillsight.jobs import load, reports

JOBS = {
    name: fn
    for name, fn in vars(reports).items()
    if callable(fn) and getattr(fn, "__module__", "") == reports.__name__ and name != "sales"
}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def windows_sit_on_aggregates(text):
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        below = []
        for nxt in lines[i + 1:]:
            if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                break
            below.append(nxt)
        if not any("HashAggregate" in b or "ObjectHashAggregate" in b for b in below):
            return False
    return True


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(name, spark, tables_dir):
    text = plan_text(JOBS[name](spark, tables_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert windows_sit_on_aggregates(text), text


def test_reports_read_only_needed_columns(spark, tables_dir):
    text = plan_text(reports.hourly_contribution(spark, tables_dir))
    assert "cust_name" not in text and "item_name" not in text
