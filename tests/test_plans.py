"""Plan shape: narrow jobs stay narrow, nothing runs in Python, partitioning does not change results."""

from __future__ import annotations

import pytest

from tessera.plans import quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    df = quality.check_raw_due_date(spark, sf_small)
    plan = _plan(df)
    assert "PushedFilters: [Or(" in plan
    assert "ReadSchema: struct<sls_due_dt:int>" in plan
    countries = _plan(quality.review_country(spark, sf_small))
    assert "ReadSchema: struct<cntry:string>" in countries
