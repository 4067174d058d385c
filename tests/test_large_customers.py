"""Reports by customer look customers up after grouping, so that no task gets all lines of a large customer."""

from __future__ import annotations

import re

import pytest

from tessera.plans import estimates, gold, growth, reports


@pytest.mark.parametrize("job", [
    reports.cohort_retention,
    reports.customer_rfm,
    growth.rolling_active_customers,
    reports.new_vs_returning_customers,
    reports.customer_behavior,
    reports.customer_360,
    reports.top_customers,
    reports.inactive_customers,
])
def test_lines_are_grouped_before_customers_are_looked_up(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Join.*sls_cust_id", plan)


def test_unknown_customers_have_no_segment(spark, sf_small):
    known = {r.customer_id for r in gold.Gold(spark, sf_small).customer_keys.collect()}
    segments = estimates.customer_segments(spark, sf_small)
    assert {r.customer_id for r in segments.collect()} <= known
    # Clustering reads stored figures and not the order lines again.
    assert not any("crm_sales_details" in file for file in segments.inputFiles())


@pytest.mark.parametrize("job", [reports.customer_age_bands, reports.sales_by_country_year])
def test_known_customers_are_read_once(spark, sf_small, job):
    # The sales fact checks ids against customer keys, which these reports' own join with customers does too.
    assert "__ck" not in job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
