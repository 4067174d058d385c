"""Audits and reconciliations against the reference SQL."""

from __future__ import annotations

import pytest

from tessera.plans import audit


def test_profile_groups_hold_one_value_each(spark):
    # Rows made up for this test.
    rows = spark.createDataFrame([(1, " a"), (1, "\r "), (None, None), (2, " a")], "n long, s string")
    profile = audit.profile_table(rows, "t")
    assert sorted(map(tuple, profile.collect())) == [("t", "n", 4, 1, 2, None, None), ("t", "s", 4, 1, 2, 3, 1)]
    # Distinct counts of several columns in one aggregation would group by all columns and a number for each.
    assert "gid" not in profile._jdf.queryExecution().executedPlan().toString()
    empty = audit.profile_table(rows.limit(0), "t")
    assert sorted(map(tuple, empty.collect())) == [("t", "n", 0, 0, 0, None, None), ("t", "s", 0, 0, 0, 0, 0)]
