"""Every job that has reference SQL returns exactly the rows that SQL returns."""

from __future__ import annotations

import os

import pytest

from quarterdeck.plans import jobs
from quarterdeck.plans.lifecycle_sql import LIFECYCLE_SQL
from quarterdeck.plans.reference_sql import REFERENCE_SQL
from quarterdeck.plans.yardsticks_sql import YARDSTICKS_SQL
from tests.compare import assert_same_rows

SQL = REFERENCE_SQL | LIFECYCLE_SQL | YARDSTICKS_SQL


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The copy of the tables with extra nulls, repeated rows and repeated keys."""
    root = os.path.join(data_root, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-rows tables")
    assert_same_rows(getattr(jobs, name)(spark, root), root, SQL[name])
