"""Check that each query with a reference SQL statement returns the same columns and rows as that statement."""

import pytest

from marketlens.harvest import queries as harvest
from marketlens.models import queries as models
from marketlens.plans import queries as plans
from marketlens.plans import sql as plans_sql
from marketlens.runtime import parallel_map
from marketlens.text import queries as text
from marketlens.warehouse import queries as warehouse
from tests.support import assert_matches_sql


def test_assert_matches_sql_detects_mismatch(spark, sample):
    mismatched_sql = plans_sql.MONTHLY_REVENUE.replace(
        "sum(price)", "(sum(price) + 0.01)"
    )
    with pytest.raises(AssertionError):
        assert_matches_sql(plans.monthly_revenue(spark, sample), sample, mismatched_sql)
