"""Every master-based analysis equals its plain-SQL statement on the sf0.01 tables."""

import pytest

from emporium.operators.analysis_sql import ORDERED
from emporium.operators.quality_sql import QUALITY_SQL
from emporium.plans import reports, runs
from emporium.plans.reference_sql import REFERENCE_SQL
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - set(QUALITY_SQL) - {"orders_master", "risk_pages"}))
def test_analysis_matches_statement(name, spark, sf001, con):
    job = getattr(reports, name, None) or getattr(runs, name)
    assert_same(job(spark, sf001), con, REFERENCE_SQL[name], ordered=name in ORDERED)
