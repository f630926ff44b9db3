"""Every data-quality check equals its plain-SQL statement, on sf0.01 and on the odd tables."""

import os

import pytest

from emporium.operators.quality_sql import QUALITY_ORDERED, QUALITY_SQL
from emporium.plans import reports
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(QUALITY_SQL))
def test_check_matches_statement(name, spark, folder):
    df = getattr(reports, name)(spark, folder)
    assert_same(df, duck(folder), QUALITY_SQL[name], ordered=name in QUALITY_ORDERED)
