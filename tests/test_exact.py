import pytest
from pyspark.sql import functions as F

from emporium.functions import exact


@pytest.mark.parametrize("num,den,want", [
    (1005, 1000, 1.01), (-1005, 1000, -1.01), (1, 3, 0.33), (2, 3, 0.67), (5, 2, 2.5),
    (0, 7, 0.0), (7, 0, None), (123456789012345, 1000, 123456789012.35),
])
def test_ratio_rounds_half_away_from_zero(spark, num, den, want):
    got = spark.range(1).select(exact.r2_ratio(F.lit(num), F.lit(den))).first()[0]
    assert got == want


@pytest.mark.parametrize("seconds,want", [(432, 0.01), (-432, -0.01), (431, 0.0),
                                          (129600, 1.5), (120, 0.0)])
def test_days_of_seconds(spark, seconds, want):
    assert spark.range(1).select(exact.days2(F.lit(seconds))).first()[0] == want


def test_percentages(spark):
    row = spark.range(1).select(exact.pct2(F.lit(1), F.lit(3)), exact.pct1(F.lit(1), F.lit(8)),
                                exact.pct2(F.lit(1), F.lit(0))).first()
    assert tuple(row) == (33.33, 12.5, None)


def test_means_of_money_and_hundredths(spark):
    from decimal import Decimal
    df = spark.createDataFrame([(Decimal("0.01"), 2.5), (Decimal("0.02"), 2.0)],
                               "m decimal(12,2), s double")
    row = df.agg(exact.mean2_money("m"), exact.mean2_hundredths("s")).first()
    assert tuple(row) == (0.02, 2.25)
