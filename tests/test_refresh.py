"""Dashboard datasets that follow new extracts.  All rows are made up."""

from emporium.operators.merge import MasterStore
from emporium.plans.processed import DATASETS, read_dataset
from emporium.plans.refresh import refresh_dashboard
from emporium.sources.schemas import ORDER_TABLES
from tests.fixtures import line, marketplace, order, payment, ts


def test_refresh_reports_rows_that_came_and_went(spark, tmp_path):
    first = dict(shop_orders=[order("a", delivered=ts(5))], order_lines=[line("a", 1, "p")], order_payments=[payment("a", 1, 11)])
    second = dict(shop_orders=[order("b", "shipped")], order_lines=[line("b", 1, "p")], order_payments=[payment("b", 1, 11)])
    static, out = marketplace(spark), str(tmp_path)
    store = MasterStore(spark, str(tmp_path / "store"), static.customers, static.products, static.category_names)

    def refresh(batch, rows):
        mp = marketplace(spark, **rows)
        report = refresh_dashboard(store, static, batch, {name: mp[name] for name in ORDER_TABLES}, out)
        return {r.dataset: tuple(r[1:]) for r in report.collect()}

    assert refresh("first", first)["order_status_distribution"] == (1, 1, 0)
    found = refresh("second", second)
    assert found["order_status_distribution"] == (2, 2, 1)  # the old row's share has changed
    assert found["delay_severity"] == (0, 0, 0)  # no reviews
    whole = marketplace(spark, **{name: first[name] + second[name] for name in first})
    for name in found:
        assert sorted(map(repr, read_dataset(spark, out, name).collect())) == sorted(map(repr, DATASETS[name](whole).collect())), name
    assert all(r[1:] == (0, 0) for r in refresh("second", second).values())
