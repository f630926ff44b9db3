"""Stored results: same types and values as computed ones, and reruns replace them."""

import os

from emporium import Marketplace
from emporium.models import cluster
from emporium.models.study import LowReviewStudy
from emporium.operators.quality import dq_table_row_counts
from emporium.plans import runs


def rows(df):
    return sorted(map(str, df.collect()))


def test_stored_master_keeps_columns_and_types(spark, sf0001, tmp_path):
    built = Marketplace.open(spark, sf0001).master
    for _ in range(2):
        stored = runs.orders_master(spark, sf0001, str(tmp_path))
        assert stored.dtypes == built.dtypes
        assert rows(stored) == rows(built)
    assert rows(spark.table("clean_order_items")) == rows(Marketplace.open(spark, sf0001).item_summary)


def test_load_fills_managed_tables(spark, sf0001):
    want = rows(dq_table_row_counts(Marketplace.open(spark, sf0001)))
    home = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    left = os.path.join(home, "forgotten_tables.db", "shop_orders")  # by a session whose catalog is gone
    spark.range(3).write.mode("overwrite").parquet(left)
    for _ in range(2):
        assert rows(runs.raw_load(spark, sf0001, "forgotten_tables")) == want
    assert {t.tableType for t in spark.catalog.listTables("forgotten_tables") if not t.isTemporary} == {"MANAGED"}
    assert spark.read.parquet(left).count() == 3
    spark.sql("DROP DATABASE forgotten_tables CASCADE")


def test_exports_hold_the_datasets(spark, sf0001, tmp_path):
    written = {r.dataset: r for r in runs.dashboard_export(spark, sf0001, str(tmp_path)).collect()}
    mp = Marketplace.open(spark, sf0001)
    for name, dataset in runs.DASHBOARD_DATASETS.items():
        want = dataset(mp)
        found = spark.read.option("header", True).csv(written[name].path)
        assert found.columns == want.columns and found.count() == written[name].rows == want.count()


def test_clusters(spark, sf0001):
    study = LowReviewStudy(Marketplace.open(spark, sf0001).master, clusters=4)
    sizes = study.cluster_sizes().collect()
    assert {(r.subset, r.cluster) for r in sizes} == {(s, c) for s in ("train", "test") for c in range(4)}
    assert sum(r.orders for r in sizes) == study.split_set.count()
    assigned = study.kmeans_model.transform(study.encoded_train)
    centres = study.kmeans_model.clusterCenters()
    exact = sum(((r.features.toArray() - centres[r.cluster]) ** 2).sum() for r in assigned.collect())
    assert abs(cluster.inertia(study.kmeans_model, assigned) - exact) < 1e-6 * exact
