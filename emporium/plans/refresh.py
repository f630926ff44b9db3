"""Keep the dashboard datasets up to date as extracts arrive."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.merge import MasterStore, path_exists
from emporium.plans.processed import DATASETS, read_dataset, write_dataset
from emporium.session import ensure_checkpoint_dir
from emporium.sources.marketplace import Marketplace


def _lacking(rows: DataFrame, others: DataFrame) -> DataFrame:
    """How many ``rows`` have no equal among ``others``, null being equal to null."""
    whole = F.struct(*rows.columns).alias("whole")
    return rows.select(whole).join(others.select(whole).distinct(), "whole", "left_anti").agg(F.count("*").alias("n"))


def refresh_dashboard(store: MasterStore, static: Marketplace, batch: str, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Merge the extract ``tables`` into the stored master, write the ten dashboard datasets
    anew under ``out``, and report for each its rows, and how many came and went.

    ``static`` holds the tables that don't come in extracts.  Taking in the same ``batch``
    again changes nothing.  The first extract finds no datasets, so all their rows are new."""
    ensure_checkpoint_dir(store.spark)
    store.merge(batch, tables)
    mp = static.replace(**store.tables()).with_master(store.current())
    report = []
    for name, dataset in DATASETS.items():
        if name == "orders_master":
            continue
        now = dataset(mp).checkpoint()
        known = path_exists(store.spark, os.path.join(out, "processed", name))
        before = read_dataset(store.spark, out, name) if known else now.limit(0)
        counts = now.agg(F.count("*").alias("row_count")).join(_lacking(now, before).toDF("new_rows")).join(_lacking(before, now).toDF("gone_rows"))
        report.append(counts.select(F.lit(name).alias("dataset"), "*").checkpoint())  # before the earlier rows are replaced
        write_dataset(name, now, out)
    return reduce(DataFrame.unionByName, report)
