"""Streaming jobs: rows arriving in any order and batches, with restarts,
end equal to the batch results."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from emporium import Marketplace
from emporium.operators.master import MASTER_COLUMNS
from emporium.sources.raw import table_path
from emporium.sources.schemas import ORDER_TABLES
from emporium.streaming.changelog import ChangeLog
from emporium.streaming.master import MasterRefresh
from emporium.streaming.reviews import current_review_scores, start_review_scores
from tests.oracle import spark_rows


def _drop_chunks(src_file, dest_dir, n_chunks, start, stop, reverse=False):
    """Write row slices [start, stop) of n_chunks equal slices of a table as new files."""
    table = pq.read_table(src_file)
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    size = -(-table.num_rows // n_chunks)
    os.makedirs(dest_dir, exist_ok=True)
    for i in range(start, stop):
        part = table.slice(i * size, size)
        pq.write_table(part, os.path.join(dest_dir, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_review_stream_survives_restart(spark, small):
    work = tempfile.mkdtemp(prefix="review-stream-")
    src, table, ckpt = (os.path.join(work, d) for d in ("in", "table", "ckpt"))
    reviews = table_path(small, "order_reviews")
    _drop_chunks(reviews, src, 4, 0, 2, reverse=True)
    start_review_scores(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    _drop_chunks(reviews, src, 4, 2, 4, reverse=True)
    # Restart from the same checkpoint: only the new files are read.
    start_review_scores(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = sorted(spark_rows(current_review_scores(spark, table)))
    want = sorted(spark_rows(Marketplace.open(spark, small).review_summary))
    assert got == want


def test_master_stream_any_arrival_order(spark, small):
    work = tempfile.mkdtemp(prefix="master-stream-")
    mp = Marketplace.open(spark, small)
    sources = {t: os.path.join(work, "in", t) for t in ORDER_TABLES}
    target, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")

    def run():
        refresh = MasterRefresh(spark, target, mp.customers, mp.products, mp.category_names)
        refresh.start(sources, ckpt, max_files_per_trigger=2).awaitTermination()
        return refresh

    # Reviews and payments arrive first, orders last; lines straddle the restart.
    for t in ("order_reviews", "order_payments"):
        _drop_chunks(table_path(small, t), sources[t], 3, 0, 3)
    _drop_chunks(table_path(small, "order_lines"), sources["order_lines"], 3, 0, 1, reverse=True)
    _drop_chunks(table_path(small, "shop_orders"), sources["shop_orders"], 3, 0, 1)
    os.makedirs(sources["shop_orders"], exist_ok=True)
    run()
    _drop_chunks(table_path(small, "order_lines"), sources["order_lines"], 3, 1, 3, reverse=True)
    _drop_chunks(table_path(small, "shop_orders"), sources["shop_orders"], 3, 1, 3)
    refresh = run()
    got = sorted(spark_rows(refresh.current()))
    want = sorted(spark_rows(mp.master.select(*MASTER_COLUMNS)))
    assert got == want


def test_log_is_folded_into_snapshots(spark, tmp_path):
    log, want = ChangeLog(spark, str(tmp_path / "log"), key="k", least_rows=5, most_folders=4), {}
    for batch in range(12):
        changed = {k: batch for k in range(batch % 3, 2 + batch % 7)}
        want |= changed
        for _ in range(1 + batch % 2):  # some batches are run again
            log.write(spark.createDataFrame([*changed.items()] or [], "k int, v int"), batch)
        assert dict(log.read().collect()) == want
    snapshot, changes = log._folders()
    assert snapshot and len(changes) < 4
    broken = tmp_path / "log" / "snapshots" / "upto=99"  # never finished
    broken.mkdir()
    (broken / "part-0.parquet").write_text("")
    assert dict(log.read().collect()) == want
