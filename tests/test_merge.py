"""The stored master as extracts are merged into it."""

from pathlib import Path
from urllib.parse import urlparse

from emporium.operators.merge import MasterStore
from emporium.session import ensure_checkpoint_dir
from emporium.sources.raw import read_raw
from emporium.sources.schemas import ORDER_TABLES


def test_merge_copies_only_what_it_has_to_read_again(spark, sf0001, tmp_path):
    def copies() -> int:
        return len(list(Path(urlparse(ensure_checkpoint_dir(spark)).path).glob("merge-*")))

    store = MasterStore.at(spark, str(tmp_path), sf0001)
    tables = {name: read_raw(spark, sf0001, name) for name in ORDER_TABLES}
    before = copies()
    store.merge("first", tables)
    assert copies() == before
    rows = sorted(map(str, store.current().collect()))
    store.merge("first", tables)
    assert sorted(map(str, store.current().collect())) == rows and rows
