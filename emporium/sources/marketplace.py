"""The :class:`Marketplace` bundle: raw tables plus the derived views.

Operators take a ``Marketplace`` and return lazy DataFrames.  Derived views
(clean summaries, the order master, the de-duplicated order lines) are built
once per bundle as plans, not materialised; Catalyst prunes each query down to
the columns it touches.  ``with_master`` swaps in a stored master table so a
batch of analyses reads it instead of rebuilding it from raw tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emporium.sources.raw import read_raw
from emporium.sources.schemas import RAW_TABLES


class _LazyTables(dict):
    """Raw tables of a folder, each read with its declared schema on first use."""

    def __init__(self, spark: SparkSession, folder: str, check: bool):
        super().__init__()
        self._spark, self._folder, self._check = spark, folder, check

    def __missing__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(name)
        df = read_raw(self._spark, self._folder, name, check=self._check)
        self[name] = df
        return df


class Marketplace:
    def __init__(self, tables, master: DataFrame | None = None):
        self.tables = tables if isinstance(tables, _LazyTables) else dict(tables)
        self._stored_master = master

    # -- construction -----------------------------------------------------
    @classmethod
    def open(cls, spark: SparkSession, folder: str, check: bool = True) -> "Marketplace":
        """Bundle of the nine raw tables stored as Parquet under ``folder``.

        Each table is opened (and its schema checked) on first use, so a query
        touches only the footers of the tables it reads."""
        return cls(_LazyTables(spark, folder, check))

    def with_master(self, master: DataFrame) -> "Marketplace":
        """Same raw tables, with a stored order master used by the analyses."""
        return Marketplace(self.tables, master)

    def replace(self, **tables: DataFrame) -> "Marketplace":
        merged = {name: self.tables[name] for name in RAW_TABLES}
        merged.update(tables)
        return Marketplace(merged)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def spark(self) -> SparkSession:
        return self.tables["shop_orders"].sparkSession

    # -- raw tables -------------------------------------------------------
    @property
    def orders(self) -> DataFrame:
        return self.tables["shop_orders"]

    @property
    def customers(self) -> DataFrame:
        return self.tables["shop_customers"]

    @property
    def order_lines(self) -> DataFrame:
        return self.tables["order_lines"]

    @property
    def payments(self) -> DataFrame:
        return self.tables["order_payments"]

    @property
    def reviews(self) -> DataFrame:
        return self.tables["order_reviews"]

    @property
    def products(self) -> DataFrame:
        return self.tables["products"]

    @property
    def sellers(self) -> DataFrame:
        return self.tables["sellers"]

    @property
    def category_names(self) -> DataFrame:
        return self.tables["category_names"]

    @property
    def geo_points(self) -> DataFrame:
        return self.tables["geo_points"]

    # -- derived views ----------------------------------------------------
    @cached_property
    def review_summary(self) -> DataFrame:
        from emporium.operators.clean import clean_order_reviews
        return clean_order_reviews(self.reviews)

    @cached_property
    def payment_summary(self) -> DataFrame:
        from emporium.operators.clean import clean_order_payments
        return clean_order_payments(self.payments)

    @cached_property
    def product_categories(self) -> DataFrame:
        from emporium.operators.clean import clean_product_categories
        return clean_product_categories(self.products, self.category_names)

    @cached_property
    def unique_lines(self) -> DataFrame:
        from emporium.operators.clean import unique_order_lines
        return unique_order_lines(self.order_lines)

    @cached_property
    def item_summary(self) -> DataFrame:
        from emporium.operators.clean import clean_order_items
        return clean_order_items(self.unique_lines, self.product_categories)

    @cached_property
    def line_facts(self) -> DataFrame:
        """Unique order lines with their clean category and order review score."""
        from emporium.operators.clean import order_line_facts
        return order_line_facts(self.unique_lines, self.product_categories, self.review_summary)

    @cached_property
    def master(self) -> DataFrame:
        if self._stored_master is not None:
            return self._stored_master
        from emporium.operators.master import build_orders_master
        return build_orders_master(self)

    @cached_property
    def settled_master(self) -> DataFrame:
        """The master as stored rows: the stored table if there is one, else the
        build checkpointed once to the shared checkpoint folder, for jobs that
        read it in several passes (each pass would otherwise rebuild it)."""
        if self._stored_master is not None:
            return self._stored_master
        from emporium.session import ensure_checkpoint_dir
        ensure_checkpoint_dir(self.master.sparkSession)
        return self.master.checkpoint(eager=True)
