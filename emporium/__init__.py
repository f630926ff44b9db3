"""Spark-native analytics for online-marketplace order data.

The package turns nine raw marketplace extracts (orders, order lines,
payments, reviews, customers, products, sellers, category names and postcode
points) into cleaned per-order summaries and one order-level master table, then
answers data-quality, delivery, revenue, seller, product and dashboard
questions over them as lazy DataFrame plans.  A low-review risk model study,
streaming refresh of the master and an idempotent master merge complete it.

Layout:

* ``sources``   -- declared schemas, raw readers, the :class:`Marketplace` bundle
* ``functions`` -- exact rounding and other column helpers
* ``operators`` -- one module per analysis theme, DataFrame in, DataFrame out
* ``models``    -- the low-review classifier study on Spark ML
* ``streaming`` -- Structured Streaming jobs that keep summaries current
* ``plans``     -- whole runs (load, build, export) and path-level entry points
"""

from emporium.sources.marketplace import Marketplace

__all__ = ["Marketplace"]
