"""Order analytics on Spark.

Raw order exports of a delivery marketplace (customers, products, orders, order lines, payments,
refunds) become staging relations, data-quality findings, business reports and marts. Every
relation is a lazy DataFrame built from Spark's own operators, so Catalyst plans each report as one
query and the work scales with the cluster.
"""

from orderlens.sources.tables import RawTables

__all__ = ["RawTables"]
