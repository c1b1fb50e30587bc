"""storeweek: a Spark-native weekly retail sales warehouse.

Raw CSV feeds of stores, weekly department sales and store-week conditions are
loaded with file lineage, shaped into a star schema with overwrite-in-place
(SCD1) dimensions and a versioned (SCD2) sales fact, checked for quality and
queried.  Every step is a DataFrame transformation, so Catalyst plans it and
the work scales with the cluster.
"""

__all__ = ["schemas"]
