"""emporia: a layered (bronze / silver / gold) marketplace order lake on Apache Spark.

Ten CSV exports of a marketplace (orders, customers, order items, payments, reviews,
products, sellers, zip geolocation, category translations and marketing campaigns) are
landed as date-partitioned Parquet with lineage columns (bronze), consolidated per feed
(silver), typed, and published as gold marts and reports.  Every step is a DataFrame
plan; Catalyst and adaptive query execution choose the physical strategy.

Subpackages:

* ``functions``  column expressions: stripping, strict parsing, calendar, money, geo.
* ``operators``  reusable table operators: keyed dedup, null-aware aggregates, shares,
  exact distributed quantiles and ranks.
* ``sources``    the feed registry, lake layout, bronze ingestion, silver consolidation and
  gold export.
* ``plans``      typed tables, the gold marts and the operational / analytical reports.
* ``streaming``  incremental, restartable versions of ingestion, consolidation and marts.
"""

__version__ = "0.1.0"
