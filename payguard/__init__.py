"""payguard: a PySpark engine for daily payment-fraud analytics.

Daily landing files of payment transactions flow through three table layers:

* bronze  - every delivered line, with lineage and a deterministic key;
* silver  - validated, deduplicated, feature-enriched and risk-scored
  transactions (one row per key), with invalid lines quarantined;
* gold    - fifteen fraud measures per file date.

A quality gate holds back gold when the share of invalid lines is too high.
Reports, dashboards feeds and analytics read the layers as DataFrames.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the scans and
plans the shuffles; the jobs in :mod:`payguard.plans.jobs` add the table I/O.
"""

__version__ = "0.1.0"
