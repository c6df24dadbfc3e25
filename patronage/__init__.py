"""Customer-value analytics on Spark.

From a purchase log the package computes recency, frequency and monetary (RFM)
scores, groups customers by rules and by K-means, trains and compares models of
customer lifetime value, and produces cohort, revenue, demographic and
data-quality reports.  Every step is a DataFrame or MLlib operation, so the
work is partitioned and shuffled by Spark rather than gathered on one machine.

Layout:

* ``sources``    typed readers, input adapters, loading and table layout
* ``functions``  column expressions (bands, segment rules, exact rounding)
* ``operators``  reusable DataFrame operators (ranking, scoring, features,
                 clustering, models, statistics)
* ``plans``      the named reports and jobs, each ``(spark, root) -> DataFrame``
* ``streaming``  Structured Streaming ingest and incremental refresh
"""

__version__ = "0.1.0"
