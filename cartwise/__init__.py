"""cartwise: market-basket analytics on Spark.

From order histories, order lines and the product catalogue the library
derives, with plain DataFrame operations, the features that describe how a
shopper buys a product, assembles them into training and scoring tables,
fits tree models and nearest-neighbour votes as Spark jobs, and writes one
predicted next basket per order.

Layout:

- ``sources``   fixed schemas, table loading, ingestion, upserts, sinks
- ``functions`` column expressions (day part, weekend, rounding) and samplers
- ``operators`` relational building blocks: calendars, gaps, pair features,
  reports, co-occurrence, sketches and data checks
- ``plans``     feature matrices and basket files assembled from operators
- ``models``    forests, boosted trees and neighbour votes (``pyspark.ml``)
- ``streaming`` Structured Streaming ingestion and running counts
- ``jobs``      one ``(spark, source_dir)`` function per named query
"""

__version__ = "0.1.0"
