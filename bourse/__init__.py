"""Market and macro-economic time-series analytics on Apache Spark.

The package cleans daily market feeds, derives price indicators over ordered
series, profiles columns, correlates and decomposes prices, folds late
deliveries into the feed and audits the result.  Every operator is a plain
function over ``pyspark.sql.DataFrame`` objects; the caller owns the
``SparkSession``.
"""

__all__ = ["schema"]
