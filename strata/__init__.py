"""strata: a layered batch ETL library on Spark.

Deliveries of employee-record files (CSV, JSON, Parquet) are parsed, validated and landed
in a versioned raw zone; records are cleaned, banded and numbered into a processed zone;
SQL models are built as tables and checked by declared data tests. Every step is a
DataFrame or Spark SQL job on the caller's SparkSession.
"""

__version__ = "0.1.0"
