"""Trendloom: entity trends and star-schema warehouses on Apache Spark.

The core logic consists of ``DataFrame -> DataFrame`` transformations. A sub-package's ``queries``
module exposes them as ``(spark, data_dir)`` jobs that read a directory of input tables.
"""

__version__ = "0.1.0"
