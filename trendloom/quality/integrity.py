"""Referential integrity checks for the mentions star schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from trendloom.news.star import DIMENSIONS, FACT_NEWS, Star


def foreign_key_audit(star: Star) -> DataFrame:
    """For each dimension, count unused ids and the fact rows a join would drop or duplicate.

    ``null_ids``, ``orphans`` and ``ambiguous`` count fact rows whose foreign key is null, missing
    from the dimension, or duplicated in it (e.g. after appending an export twice). Both sides are
    aggregated by id rather than joined, so duplicate keys cannot cause a row explosion.
    """
    return reduce(
        DataFrame.unionByName, [_audit_dimension(star, name) for name in DIMENSIONS]
    )


def _audit_dimension(star: Star, dim_name: str) -> DataFrame:
    foreign_key, _ = DIMENSIONS[dim_name]
    fact_ids = star[FACT_NEWS.name].select(
        col(foreign_key).alias("id"), lit(True).alias("in_fact")
    )
    id_counts = (
        fact_ids.unionByName(star[dim_name].select("id", lit(False).alias("in_fact")))
        .groupBy("id")
        .agg(count_if("in_fact").alias("uses"), count_if(~col("in_fact")).alias("rows"))
    )
    has_id = col("id").isNotNull()
    dim_row_count = col("rows")

    def count_fact_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("uses"))), lit(0))

    return id_counts.agg(
        lit(dim_name).alias("dimension"),
        count_fact_rows(has_id & (dim_row_count == 1)).alias("resolved"),
        count_fact_rows(~has_id).alias("null_ids"),
        count_fact_rows(has_id & (dim_row_count == 0)).alias("orphans"),
        count_fact_rows(has_id & (dim_row_count > 1)).alias("ambiguous"),
        count_if(has_id & (col("uses") == 0)).alias("unused_ids"),
    )
