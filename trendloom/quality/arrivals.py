"""Report on late-arriving titles missed by the daily run."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_add,
    try_divide,
)


def late_arrivals(
    titles: DataFrame,
    year: int,
    sources: Sequence[str] = ("news", "social"),
    run_hour: int = 7,
) -> DataFrame:
    """Count titles received after the next day's run, for each source and date in ``year``.

    ``complete_at`` is the arrival time of the day's last title. Days without titles are included.
    """
    start_date = datetime.date(year, 1, 1)
    end_date = datetime.date(year, 12, 31)
    run_time = timestamp_add(
        "HOUR", lit(24 + run_hour), col("date").cast("timestamp_ntz")
    )
    daily_counts = (
        titles.withColumn("date", col("published").cast("date"))
        .filter(
            col("source").isin(*sources) & col("date").between(start_date, end_date)
        )
        .groupBy("date", "source")
        .agg(
            count("*").alias("titles"),
            count_if(col("received") > run_time).alias("late"),
            F.max("received").alias("complete_at"),
        )
    )
    date_spine = (
        titles.sparkSession.tvf.explode(sequence(lit(start_date), lit(end_date)))
        .toDF("date")
        .withColumn("source", explode(lit(list(sources))))
    )
    late_share = try_divide("late", "titles").alias("late_share")
    report = date_spine.join(daily_counts, ["date", "source"], "left").fillna(0)
    return report.select("date", "source", "titles", "late", late_share, "complete_at")
