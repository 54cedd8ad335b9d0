"""Per-key time series operators. Timestamps are integers in any consistent unit.

A window partitioned only by key would put all of a hot key's rows in one task. These operators
bucket by time instead: rows are sorted only within a key and bucket, and windows across buckets
process just one summary row per bucket.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from trendloom.functions.numbers import floor_to_multiple
from trendloom.operators.joins import salted_join
from trendloom.operators.lineage import materialise

# Number of buckets that a lookup's time range is split into.
BUCKETS_PER_WINDOW = 1024

# Maps a column name to an aggregate, such as ``F.sum``, that can also merge its partial results.
Running = Mapping[str, Callable[[str], Column]]


def value_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, bucket_width: int
) -> DataFrame:
    """Collapse each key's rows into runs of consecutive equal values (gaps and islands).

    Requires one row per key and timestamp. Returns the keys, ``value_col``, ``run`` (1-based),
    ``run_start`` and ``next_start`` (the start of the next run, or null for the last).
    """
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(time_col)
    local_runs = (
        df.withColumn("bucket", floor_to_multiple(col(time_col), bucket_width))
        .withColumn("previous", lag(value_col).over(bucket_window))
        .filter(~col(value_col).eqNullSafe(col("previous")))
        .withColumn("place", row_number().over(bucket_window))
        .withColumn("next_in_bucket", lead(time_col).over(bucket_window))
    )
    bucket_summaries = local_runs.groupBy(*keys, "bucket").agg(
        F.max("place").alias("runs"),
        min_by(value_col, time_col).alias("first_value"),
        max_by(value_col, time_col).alias("last_value"),
        F.min(time_col).alias("first_start"),
        F.min("next_in_bucket").alias("second_start"),
    )

    # A bucket's first run continues the previous bucket's last run if their values match.
    key_window = Window.partitionBy(*keys).orderBy("bucket")
    following_window = _preceding_rows(
        Window.partitionBy(*keys).orderBy(desc("bucket"))
    )
    is_continuation = col("first_value").eqNullSafe(lag("last_value").over(key_window))
    new_run_count = col("runs") - col("continues").cast("int")
    new_start = when(col("continues"), col("second_start")).otherwise(
        col("first_start")
    )
    bucket_offsets = bucket_summaries.withColumn("continues", is_continuation).select(
        *keys,
        "bucket",
        "continues",
        (F.sum(new_run_count).over(key_window) - col("runs")).alias("offset"),
        F.min(new_start).over(following_window).alias("next_after_bucket"),
    )
    return (
        local_runs.join(bucket_offsets, [*keys, "bucket"])
        .filter((col("place") > 1) | ~col("continues"))
        .select(
            *keys,
            value_col,
            (col("offset") + col("place")).alias("run"),
            col(time_col).alias("run_start"),
            coalesce("next_in_bucket", "next_after_bucket").alias("next_start"),
        )
    )


def bucket_spans(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: int, *aggs: Column
) -> DataFrame:
    """Aggregate rows to one ``first`` to ``last`` span per key and ``bucket``, with ``aggs``.

    Buckets are ``max_gap`` wide, so no span contains a longer gap and :func:`sessionise_spans`
    produces the same sessions as it would from the individual rows.
    """
    bucket = floor_to_multiple(col(time_col), max_gap).alias("bucket")
    bounds = [F.min(time_col).alias("first"), F.max(time_col).alias("last")]
    return df.groupBy(*keys, bucket).agg(*bounds, *aggs)


def sessionise_spans(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add a per-key session number, ``chain``, that increments at each gap over ``max_gap``."""
    key_window = Window.partitionBy(*keys).orderBy("first", "last")
    gap = col("first") - F.max("last").over(_preceding_rows(key_window))
    return (
        spans.withColumn("breaks", gap > max_gap)
        .withColumn("chain", count_if("breaks").over(key_window))
        .drop("breaks")
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    tolerance: int,
) -> DataFrame:
    """Left-join each probe to the latest event with the same key 0 to ``tolerance`` before it.

    Adds the event's ``id_col`` (the greatest on a tie) and ``event_time``, both null if unmatched.
    Both sides are first reduced to distinct timestamps, and each probe matches at most one event.
    """
    timestamp = col(time_col)
    event_time = col("event_time")
    timeline = _distinct_timestamps(
        probes, events, [*keys, time_col], F.max(id_col).alias(id_col)
    )
    event = when(col(id_col).isNotNull(), struct(timestamp.alias("event_time"), id_col))
    matches = (
        with_running_aggregates(
            timeline.withColumn("event", event),
            keys,
            time_col,
            tolerance,
            {"event": F.max},
        )
        .filter("is_probed")
        .select(*keys, time_col, f"event.{id_col}", "event.event_time")
        .filter(timestamp - event_time <= tolerance)
    )
    return salted_join(probes, matches, [*keys, time_col], "left")


def count_following(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    horizon: int,
) -> DataFrame:
    """Return the probes followed by an event with the same key within 0 to ``horizon``.

    Adds the event count as ``events``, plus the ``first_event`` and ``last_event`` timestamps.
    Uses running totals to avoid a range join between probes and events.
    """
    timestamp, count = col(time_col), col("count")
    count_agg = count_if(~col("is_probe")).alias("count")
    timeline = _distinct_timestamps(probes, events, [*keys, time_col], count_agg)

    # Emit a second row for each probe: an end-of-range marker with no events.
    end_flags = when(col("is_probed"), lit([False, True])).otherwise(lit([False]))
    is_end = col("is_end")
    event_time = when(~is_end & (count > 0), timestamp)
    markers = timeline.withColumn("is_end", explode(end_flags)).withColumns(
        {
            "position": when(is_end, timestamp + horizon).otherwise(timestamp),
            "total": when(is_end, 0).otherwise(count),
            "latest": event_time,
            "next": event_time,
        }
    )
    preceding_aggs = {"total": F.sum, "latest": F.max}
    following_aggs = {"next": F.min}
    running_total = col("total")
    event_stats = (
        with_running_aggregates(
            markers, keys, "position", horizon, preceding_aggs, following_aggs
        )
        .filter("is_probed")
        .groupBy(*keys, time_col)
        .agg(
            F.sum(when(is_end, running_total).otherwise(count - running_total)).alias(
                "events"
            ),
            F.min("next").alias("first_event"),
            F.max("latest").alias("last_event"),
        )
        .filter(col("events") > 0)
    )
    return salted_join(probes, event_stats, [*keys, time_col])


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookup_range: int,
    preceding_aggs: Running,
    following_aggs: Running | None = None,
) -> DataFrame:
    """Replace columns with per-key running aggregates up to, or from, each row's timestamp.

    Each narrow bucket gets an extra row, with a null timestamp, that carries the aggregates of all
    preceding and following buckets. ``df`` is read twice and must have no null timestamps.
    """
    directions = [
        (preceding_aggs, asc_nulls_first),
        (following_aggs or {}, desc_nulls_first),
    ]
    specs = [(c, agg, order) for aggs, order in directions for c, agg in aggs.items()]
    bucketed = df.withColumn(
        "bucket",
        floor_to_multiple(col(time_col), lookup_range // BUCKETS_PER_WINDOW + 2),
    )
    key_window = Window.partitionBy(*keys)
    bucket_window = Window.partitionBy(*keys, "bucket")
    summaries = bucketed.groupBy(*keys, "bucket").agg(
        *[agg(c).alias(c) for c, agg, _ in specs]
    )
    carry_over = {
        c: agg(c).over(_preceding_rows(key_window.orderBy(order("bucket"))))
        for c, agg, order in specs
    }
    return (
        bucketed.unionByName(
            summaries.withColumns(carry_over), allowMissingColumns=True
        )
        .withColumns(
            {
                c: agg(c).over(bucket_window.orderBy(order(time_col)))
                for c, agg, order in specs
            }
        )
        .filter(col(time_col).isNotNull())
    )


def _distinct_timestamps(
    probes: DataFrame, events: DataFrame, group_cols: list[str], event_agg: Column
) -> DataFrame:
    """Return one row per key and timestamp on either side, with ``is_probed`` and ``event_agg``."""
    combined = events.withColumn("is_probe", lit(False)).unionByName(
        probes.select(*group_cols, lit(True).alias("is_probe")),
        allowMissingColumns=True,
    )
    grouped = combined.filter(col(group_cols[-1]).isNotNull()).groupBy(*group_cols)
    return materialise(grouped.agg(event_agg, bool_or("is_probe").alias("is_probed")))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
