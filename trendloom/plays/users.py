"""Current user attributes and subscription level history."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from trendloom.functions.times import from_epoch_millis, duration_to_millis
from trendloom.operators.sequences import value_runs
from trendloom.plays.facts import plays
from trendloom.plays.tables import USERS
from trendloom.sources.batches import BatchTable


class CurrentUsers:
    """A persisted table with one row per user, holding the attributes from their latest play.

    Each upsert appends a batch with only the users in its input, visible to readers once committed.
    """

    # Sort order for picking a user's latest play: timestamp, then tie-breakers (highest first).
    PRECEDENCE = ("last_ts", "level", "first_name", "last_name", "gender")

    def __init__(self, spark: SparkSession, path: str):
        self._changes = BatchTable(spark, path, f"{USERS.schema}, last_ts bigint")

    def read(self) -> DataFrame:
        """Return the latest record for each user as of the last committed upsert."""
        return self._latest(self._changes.read())

    def upsert(self, events: DataFrame) -> None:
        """Insert new users, and update existing ones from newer plays only.

        Batches can therefore be applied out of order or replayed.
        """
        updates = plays(events).select(
            "userid", "firstname", "lastname", "gender", "level", "ts"
        )
        latest = self._latest(updates.toDF(*USERS.columns, "last_ts"))
        self._changes.write(self._changes.next_batch(), latest)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = df.groupBy("userid").agg(
            F.max(struct(*self.PRECEDENCE)).alias("latest")
        )
        return latest.select("userid", "latest.*").select(*USERS.columns, "last_ts")


def level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of a user's plays at the same level.

    Each version is valid until the next begins. If a user has several levels at the same
    timestamp, the maximum is used.
    """
    levels = (
        plays(events)
        .filter(col("level").isNotNull())
        .groupBy("userid", "ts")
        .agg(F.max("level").alias("level"))
    )
    runs = value_runs(
        levels,
        ["userid"],
        "ts",
        "level",
        duration_to_millis(datetime.timedelta(hours=1)),
    )
    return runs.select(
        "userid",
        col("run").cast("int").alias("version"),
        "level",
        from_epoch_millis(col("run_start")).alias("valid_from"),
        from_epoch_millis(col("next_start")).alias("valid_to"),
        col("next_start").isNull().alias("is_current"),
    )
