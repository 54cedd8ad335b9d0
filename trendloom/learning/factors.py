"""Non-negative matrix factorisation, shared by topic modelling and recommendation."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, lit

from trendloom.operators.joins import lookup_join
from trendloom.operators.lineage import with_row_index

# ALS shuffles factors between all pairs of blocks, so it performs best with a few large blocks.
MIN_CELLS_PER_BLOCK = 10_000
MAX_CELLS_PER_BLOCK = 10_000_000


def compute_dominant_factors(
    entries_df: DataFrame, rank: int, iterations: int, penalty: float, seed: int = 1
) -> DataFrame:
    """Factorise materialised ``(row, column, value)`` matrix entries with implicit-feedback ALS.

    Return each distinct row key with its dominant ``factor`` and that factor's ``loading``. ALS
    requires 32-bit IDs, so keys are indexed sequentially; it fails if an index exceeds that range.
    """
    key_col = entries_df.columns[0]
    entries_df = entries_df.toDF("row", "column", "rating")
    row_keys_df = entries_df.select("row").distinct()
    num_entries = entries_df.count()
    if not num_entries:
        return row_keys_df.toDF(key_col).withColumns(
            {"factor": lit(0), "loading": lit(0.0)}
        )
    users_df = with_row_index(row_keys_df.orderBy("row"), "user")
    items_df = with_row_index(
        entries_df.select("column").distinct().orderBy("column"), "item"
    )
    ratings_df = lookup_join(
        lookup_join(entries_df, users_df, ["row"]), items_df, ["column"]
    )
    parallelism = entries_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        min(parallelism, num_entries // MIN_CELLS_PER_BLOCK + 1),
        num_entries // MAX_CELLS_PER_BLOCK,
    )
    model = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=penalty,
        implicitPrefs=True,
        nonnegative=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(ratings_df.select("user", "item", "rating"))
    max_loading = array_max("features")
    return users_df.join(model.userFactors, col("user") == col("id")).select(
        col("row").alias(key_col),
        (array_position("features", max_loading) - 1).cast("int").alias("factor"),
        max_loading.cast("double").alias("loading"),
    )
