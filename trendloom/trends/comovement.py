"""Pairwise correlation of entities' weekly mention counts."""

import datetime
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from trendloom.recognition.mentions import ENTITY
from trendloom.session import register_pickle_by_value
from trendloom.trends.series import get_weekly_counts, build_weekly_histories

register_pickle_by_value(__name__)

PAIRS_SCHEMA = (
    "text_a string, label_a string, text_b string, label_b string, correlation double"
)

ENTITIES_PER_BLOCK = 1_250


def find_correlated_pairs(
    mentions: DataFrame,
    start_date: datetime.date,
    num_weeks: int = 52,
    min_correlation: float = 0.6,
    min_mentions: int = 5,
    min_share_denominator: int = 10_000,
) -> DataFrame:
    """Find pairs of frequent entities whose weekly counts correlate at ``min_correlation`` or more.

    A frequent entity has at least ``1 / min_share_denominator`` of all mentions, which caps their
    number at ``min_share_denominator`` for any input size. Their series are hashed into blocks,
    each pair of blocks is one small matrix product, and only qualifying pairs are emitted as rows.
    """
    mentions_in_range = mentions.filter(
        datediff("date", lit(start_date)).between(0, 7 * num_weeks - 1)
    )
    entities = build_weekly_histories(
        mentions_in_range, start_date, F.sum("mentions").alias("total")
    )
    total = col("total")
    grand_total = entities.select(F.sum("total")).scalar()
    frequent_entities = entities.filter(
        (total >= min_mentions) & (total * min_share_denominator >= grand_total)
    )

    num_blocks = math.ceil(min_share_denominator / ENTITIES_PER_BLOCK)
    tiled = frequent_entities.select(
        *ENTITY,
        get_weekly_counts(0, num_weeks - 1).alias("series"),
        pmod(F.hash(*ENTITY), lit(num_blocks)).alias("block"),
    ).withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
    tile_keys = [
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    ]
    return tiled.groupBy(*tile_keys).applyInArrow(
        lambda tile: _correlate_tile(tile, min_correlation), PAIRS_SCHEMA
    )


def _correlate_tile(tile: pa.Table, min_correlation: float) -> pa.Table:
    """Return the correlated pairs between a tile's two blocks, each pair in entity sort order."""
    tile = tile.sort_by([(name, "ascending") for name in ENTITY])
    counts = np.stack(tile["series"].to_numpy())
    centred = counts - counts.mean(axis=1, keepdims=True)
    norms = np.linalg.norm(centred, axis=1, keepdims=True)
    unit_vectors = centred / np.where(norms > 0, norms, np.nan)
    correlations = np.minimum(unit_vectors @ unit_vectors.T, 1.0)
    tile_mask = tile["partner"].to_numpy()[:, None] == tile["block"].to_numpy()
    a, b = np.nonzero(np.triu(tile_mask & (correlations >= min_correlation), 1))
    indices = {"a": a, "b": b}
    entity_cols = {
        f"{name}_{side}": tile[name].take(indices[side])
        for side in indices
        for name in ENTITY
    }
    return pa.table({**entity_cols, "correlation": correlations[a, b]})
