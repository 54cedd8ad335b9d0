"""Entity extraction for full-length articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, when

from trendloom.recognition import Recogniser
from trendloom.recognition.mentions import ENTITY, explode_mentions


def article_entities(articles: DataFrame, recogniser: Recogniser) -> DataFrame:
    """Return the mention count, first offset and headline flag of each entity in an article body.

    Bodies and headlines are tagged in a single pass, and the recogniser must report ``start``
    offsets. Only per-article aggregates are shuffled, never the article text.
    """
    sections = articles.select(
        "article_id",
        expr("stack(2, true, body, false, headline) AS (in_body, content)"),
    )
    in_body = col("in_body")
    return (
        explode_mentions(recogniser(sections, "content").drop("content"))
        .groupBy("article_id", *ENTITY)
        .agg(
            count_if(in_body).alias("mentions"),
            F.min(when(in_body, col("start"))).alias("first_offset"),
            bool_or(~in_body).alias("in_headline"),
        )
        .filter(col("mentions") > 0)
    )
