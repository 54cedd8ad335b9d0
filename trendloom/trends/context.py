"""Co-occurrence of entities and words in titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    desc,
    explode_outer,
    when,
)

from trendloom.functions.text import words
from trendloom.operators.joins import lookup_join
from trendloom.operators.ranking import top_per_group
from trendloom.recognition.mentions import ENTITY, explode_distinct_entities

MIN_WORD_LENGTH = 4


def rank_context_words(
    tagged: DataFrame, top_n: int = 5, min_titles: int = 5, min_cooccurrences: int = 2
) -> DataFrame:
    """Rank the title words most associated with each frequent entity, excluding those in its name.

    ``score`` is the squared co-occurrence count divided by the number of titles containing the
    word. It is high for words that often appear with the entity and rarely without it.
    """
    title_words = array_distinct(words(col("title"), MIN_WORD_LENGTH))
    titles = tagged.select(title_words.alias("words"), "ner")
    word = explode_outer("words").alias("word")
    doc_frequencies = (
        titles.select(word).groupBy("word").agg(count("*").alias("word_titles"))
    )
    title_entities = explode_distinct_entities(titles)
    frequent_entities = (
        title_entities.groupBy(*ENTITY).count().filter(col("count") >= min_titles)
    )
    # Combine this with the count filter so names are tokenised once per pair, not per occurrence.
    is_name_word = array_contains(words(col("text"), MIN_WORD_LENGTH), col("word"))
    pairs = (
        title_entities.select(*ENTITY, word)
        .groupBy(*ENTITY, "word")
        .agg(count("*").alias("together"))
        .filter(
            when(col("together") < min_cooccurrences, False).otherwise(~is_name_word)
        )
    )
    scored = lookup_join(
        lookup_join(pairs, frequent_entities, ENTITY, "left_semi"),
        doc_frequencies,
        ["word"],
    )
    scored = scored.withColumn("score", F.pow("together", 2) / col("word_titles"))
    top_words = top_per_group(scored, ENTITY, [desc("score"), "word"], top_n)
    return top_words.select(*ENTITY, "rank", "word", "together", "word_titles", "score")
