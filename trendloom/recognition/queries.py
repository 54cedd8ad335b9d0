"""Ready-to-run entity recognition jobs over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, transform

from trendloom.inputs import load_gazetteer_recogniser, tagged_titles
from trendloom.operators.lineage import ensure_parallelism
from trendloom.recognition.agreement import agreement_by_label
from trendloom.recognition.articles import article_entities
from trendloom.recognition.candidates import find_unlisted_entities
from trendloom.recognition.models import capitalised_phrases, model_recogniser
from trendloom.sources.tables import read_table


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract gazetteer phrases and their labels from each news title, in order of appearance."""
    titles = read_table(spark, data_dir, "news_articles").select("title")
    tagged = load_gazetteer_recogniser(spark, data_dir)(titles, "title")
    return tagged.withColumn(
        "ner", transform("ner", lambda match: match.dropFields("start"))
    )


def extract_entities_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entities from full article bodies, with their mention counts and first offsets."""
    articles = read_table(spark, data_dir, "article_bodies")
    return article_entities(articles, load_gazetteer_recogniser(spark, data_dir))


def extract_entities_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a custom model (the capitalised-phrase baseline) on every document."""
    documents = ensure_parallelism(read_table(spark, data_dir, "documents"))
    tagged = model_recogniser(capitalised_phrases())(documents, "text")
    return (
        tagged.select("doc_id", posexplode_outer("ner").alias("position", "entity"))
        .filter(col("position").isNotNull())
        .select("doc_id", "position", "entity.*")
    )


def recogniser_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-label agreement to assess whether the cheaper gazetteer can replace the model."""
    tagged = tagged_titles(spark, data_dir)
    return agreement_by_label(tagged, load_gazetteer_recogniser(spark, data_dir))


def gazetteer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List recurring entities that the model found but that are missing from the gazetteer."""
    tagged = tagged_titles(spark, data_dir)
    return find_unlisted_entities(tagged, read_table(spark, data_dir, "gazetteer"))
