"""Binary classification of titles using logistic regression on hashed word features."""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    lit,
    lower,
    percentile_approx,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    when,
    xxhash64,
)

from trendloom.news.titles import exceeds_comment_threshold
from trendloom.operators.lineage import materialise_with_metrics
from trendloom.recognition.mentions import named_entity_tags

NUM_FEATURES = 2**15
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]++|\S"

# Adds ``score``, the predicted probability of the positive class, to rows with a ``title``.
Scorer = Callable[[DataFrame], DataFrame]


def fit_scorer(
    titles: DataFrame, label: Column, penalty: float, iterations: int = 25
) -> Scorer:
    """Fit a classifier for the boolean ``label``. The L2 ``penalty`` is divided by the row count.

    Duplicate titles with the same label are collapsed into one weighted example.
    """
    title_counts = titles.groupBy("title", label.cast("double").alias("label")).count()
    examples, metrics = materialise_with_metrics(
        _with_features(title_counts).select("features", "label", "count"),
        rows=F.sum("count"),
        positives=F.sum(col("count") * col("label")),
    )
    positive_rate = metrics["positives"] / metrics["rows"] if metrics["rows"] else 0.0
    if positive_rate in (0, 1):
        return lambda df: df.withColumn("score", lit(positive_rate))
    model = LogisticRegression(
        weightCol="count",
        regParam=penalty / metrics["rows"],
        maxIter=iterations,
        standardization=False,
    ).fit(examples)

    def score(df: DataFrame) -> DataFrame:
        probability = vector_to_array(col("probability"))[1].alias("score")
        return model.transform(_with_features(df)).select(*df.columns, probability)

    return score


def _with_features(titles: DataFrame) -> DataFrame:
    """Hash lowercased tokens, plus a marker per non-initial capitalised word and per long word.

    Known words can offset the markers' weights but unseen words cannot, so new entity names raise
    the score.
    """
    title = col("title")
    capital_marker = when(title.rlike(r" \p{Ll}"), "capital in prose").otherwise(
        "capital everywhere"
    )
    terms = concat(
        regexp_extract_all(lower(title), lit(TOKEN_PATTERN), 0),
        array_repeat(capital_marker, regexp_count(title, lit(r"\S \p{Lu}"))),
        array_repeat(lit("long word"), regexp_count(title, lit(r"\p{L}{4,}+"))),
    )
    hasher = HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES)
    return hasher.transform(titles.withColumn("terms", terms))


def fit_prefilter(tagged: DataFrame, recall: float = 0.98) -> Scorer:
    """Fit a scorer for titles that contain an entity. It also adds ``keep``: whether to run NER.

    The model is trained on 80% of the tagged titles. The held-out 20% is used to calibrate the
    score threshold to the target ``recall`` on titles that contain an entity.
    """
    has_entity = size(named_entity_tags()) > 0
    is_holdout = pmod(xxhash64("title"), lit(5)) == 0
    scorer = fit_scorer(tagged.filter(~is_holdout), has_entity, penalty=1.0)
    holdout_positives = scorer(
        tagged.filter(is_holdout & has_entity).select("title").distinct()
    )
    threshold = (
        holdout_positives.agg(percentile_approx("score", 1 - recall)).first()[0] or 0.0
    )
    return lambda titles: scorer(titles).withColumn("keep", col("score") >= threshold)


def fit_discussion_scorer(posts: DataFrame) -> Scorer:
    """Fit a scorer that predicts from a post's title whether it exceeds the comment threshold."""
    return fit_scorer(posts, exceeds_comment_threshold(), penalty=15.0)
