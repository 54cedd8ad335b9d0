"""Entity recognition using a user-supplied model."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from trendloom.functions.keys import row_digest
from trendloom.operators.joins import salted_join
from trendloom.operators.lineage import materialise
from trendloom.recognition import Recogniser

Model = Callable[[str], Iterable[tuple[str, str]]]
ModelLoader = Callable[[], Model]


def model_recogniser(load_model: ModelLoader) -> Recogniser:
    """Build a recogniser from any model that maps a text to ``(text, label)`` pairs.

    ``load_model`` runs once per task on the executors, so an expensive model is neither serialised
    nor loaded per row. The model receives each distinct non-null text once per batch, untruncated.
    """

    @arrow_udf("array<struct<text: string, label: string>>")
    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.list_(pa.struct({"text": pa.string(), "label": pa.string()}))
        model = None
        for texts in batches:
            if model is None:
                model = load_model()
            encoded = texts.dictionary_encode(null_encoding="encode")
            predictions = [
                [] if text is None else [tuple(entity) for entity in model(text)]
                for text in encoded.dictionary.to_pylist()
            ]
            yield pa.array(predictions, result_type).take(encoded.indices)

    return lambda df, column: df.withColumn("ner", apply_model(column))


def with_text_deduplication(recogniser: Recogniser) -> Recogniser:
    """Wrap an expensive recogniser to run once per distinct input text, at the cost of a join."""

    def recognise(df: DataFrame, column: str) -> DataFrame:
        texts = df.select(column)
        text_id = row_digest(texts).alias("text_id")
        predictions = materialise(
            recogniser(texts.distinct(), column).select(text_id, "ner")
        )
        keyed = df.drop("ner").select("*", text_id)
        return salted_join(keyed, predictions, ["text_id"]).drop("text_id")

    return recognise


def capitalised_phrases() -> ModelLoader:
    """Return a loader for a baseline model that matches sequences of capitalised words.

    Words may be in any cased script and must be separated by single spaces. Two-word phrases are
    labelled PERSON and all others ORG.
    """

    def load() -> Model:
        pattern = regex.compile(r"\p{Lu}(?<!\p{L}.)\p{L}*+(?: \p{Lu}\p{L}*+)*+")
        return lambda text: [
            (name, "PERSON" if name.count(" ") == 1 else "ORG")
            for name in pattern.findall(text)
        ]

    return load


def spacy_model(name: str) -> ModelLoader:
    """Return a loader for a pretrained spaCy model. Executors need spaCy and the model installed."""

    def load() -> Model:
        try:
            import spacy
        except ImportError as error:
            raise RuntimeError(
                "Install spaCy on the executors to use its models"
            ) from error
        nlp = spacy.load(name)
        return lambda text: [(span.text, span.label_) for span in nlp(text).ents]

    return load
