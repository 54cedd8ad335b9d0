"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, exact duplicates, near duplicates and benchmark-contaminated documents, in
that order, then packs the rest. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the
corpus table directory. All stages but the last filter ``docs`` and preserve its columns.

Null and empty texts are treated as clean and as duplicates of each other. Repeated rows are also
duplicates, and null ids sort last within a duplicate group. Long texts are not truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from trendloom.llm.decontamination import drop_contaminated
from trendloom.llm.exact_dedup import drop_exact_duplicates
from trendloom.llm.packing import pack_documents
from trendloom.llm.queries import PACKED_END_ID, train_toxicity_tagger
from trendloom.llm.simhash import drop_near_duplicates
from trendloom.llm.tables import read_table
from trendloom.llm.toxicity import drop_toxic
from trendloom.operators.lineage import materialise, ensure_parallelism


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity tagger on the corpus labels and drop documents scoring 0.3 or higher."""
    return drop_toxic(ensure_parallelism(docs), train_toxicity_tagger(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the smallest id in each group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a 10-word n-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack into 2,048-token sequences, returning one row per piece with token ids and checksum."""
    return pack_documents(docs, PACKED_END_ID).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each intermediate result."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = materialise(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
