"""Predefined corpus jobs that run each operator with production settings on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    equal_null,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from trendloom.llm.crf import ChainCrf
from trendloom.llm.decontamination import find_contamination
from trendloom.llm.encoding import ID_TYPE
from trendloom.llm.exact_dedup import find_exact_duplicates
from trendloom.llm.html_extraction import extract_main_text, train_labeller
from trendloom.llm.packing import pack_documents
from trendloom.llm.secret_scan import (
    RANDOM_KIND,
    RULES,
    label_samples,
    scan_secrets,
    train_model,
)
from trendloom.llm.sharding import write_shards
from trendloom.llm.simhash import find_near_duplicates
from trendloom.llm.tables import read_table
from trendloom.llm.token_counts import count_tokens
from trendloom.llm.token_files import read_token_files, write_token_files
from trendloom.llm.toxic_cues import label_spans
from trendloom.llm.toxicity import THRESHOLD, score_toxicity, train_tagger
from trendloom.operators.lineage import ensure_parallelism
from trendloom.session import work_folder

TOKEN_LIMIT = 1024
FILE_END_ID = 2
PACKED_END_ID = 1
NUM_SHARDS = 128


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *[span[name] for name in fields])
    )
    return array_join(formatted, ",")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split, whose labels are never trained on."""
    return equal_null(crc32(col("doc_id").cast("string").cast("binary")) % 4, lit(2))


def train_toxicity_tagger(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the tagger on the labelled documents in ``data_dir``, excluding the holdout split."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_tagger(
        label_spans(read_table(spark, data_dir, "documents"), train_labels)
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among those whose text differs only in whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 1,024 tokens."""
    counts = count_tokens(_read_documents(spark, data_dir))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction at a threshold of 0.3, and toxic spans."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_tagger(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back their offsets, lengths and checksums."""
    output_dir = work_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, FILE_END_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        (length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 128 shards and read back their slots, shards, sizes and checksums."""
    documents = read_table(spark, data_dir, "documents")
    sharded = write_shards(documents, work_folder(spark, "shards"), range(NUM_SHARDS))
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        "slot",
        "shard",
        length(text_bytes).cast("bigint").alias("n_bytes"),
        crc32(text_bytes).alias("text_crc32"),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with a token id checksum."""
    pieces = pack_documents(_read_documents(spark, data_dir), PACKED_END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(ensure_parallelism(pages), train_labeller(pages))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the rule-based matches."""
    documents = read_table(spark, data_dir, "documents")
    findings = scan_secrets(documents, train_model(label_samples(documents)))

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    rule_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return findings.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in RULES],
        sha2(_format_spans(rule_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's overlap with the benchmark, by matched words and items."""
    overlaps = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
