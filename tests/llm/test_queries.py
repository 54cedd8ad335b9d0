"""Tests for the corpus queries and pipeline on sample data with edge cases and on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    checksum,
    documents,
    collect_ids_and_texts,
    library_ids,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir
from trendloom.llm import queries
from trendloom.llm.__main__ import main
from trendloom.llm.tables import read_table
from trendloom.operators.lineage import materialise
from trendloom.plain_sql import load_statement

LEADING_COLUMNS = {
    "exact_dedup": "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    "token_counts": "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    "toxicity": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "token_files": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "sharding": "doc_id:bigint,slot:int,shard:int",
    "packing": (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
        "sequence_id:bigint,offset:bigint"
    ),
    "html_extraction": "page_id:bigint,url:string,text:string,n_chars:bigint",
    "secret_scan": (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
    "simhash_near_dedup": "doc_id:bigint,fingerprint:string,component_id:bigint",
    "decontamination": (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
        "contaminated:boolean"
    ),
}

# Synthetic documents: the original of the duplicates, then one for each filter stage to drop.
ORIGINAL_TEXT = " ".join(f"plain{i}" for i in range(3_000))
BENCHMARK_QUESTION = "Which of the twelve harbours of Vel was the first to open again?"
INJECTED_DOCUMENTS = {
    "original": (1_000, ORIGINAL_TEXT),
    "toxicity": (
        1_001,
        "You stupid idiot, you worthless pathetic loser, moron, clown and scum.",
    ),
    "exact_dedup": (1_002, ORIGINAL_TEXT.replace(" ", "\n")),
    "near_dedup": (1_003, f"{ORIGINAL_TEXT} again"),
    "decontamination": (1_004, f"A quiz. {BENCHMARK_QUESTION.upper()} Nobody knows."),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    def read_sample(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            read_table(spark, get_sample_data_dir("sf0.001"), name).select(*columns)
        )

    rows = [
        *read_sample("documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *INJECTED_DOCUMENTS.values(),
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=documents(spark, rows),
        labels=[
            *read_sample("labels", "doc_id", "toxic"),
            (None, 1),
            (4, None),
            *[(999, 1)] * 2,
        ],
        benchmark=[
            *read_sample("benchmark", "item_id", "text"),
            *[(100, BENCHMARK_QUESTION)] * 2,
            (None, None),
        ],
        pages=[*read_sample("pages", "*"), (None, None, None)],
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, name):
    result = getattr(queries, name)(spark, empty_corpus)
    assert result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[name]}")
    assert result.collect() == []


@pytest.mark.parametrize(
    "name",
    ["token_counts", "toxicity", "sharding", "secret_scan", "simhash_near_dedup"],
)
def test_query_returns_one_row_per_document(spark, corpus, name):
    rows = collect_sorted_rows(getattr(queries, name)(spark, corpus))
    expected = collect_sorted_rows(
        read_table(spark, corpus, "documents").select("doc_id")
    )
    assert Counter(row[:1] for row in rows) == Counter(expected)
    assert all(None not in row for row in rows if row[0] is not None)


@pytest.mark.parametrize("name", ["exact_dedup", "decontamination"])
def test_query_matches_reference_sql(spark, corpus, name):
    assert_same_rows(
        getattr(queries, name)(spark, corpus), run_sql(load_statement(name), corpus)
    )


def test_token_files_report_length_and_checksum_per_document(spark, corpus):
    rows = read_table(spark, corpus, "documents").select("doc_id", "text").collect()
    encoded = [(doc_id, [*library_ids(text), 2]) for doc_id, text in rows]
    expected = Counter((doc_id, len(ids), checksum(ids)) for doc_id, ids in encoded)
    assert (
        Counter(collect_sorted_rows(queries.token_files(spark, corpus).drop("start")))
        == expected
    )


def test_cli_writes_query_result(spark, corpus, tmp_path):
    main(["token_counts", corpus, str(tmp_path / "counts")])
    counts = spark.read.parquet(str(tmp_path / "counts")).collect()
    assert {row.over_limit == (row.n_tokens > 1_024) for row in counts} == {True}


def test_each_stage_drops_its_injected_document_and_the_rest_are_packed(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    before = collect_ids_and_texts(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, corpus))
        after = collect_ids_and_texts(docs)
        assert after <= before and set(before - after) & set(
            INJECTED_DOCUMENTS.values()
        ) == {INJECTED_DOCUMENTS[name]}
        before = after
    assert before.total() > 150

    expected = Counter()
    for doc_id, text in before.elements():
        expected[doc_id] += len(library_ids(text)) + 1
    token_totals_df = corpus_pipeline.run(spark, corpus).groupBy("doc_id").sum("length")
    assert dict(token_totals_df.collect()) == expected


def test_pipeline_handles_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
