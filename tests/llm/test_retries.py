"""Tests that operators that write files or assign ids are idempotent under task retries."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext

from tests.support import collect_sorted_rows
from trendloom.llm.exact_dedup import find_exact_duplicates
from trendloom.llm.packing import pack_documents
from trendloom.llm.sharding import write_shards
from trendloom.llm.simhash import drop_near_duplicates
from trendloom.llm.token_files import read_token_files, write_token_files
from trendloom.session import SHARED_FOLDER_SETTING, local_session, work_folder


def results_with_and_without_failures(folder: str) -> tuple[dict, dict, int]:
    """Return baseline results, results with injected failures, and the failed task count.

    Must run in a separate process because task retries can only be enabled on a new session.
    """
    settings = {
        "spark.master": "local[3,2]",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        SHARED_FOLDER_SETTING: folder,
    }
    spark = local_session(3, settings)
    spark.sparkContext.setLogLevel("OFF")

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 8 and TaskContext.get().attemptNumber() == 0:
                raise OSError("A failure made up for the test")
            yield batch

    def run_operators(df) -> dict:
        tokens_dir = work_folder(spark, "tokens")
        write_token_files(df, tokens_dir, end_id=2)
        return {
            "token_files": collect_sorted_rows(read_token_files(spark, tokens_dir)),
            "packing": collect_sorted_rows(
                pack_documents(df, end_id=1, capacity=32, open_windows=4)
            ),
            "shards": collect_sorted_rows(
                write_shards(df, work_folder(spark, "shards"), range(3))
            ),
            "copies": collect_sorted_rows(
                find_exact_duplicates(df, bucket_bytes=100_000)
            ),
            "near_copies": collect_sorted_rows(drop_near_duplicates(df)),
        }

    text_expr = "IF(id % 3 = 0, 'hot', concat('text number ', id)) AS text"
    docs = spark.range(3_000, numPartitions=3).selectExpr("id AS doc_id", text_expr)
    expected = run_operators(docs)
    actual = run_operators(docs.mapInArrow(fail_first_attempt, docs.schema))
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup()
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    num_failed_tasks = sum(
        info.numFailedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )
    spark.stop()
    return expected, actual, num_failed_tasks


def test_task_retries_do_not_drop_or_duplicate_rows(tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        future = pool.submit(results_with_and_without_failures, str(tmp_path))
    expected, actual, num_failed_tasks = future.result()
    assert num_failed_tasks >= 3 * len(expected)
    assert all(expected.values()) and actual == expected
