"""``python -m trendloom.llm JOB DATA_DIR OUTPUT``: run a corpus job and save its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trendloom.llm import queries

JOBS = (
    queries.html_extraction,
    queries.toxicity,
    queries.secret_scan,
    queries.exact_dedup,
    queries.simhash_near_dedup,
    queries.decontamination,
    queries.token_counts,
    queries.token_files,
    queries.packing,
    queries.sharding,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the session configured by ``spark-submit``, or in a local session."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m trendloom.llm", description=queries.__doc__
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="the folder of the corpus's Parquet tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("trendloom").getOrCreate()
    jobs[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
