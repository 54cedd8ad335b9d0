"""Shared fixtures for the Spark session and input data directories."""

import sys

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, Phase, settings

from tests import odd_rows
from tests.support import get_sample_data_dir, write_tables
from trendloom.session import SHARED_FOLDER_SETTING, local_session
from trendloom.sources.tables import SCHEMAS

# Each example runs a Spark job over many generated rows, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Test jobs are too short to benefit from the JVM's optimising compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
if sys.platform == "linux":
    # Hadoop spawns a process for each local file it creates.
    FAST_STARTUP_JVM_OPTIONS += (
        " -Djdk.lang.Process.launchMechanism=VFORK -XX:+UseTransparentHugePages"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone to catch time-zone-dependent results."""
    session = local_session(
        3,
        {
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    """Write the smallest sample tables with handwritten edge-case rows appended."""
    tables = {
        name: pq.read_table(
            f"{get_sample_data_dir('sf0.001')}/{name}.parquet"
        ).to_pylist()
        + odd_rows.ROWS_BY_TABLE[name]
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("odd_tables"), **tables)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    """Write an empty version of every input table."""
    return write_tables(tmp_path_factory.mktemp("empty_tables"))
