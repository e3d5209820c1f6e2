import os
import uuid
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from plumbline.listings.cleaning import get_training_rows
from plumbline.session import get_spark_session

# The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = get_spark_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            # As on a cluster, tasks must not import the package from their working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def shuffled_rows(spark):
    """Return a function that runs an action and counts the shuffle records its jobs write."""
    sc = spark.sparkContext
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()

    def run_and_get_stage_ids(action) -> set[int]:
        sc.setJobGroup(group_id := uuid.uuid4().hex, "measured")
        action()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        return {stage_id for job in jobs for stage_id in job.stageIds}

    def get_shuffle_write_records(stage_id: int) -> int:
        try:
            return store.lastStageAttempt(stage_id).shuffleWriteRecords()
        except Py4JJavaError:
            if tracker.getStageInfo(stage_id):
                raise
            return 0

    def count_shuffled_rows(action) -> int:
        (sentinel_stage_id,) = run_and_get_stage_ids(spark.range(1).collect)
        total = sum(map(get_shuffle_write_records, run_and_get_stage_ids(action)))
        # In a long session, the status store evicts skipped stages (which wrote nothing) first,
        # then the oldest stages.
        assert tracker.getStageInfo(
            sentinel_stage_id
        ), "stages that ran may be missing from the count"
        return total

    return count_shuffled_rows
