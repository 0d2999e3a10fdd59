"""Shared pytest fixtures."""

import os

import pytest
from hypothesis import HealthCheck, Phase, settings

from chronowave.operators.distribution import BROADCAST_SETTING
from chronowave.operators.samples import SampleSets
from chronowave.session import build_session
from tests.support import make_synthetic_samples, connect_duckdb

# Every Hypothesis example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        # The tests run many short queries on small inputs, so overhead dominates the runtime.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms1g -Xmn512m",
        "spark.default.parallelism": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "ERROR",
    }
    return build_session(local_conf)


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the input tables, which contain a few hundred recordings."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def database(data_dir):
    """Return a DuckDB connection to the tables in ``data_dir``."""
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def learnable(spark):
    """Return small train and eval sets whose first channels correlate with age."""
    return SampleSets.of(make_synthetic_samples(spark))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Return a function that disables broadcasts and partition coalescing to mimic large data."""

    def force_large_data_plans():
        configure(BROADCAST_SETTING, "0")
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

    return force_large_data_plans
