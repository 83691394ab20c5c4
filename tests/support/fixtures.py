"""Shared fixtures for the Spark session, datasets and object store."""

import os

import pytest

from serieslake.session import build_session
from serieslake.sources.lake import SCHEMAS
from serieslake.sources.objects import ObjectStore
from tests.support import awkward, tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries failed tasks once to mimic a cluster.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    session = build_session(
        "serieslake-tests",
        {
            "spark.master": "local[*,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_set(tmp_path_factory):
    """Return a function that resolves a dataset name to a directory with all eight input tables.

    `empty`, `awkward-<seed>` and `skewed-<seed>` are generated on demand. Any other name refers to
    a directory in TEST_DATA_DIR.
    """

    def get_data_dir(name):
        kind, _, seed = name.partition("-")
        if kind not in ("empty", "awkward", "skewed"):
            return os.path.join(os.environ["TEST_DATA_DIR"], name)
        data_dir = tmp_path_factory.mktemp(kind)
        if kind == "empty":
            for table_name in SCHEMAS:
                tables.append_rows(data_dir, table_name, [])
        else:
            awkward.write(data_dir, int(seed), skewed=kind == "skewed")
        return str(data_dir)

    return get_data_dir


@pytest.fixture
def store(spark, tmp_path):
    """Create an empty object store in `tmp_path / "store"`."""
    return ObjectStore(spark, str(tmp_path / "store"))
