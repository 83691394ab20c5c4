"""Shared pytest fixtures and command-line options."""

from tests.support.fixtures import data_set, spark, store

__all__ = ["data_set", "spark", "store"]


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.01,awkward-0,skewed-1,empty",
        help="What every query runs on: folders in TEST_DATA_DIR, awkward-N, skewed-N or empty.",
    )


def pytest_generate_tests(metafunc):
    if "data_set_name" in metafunc.fixturenames:
        names = metafunc.config.getoption("--data-sets").split(",")
        metafunc.parametrize("data_set_name", names, scope="module")
