from __future__ import annotations

import os
from random import Random

import pytest

from creditloom.operators import cells, joins
from creditloom.session import build_session
from creditloom.sources import key_ranges, keyed_table
from creditloom.sources.schemas import SCHEMAS
from tests.odd_book import saved_models, write_edge_case_dataset
from tests.tables import DataFolder

JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    # Tests run thousands of short queries, for which the JVM's optimizing JIT compiler costs more time than it saves.
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that resolves a sample dataset name, such as 'sf0.01', to its path."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda name: os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_dataset(DataFolder(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a data directory in which every table except ``saved_models`` is empty."""
    folder = DataFolder(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        folder.add(name, saved_models(Random(1)) if name == "saved_models" else [])
    return folder.path


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths: nested cells, salted keys, no broadcast joins, no partition coalescing."""
    monkeypatch.setattr(cells, "MAX_WINDOW_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def ranged_reads(monkeypatch) -> list[str]:
    """Set keyed tables to 100 rows per file and record the paths read by their lookups."""
    recorded_paths = []

    def spy_paths_holding(values, folders):
        path_groups = key_ranges.paths_holding(values, folders)
        recorded_paths.extend(path for group in path_groups for path in group)
        return path_groups

    monkeypatch.setattr(key_ranges, "ROWS_PER_FILE", 100)
    monkeypatch.setattr(keyed_table, "paths_holding", spy_paths_holding)
    return recorded_paths
