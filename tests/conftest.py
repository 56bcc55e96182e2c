"""Shared fixtures: a local SparkSession and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from fevertrace.operators.joins import BROADCAST_LIMIT_CONFIG_KEY
from fevertrace.session import build_session
from tests.awkward import generate_edge_case_rows
from tests.support import get_physical_plan, write_tables

# Disable the JVM's optimising JIT compiler, since many short queries run faster without it.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


def require_dataset_dir(scale_factor: str) -> str:
    """Return the dataset directory for a scale factor, or skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


class DataDirs(dict):
    """Data directories by name. The external sample dataset is resolved lazily on access."""

    def __missing__(self, name: str) -> str:
        return require_dataset_dir({"sample": "sf0.001"}[name])


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the sample, edge-case and empty datasets."""
    edge_case_tables = generate_edge_case_rows()
    return DataDirs(
        awkward=write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables),
        empty=write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(edge_case_tables, [])
        ),
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest, folders: dict[str, str]) -> str:
    return folders[request.param]


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the directory of a dataset large enough to exercise sketches and models."""
    return require_dataset_dir("sf0.01")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths by disabling broadcasts and partition coalescing."""
    overrides = {
        BROADCAST_LIMIT_CONFIG_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of each Parquet write in the test, in order."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, path: str, **options: object
    ) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
