from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import INJECTED_FAILURES, SimulatedJobFailure
from tiffin import (
    PartitionBy,
    Partitioning,
    Sources,
    Warehouse,
    build_session,
    run_warehouse,
)
from tiffin.storage.journal import Journal


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def journals_obey_planned_stops() -> Iterator[None]:
    original_append = Journal.append

    def append_or_fail(journal: Journal, record: dict, after: int) -> None:
        if INJECTED_FAILURES.get(journal.folder.path) == after + 1:
            raise SimulatedJobFailure("stopped as planned")
        original_append(journal, record, after)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Journal, "append", append_or_fail)
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), Partitioning(key_ranges=2))


@pytest.fixture(scope="session")
def loaded(
    spark: SparkSession, data_dir: Path, tmp_path_factory: pytest.TempPathFactory
) -> Warehouse:
    """Return a shared warehouse loaded from the sf0.01 sample data. Tests must not modify it."""
    warehouse = Warehouse(
        spark,
        str(tmp_path_factory.mktemp("loaded")),
        Partitioning(PartitionBy.MONTH, 2),
    )
    run_warehouse(warehouse, Sources.from_folder(spark, str(data_dir / "sf0.01")))
    return warehouse
