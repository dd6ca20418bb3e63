"""Materialize intermediate results in the cluster's checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tiffin.session import run_concurrently
from tiffin.storage.files import Location, NewFolder, create_parquet_writer

_application_folders: dict[tuple[str, str], NewFolder] = {}


def create_scratch_folder(spark: SparkSession, prefix: str) -> NewFolder:
    """A new folder under ``spark.checkpoint.dir``. It is removed when the application ends."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        folder = Location(spark, root).new_folder("tiffin")
        folder.discard_on_exit()
        _application_folders[cache_key] = folder
    return _application_folders[cache_key].new_folder(prefix)


class Scratch:
    """Truncates lineage by writing Parquet, which also gives downstream plans accurate sizes and column pruning.

    When used as a context manager, it deletes its files on exit. Otherwise the files remain until
    the application exits, so DataFrames that depend on them can safely be returned to the caller.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = create_scratch_folder(spark, "scratch")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        self._folder.discard()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the result."""
        path = self._folder.new_folder("rows").path
        create_parquet_writer(rows).save(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def keep_and_measure(
        self, rows: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`keep`, but also return the named ``metrics`` observed during the write."""
        observation = Observation()
        return self.keep(rows.observe(observation, *metrics)), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for the lifetime of the application."""
    return Scratch(rows.sparkSession).keep(rows)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
