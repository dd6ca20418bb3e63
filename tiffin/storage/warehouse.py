"""A warehouse is one folder that holds tables, load progress and published results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tiffin.storage.files import Location
from tiffin.storage.journal import Journal
from tiffin.storage.layout import (
    BULK_LOAD_PARTITIONING,
    INCREMENTAL_PARTITIONING,
    Partitioning,
)
from tiffin.storage.scratch import create_scratch_folder
from tiffin.storage.table import Table, TableSpec, superseded_folders


class Warehouse:
    """Access to everything stored under ``folder``. Every read sees the latest committed state.

    ``partitioning`` applies to the tables that are created through this object.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitioning: Partitioning = INCREMENTAL_PARTITIONING,
    ) -> None:
        self.spark = spark
        self.location = Location(spark, folder)
        self._partitioning = partitioning
        self._tables: dict[TableSpec, Table] = {}

    @classmethod
    def temporary(
        cls, spark: SparkSession, partitioning: Partitioning = BULK_LOAD_PARTITIONING
    ) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint folder, for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path, partitioning)

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Warehouse | None:
        """Open the warehouse in ``folder``, or return ``None`` if no load has ever completed there."""
        return (
            cls(spark, folder)
            if (Location(spark, folder) / "progress").exists()
            else None
        )

    @classmethod
    def for_results(
        cls, spark: SparkSession, folder: str, target: str = ""
    ) -> Warehouse:
        """Return the output warehouse: ``target`` if given, otherwise ``folder`` if that is a warehouse.

        A source folder without a target is a trial run, whose results last only as long as the application.
        """
        return (
            cls(spark, target)
            if target
            else cls.at(spark, folder) or cls.temporary(spark)
        )

    def table(self, spec: TableSpec) -> Table:
        return self._tables.setdefault(
            spec,
            Table(self.location / spec.layer / spec.name, spec, self._partitioning),
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def superseded_folders(self) -> list[str]:
        """List the data folders that no table references. They can be removed while no job is running."""
        tables = (
            table for layer in self.location.children() for table in layer.children()
        )
        return sorted(path for table in tables for path in superseded_folders(table))

    def progress(self, job: str) -> Journal:
        """Return a job's progress journal: one record per completed run, with its cursor and row counts."""
        return Journal(self.location / "progress" / job)

    def attempts(self, job: str) -> Journal:
        """Return a job's write-ahead log, which lets it retry an interrupted step deterministically."""
        return Journal(self.location / "attempts" / job)

    def jobs(self) -> list[str]:
        """List the jobs that have completed at least one run."""
        return sorted(job.name for job in (self.location / "progress").children())

    def checkpoint(self, stream: str) -> str:
        """Return the Structured Streaming checkpoint path for a stream that writes to this warehouse."""
        return (self.location / "checkpoints" / stream).path

    @contextmanager
    def publishing(self, name: str) -> Iterator[Location]:
        """Yield a folder for a new version of an export or model, which becomes current if the block succeeds."""
        journal = self._editions(name)
        record_number, _ = journal.latest()
        version_folder = (self.location / "published" / name).new_folder("edition")
        yield version_folder
        journal.append({"edition": version_folder.name}, after=record_number)

    def has_published(self, name: str) -> bool:
        record_number, _ = self._editions(name).latest()
        return record_number > 0

    def published(self, name: str) -> Location:
        """Return the folder of the latest successfully published version."""
        _, record = self._editions(name).latest()
        if not record:
            raise FileNotFoundError(
                f"nothing has been published as {name} in {self.location.path}"
            )
        return self.location / "published" / name / record["edition"]

    def _editions(self, name: str) -> Journal:
        return Journal(self.location / "published" / name / "journal")
