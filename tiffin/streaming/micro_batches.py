"""Shared streaming utilities: starting jobs, staging micro-batches and processing table changes incrementally."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.plans.staging import StagingLoad
from tiffin.sources.courier_service import CourierService
from tiffin.sources.paging import format_service_time
from tiffin.sources.raw import SCHEMAS, get_table_path
from tiffin.storage.files import create_parquet_writer
from tiffin.storage.scratch import Scratch
from tiffin.storage.table import TableSpec
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.counts import stage_batch


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads one or more raw tables and stores its output and checkpoint in ``warehouse``.

    For each micro-batch, ``apply`` is called with the batch id and one DataFrame per name in ``sources``.
    """

    warehouse: Warehouse
    name: str
    sources: tuple[str, ...]
    apply: Callable[..., None]

    def start(
        self, *streams: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, with one stream per source. Without ``every``, stop once caught up."""
        writer = self._combined(streams).writeStream.foreachBatch(self._apply_once_read)
        writer = writer.option(
            "checkpointLocation", self.warehouse.checkpoint(self.name)
        )
        if every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        ).start()

    def watch(
        self,
        folder: str,
        files_per_batch: int,
        every: timedelta | None = None,
        **overrides: DataFrame,
    ) -> StreamingQuery:
        """Stream the Parquet files that land in a source folder's tables. ``overrides`` replace sources by name."""

        def get_stream(name: str) -> DataFrame:
            path = get_table_path(folder, name)
            return (
                overrides[name]
                if name in overrides
                else _read_file_stream(
                    self.warehouse.spark, path, name, files_per_batch
                )
            )

        return self.start(*map(get_stream, self.sources), every=every)

    def drain(
        self, service: CourierService, until: datetime, num_batches: int = 3
    ) -> Warehouse:
        """Process the deliveries made before ``until`` in about ``num_batches`` micro-batches, resuming if interrupted.

        Spark does not let a Python source inspect or limit the next batch, so the stream is run once per batch,
        up to an end time that is recorded beforehand and increases monotonically.
        """
        journal = self.warehouse.attempts(f"{self.name}-horizon")
        record_number, last_record = journal.latest()
        last_end = last_record.get("until", "")
        target_end = format_service_time(until)
        window_starts = [
            start for start, _ in service.delivery_windows(last_end, target_end)
        ]
        step = max(math.ceil(len(window_starts) / num_batches), 1)
        for batch_end in sorted(
            {last_end, *window_starts[step::step], max(last_end, target_end)} - {""}
        ):
            if batch_end != last_end:
                journal.append({"until": batch_end}, after=record_number)
                record_number += 1
            self.start(
                service.delivery_stream(self.warehouse.spark, until=batch_end)
            ).awaitTermination()
        return self.warehouse

    def replay(self, folder: str, num_batches: int = 3) -> Warehouse:
        """Process a static source folder in about ``num_batches`` micro-batches, resuming if interrupted."""
        self.start(
            *(self._replayed(folder, name, num_batches) for name in self.sources)
        ).awaitTermination()
        return self.warehouse

    def _apply_once_read(self, batch: DataFrame, batch_id: int) -> None:
        """Materialize the batch, then call ``apply``.

        Otherwise each action would re-read the source, and a service might return different data.
        """
        with Scratch(self.warehouse.spark) as scratch:
            self.apply(batch_id, *self._parts(scratch.keep(batch)))

    def _replayed(self, folder: str, source: str, num_batches: int) -> DataFrame:
        spark = self.warehouse.spark
        path = get_table_path(folder, source)
        reader = spark.read.schema(SCHEMAS[source])
        split_name = f"{self.name}_{source}_pieces"
        source_df = reader.parquet(path)
        if len(source_df.inputFiles()) < max(num_batches, 2):
            # A file stream reads whole files, so a table with too few is split into smaller files, once.
            if not self.warehouse.has_published(split_name):
                rows_per_file = math.ceil(source_df.count() / num_batches)
                with self.warehouse.publishing(split_name) as output_folder:
                    create_parquet_writer(source_df).option(
                        "maxRecordsPerFile", rows_per_file
                    ).save(output_folder.path)
            path = self.warehouse.published(split_name).path
        return _read_file_stream(
            spark,
            path,
            source,
            math.ceil(len(reader.parquet(path).inputFiles()) / num_batches),
        )

    def _combined(self, streams: tuple[DataFrame, ...]) -> DataFrame:
        """Union multiple streams, each in its own struct column, so that they share a checkpoint."""
        if len(self.sources) == 1:
            return streams[0]
        wrapped = (
            stream.selectExpr(f"struct(*) AS {name}")
            for name, stream in zip(self.sources, streams, strict=True)
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), wrapped)

    def _parts(self, batch: DataFrame) -> list[DataFrame]:
        if len(self.sources) == 1:
            return [batch]
        return [
            batch.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in self.sources
        ]


def _read_file_stream(
    spark: SparkSession, path: str, source: str, files_per_batch: int
) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[source])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def ingest(warehouse: Warehouse, load: StagingLoad) -> StreamJob:
    """Stage a source using the rules of ``load``. The checkpoint replaces its cursor, so late rows are loaded too."""
    return StreamJob(
        warehouse,
        load.name,
        (load.source,),
        partial(stage_batch, warehouse, load.name, load),
    )


def process_pending_changes(
    warehouse: Warehouse,
    job: str,
    source: TableSpec,
    handler: Callable[[DataFrame, Scratch], object],
) -> None:
    """Call ``handler`` with the rows of ``source`` changed or deleted since ``job`` last completed, if any."""
    progress = warehouse.progress(job)
    table = warehouse.table(source)
    finished_runs, last_run = progress.latest()
    cursor = last_run.get("cursor", 0)
    latest_load = table.last_load
    if latest_load > cursor:
        with Scratch(warehouse.spark) as scratch:
            handler(table.changes_since(cursor), scratch)
        progress.append({"cursor": latest_load}, after=finished_runs)
