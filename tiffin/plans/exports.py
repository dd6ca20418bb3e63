"""Ingest the order system's JSON Lines exports into staging, on a schedule or in bulk."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.documents import parse_documents
from tiffin.operators.quality import filter_accepted, rejected
from tiffin.plans import staging, tables
from tiffin.plans.staging import StagingLoad, StagingRun
from tiffin.session import run_concurrently
from tiffin.sources.document_exports import (
    EXPORT_FILE_SCHEMA,
    list_export_files,
    read_export,
)
from tiffin.storage.scratch import Scratch
from tiffin.storage.table import TableSpec
from tiffin.storage.warehouse import Warehouse

COLLECTIONS = {
    "restaurants": staging.RESTAURANTS,
    "orders": staging.ORDERS,
    "users": staging.USERS,
}
FILES_PER_BATCH = 20_000


@dataclass(frozen=True)
class ExportRun(StagingRun):
    """Staging run metrics, plus counts of the distinct ingested keys that were new or already existed."""

    keys_inserted: int
    keys_updated: int


def ingest_export(
    warehouse: Warehouse,
    path: str,
    load: StagingLoad,
    scratch: Scratch,
    files_at_once: int = FILES_PER_BATCH,
) -> tuple[ExportRun, DataFrame]:
    """Stage the export documents that are newer than the load's cursor, and quarantine corrupt lines.

    Previously processed files are skipped unless they changed. Returns the run metrics and the stored
    document for each ingested key, with the number of ``versions`` ingested. New files are read in batches
    of about ``files_at_once``, which bounds the size of the path list without affecting the result.
    """
    finished_runs, last_run = warehouse.progress(load.name).latest()
    table = warehouse.table(load.table)
    processed_files = warehouse.table(_processed_files_spec(load))
    pending_files = list_export_files(warehouse.spark, path).subtract(
        processed_files.read()
    )
    files, file_metrics = scratch.keep_and_measure(
        pending_files, F.count("*").alias("files")
    )
    lines, corrupt_count = _read_in_batches(
        files, ceil(file_metrics["files"] / files_at_once) or 1, scratch
    )

    documents = load.pending(filter_accepted(lines), last_run.get("read_through"))
    if load is staging.RESTAURANTS:
        documents = _with_name_and_menu_size(documents)
    latest, metrics = scratch.keep_and_measure(
        load.table.latest(documents, F.count("*").alias("versions")),
        F.count("*").alias("keys"),
        F.expr("coalesce(sum(versions), 0) AS documents"),
        F.max("update_ts").alias("latest"),
    )
    corrupt = staging.with_quarantine_columns(
        rejected(lines), ["object_value"]
    ).distinct()
    written, _ = run_concurrently(
        warehouse.spark,
        lambda: table.upsert(latest, finished_runs + 1),
        lambda: warehouse.table(corrupt_lines(load)).upsert(corrupt),
    )
    cursor = metrics["latest"] or last_run.get("read_through")
    run = ExportRun(
        job=load.name,
        number=finished_runs + 1,
        cursor=cursor,
        read_through=cursor,
        rows_read=metrics["documents"] + corrupt_count,
        rows_rejected=corrupt_count,
        rows_written=written.total,
        keys_inserted=written.inserted,
        keys_updated=metrics["keys"] - written.inserted,
    )
    staging.commit_run(warehouse, run)
    processed_files.upsert(files)
    return run, table.read().join(latest.select("object_id", "versions"), "object_id")


def corrupt_lines(load: StagingLoad) -> TableSpec:
    """Return the quarantine table spec for corrupt lines in a collection's exports."""
    return tables.build_raw_quarantine_spec(f"{load.name}_export")


def summarize_run(warehouse: Warehouse, collection: str, run: ExportRun) -> DataFrame:
    """Return a one-row summary of the run that just finished: ingestion counts, stored row count and saved cursor."""
    load = COLLECTIONS[collection]
    return warehouse.read(load.table).selectExpr(
        f"'{collection}' AS collection",
        f"{run.number} AS run",
        f"{run.rows_read - run.rows_rejected}L AS documents",
        f"{run.keys_inserted}L AS inserted",
        f"{run.keys_updated}L AS updated",
        "count(*) AS rows_stored",
        f"TIMESTAMP_NTZ '{run.cursor or load.start}' AS saved_cursor",
    )


def _read_in_batches(
    files: DataFrame, num_batches: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Read ``files`` in batches and return all their lines along with the corrupt line count."""
    batches, corrupt_count = [], 0
    for batch_index in range(num_batches):
        paths = [
            file.file_path
            for file in files.filter(
                f"pmod(xxhash64(file_path), {num_batches}) = {batch_index}"
            ).collect()
        ]
        lines, metrics = scratch.keep_and_measure(
            read_export(scratch.spark, paths), F.count("reason").alias("corrupt")
        )
        batches.append(lines)
        corrupt_count += metrics["corrupt"]
    return reduce(DataFrame.union, batches), corrupt_count


def _processed_files_spec(load: StagingLoad) -> TableSpec:
    return TableSpec(
        "landing", f"{load.name}_files", EXPORT_FILE_SCHEMA, key=("file_path",)
    )


def _with_name_and_menu_size(restaurants: DataFrame) -> DataFrame:
    parsed = parse_documents(
        restaurants, "object_value", "name: string, menu: array<struct<id: string>>"
    )
    return parsed.selectExpr(
        "* EXCEPT (document)", "document.name", "array_size(document.menu) AS menu_size"
    )
