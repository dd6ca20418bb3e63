"""Reconcile the staging layer with its sources to find late-arriving rows behind a cursor.

A scheduled load only reads forward from its cursor, so it misses rows committed late or restored from a backup.
A repair compares a full source with its staging table. It leaves cursors unchanged and marks only the
repaired rows as changed, so the next run of the detail layer processes just those.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.documents import to_lossless_json
from tiffin.plans import staging
from tiffin.plans.staging import StagingLoad
from tiffin.session import run_concurrently
from tiffin.sources.raw import TIME_COLUMNS, Sources
from tiffin.storage.scratch import Scratch
from tiffin.storage.table import Table, TableSpec
from tiffin.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# The other loads read their full source on every run.
INCREMENTAL_LOADS = tuple(load for load in staging.LOADS if load.position_column)


@dataclass(frozen=True)
class RepairRun:
    """Row counts for one repair run. The write counts are zero in report-only mode."""

    job: str
    number: int
    missing: int
    stale: int
    rows_written: int = 0
    rows_quarantined: int = 0


def build_findings_spec(load: StagingLoad) -> TableSpec:
    """Build the table spec for the missing or stale keys found by each ``repair``, with old and new timestamps."""
    columns = """row_key string, sub_key string, finding string, stored_ts timestamp_ntz, repaired_ts timestamp_ntz,
        repair int"""
    return TableSpec(
        "repairs",
        load.name,
        columns,
        key=("row_key", "sub_key", "repair"),
        dated_by="repaired_ts",
    )


def repair_staging(
    warehouse: Warehouse,
    sources: Sources,
    loads: Sequence[StagingLoad] = INCREMENTAL_LOADS,
    report_only: bool = False,
) -> list[RepairRun]:
    """Record each load's findings and, unless ``report_only`` is set, repair its staging and quarantine tables.

    Rows are never deleted or overwritten by a lower version. Safe to rerun after an interruption.
    """
    tasks = (
        partial(_repair_load, warehouse, load, sources[load.source], report_only)
        for load in loads
    )
    return run_concurrently(warehouse.spark, *tasks)


def get_latest_findings(
    warehouse: Warehouse, loads: Sequence[StagingLoad] = INCREMENTAL_LOADS
) -> DataFrame:
    """Return the findings of each load's last completed repair, with the load name in the ``job`` column."""

    def read_findings(load: StagingLoad) -> DataFrame:
        run_number, _ = warehouse.progress(_get_job_name(load)).latest()
        findings = warehouse.read(build_findings_spec(load)).filter(
            f"repair = {run_number}"
        )
        return findings.selectExpr(f"'{load.name}' AS job", "* EXCEPT (repair)")

    return reduce(DataFrame.union, map(read_findings, loads))


def find_missing_or_stale_rows(
    load: StagingLoad, raw: DataFrame, table: Table, scratch: Scratch
) -> DataFrame:
    """Return source rows missing or stale in ``table``, with their ``finding`` and the existing row's ``stored_ts``.

    A stored row is stale if the source has a higher version that differs in more than its poll timestamp.
    Rows are compared by hash first, so full stored payloads are fetched only where the hashes differ.
    """
    key = list(load.table.key)
    row_hash = F.sha2(
        to_lossless_json(
            [name for name in load.table.layout.names if name != load.poll_column]
        ),
        256,
    )
    joined = load.staged(raw).join(
        table.read().select(*key, row_hash.alias("stored_digest")), key, "left"
    )
    mismatched = scratch.keep(
        joined.filter(~row_hash.eqNullSafe(F.col("stored_digest"))).drop(
            "stored_digest"
        )
    )

    version = F.struct(
        *key, *(name for name in load.table.version if name not in load.tie_breakers)
    )
    stored = table.rows_for(mismatched.select(key))
    stored = stored.select(
        *key,
        version.alias("stored_rank"),
        F.col(_get_time_column(load)).alias("stored_ts"),
    )
    finding = F.when(F.isnull("stored_rank"), "missing").when(
        version > F.col("stored_rank"), "stale"
    )
    return (
        mismatched.join(stored, key, "left")
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
    )


def _repair_load(
    warehouse: Warehouse, load: StagingLoad, raw: DataFrame, report_only: bool
) -> RepairRun:
    progress = warehouse.progress(_get_job_name(load))
    table = warehouse.table(load.table)
    run_number = progress.latest()[0] + 1
    write_counts = {}
    with Scratch(warehouse.spark) as scratch:
        count_exprs = (
            F.expr(f"count_if(finding = '{kind}') AS {kind}")
            for kind in ("missing", "stale")
        )
        findings, finding_counts = scratch.keep_and_measure(
            find_missing_or_stale_rows(load, raw, table, scratch).drop("stored_rank"),
            *count_exprs,
        )
        row_key, sub_key, *_ = *load.table.key, "''"
        finding_exprs = (
            f"string({row_key}) AS row_key",
            f"{sub_key} AS sub_key",
            f"{_get_time_column(load)} AS repaired_ts",
        )
        # Write the findings first: once a row is repaired, a restart would not detect it again.
        warehouse.table(build_findings_spec(load)).upsert(
            findings.selectExpr("*", *finding_exprs, f"{run_number} AS repair")
        )
        if not report_only:
            invalid = load.quarantine.latest(
                staging.with_quarantine_columns(
                    load.invalid(load.pending(raw)), raw.columns
                )
            )
            written, quarantined = run_concurrently(
                warehouse.spark,
                lambda: table.upsert(findings),
                lambda: warehouse.table(load.quarantine).upsert(invalid),
            )
            write_counts = {
                "rows_written": written.total,
                "rows_quarantined": quarantined.total,
            }
    run = RepairRun(load.name, run_number, **finding_counts, **write_counts)
    progress.append(asdict(run), after=run_number - 1)
    log.info("%s", run)
    return run


def _get_job_name(load: StagingLoad) -> str:
    return f"repair-{load.name}"


def _get_time_column(load: StagingLoad) -> str:
    return load.cursor_column if load.poll_column else TIME_COLUMNS[load.source]
