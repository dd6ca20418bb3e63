"""Run the warehouse pipeline end to end, from the raw sources to both payout marts."""

from __future__ import annotations

from dataclasses import dataclass

from tiffin.operators.quality import OnError
from tiffin.plans.detail import DetailRun, run_detail
from tiffin.plans.marts import refresh_changed, refresh_marts
from tiffin.plans.staging import StagingOptions, StagingRun, run_staging
from tiffin.sources.raw import Sources
from tiffin.storage.table import WriteCounts
from tiffin.storage.warehouse import Warehouse


@dataclass(frozen=True)
class WarehouseRun:
    """Run metrics for each layer."""

    staging: list[StagingRun]
    detail: list[DetailRun]
    marts: dict[str, WriteCounts]


def run_warehouse(
    warehouse: Warehouse,
    sources: Sources,
    on_error: OnError = OnError.QUARANTINE,
    only_changed: bool = False,
) -> WarehouseRun:
    """Load the staging, detail and mart layers in order. Safe to rerun after an interruption at any point.

    Marts are fully refreshed by default. With ``only_changed``, they are recomputed only where their orders changed.
    """
    return WarehouseRun(
        staging=run_staging(warehouse, sources, options=StagingOptions(on_error)),
        detail=run_detail(warehouse, on_error=on_error),
        marts=(refresh_changed if only_changed else refresh_marts)(
            warehouse, on_error=on_error
        ),
    )
