"""Audits of quarantined rows and their rejection reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators import quality
from tiffin.operators.quality import OnError
from tiffin.plans import detail, dimensions, exports, staging, tables
from tiffin.storage.warehouse import Warehouse

# All validation rules applied to a delivery record by the staging and dimension loads.
DELIVERY_RULES = (*staging.DELIVERIES.rules, dimensions.RATE_IN_RANGE)

QUARANTINES = (
    *(load.quarantine for load in (*staging.LOADS, *detail.LOADS) if load.quarantine),
    *map(exports.corrupt_lines, exports.COLLECTIONS.values()),
    tables.WITHHELD_SETTLEMENTS,
    tables.WITHHELD_LEDGER,
)


def validate_deliveries(
    feed: DataFrame, on_error: OnError = OnError.QUARANTINE
) -> tuple[DataFrame, DataFrame]:
    """Split raw delivery records into valid records and violations, with one violation per record and failed rule."""
    parsed = staging.DELIVERIES.parse(feed)
    violations = quality.find_violations(parsed, DELIVERY_RULES).select(
        "rule", *feed.columns
    )
    if on_error == OnError.FAIL:
        quality.fail_on_any(violations, "a delivery record is invalid")
    return quality.filter_valid(parsed, DELIVERY_RULES).select(feed.columns), violations


def count_quarantined(warehouse: Warehouse) -> DataFrame:
    """Count currently quarantined rows by ``job`` and ``reason``.

    Counts are of stored quarantine rows, so a raw record or export line received multiple times counts once.
    """
    quarantine_dfs = (
        warehouse.read(spec).selectExpr(f"'{spec.name}' AS job", quality.REASON)
        for spec in QUARANTINES
    )
    return (
        reduce(DataFrame.union, quarantine_dfs)
        .groupBy("job", quality.REASON)
        .agg(F.expr("count(*) AS rows_held"))
    )
