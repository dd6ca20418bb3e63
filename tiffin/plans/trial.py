"""Trial runs: load sources into a temporary warehouse to preview the resulting tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from tiffin.plans import detail, staging
from tiffin.sources.raw import Sources
from tiffin.storage.warehouse import Warehouse


def get_or_load_warehouse(
    spark: SparkSession, folder: str, load_fn: Callable[[Warehouse, Sources], object]
) -> Warehouse:
    """Return a temporary warehouse populated from a source folder by ``load_fn``.

    If the folder is already a warehouse, return it unchanged without calling ``load_fn``.
    """
    if existing := Warehouse.at(spark, folder):
        return existing
    warehouse = Warehouse.temporary(spark)
    load_fn(warehouse, Sources.from_folder(spark, folder))
    return warehouse


def run_loads_with_dependencies(
    warehouse: Warehouse,
    sources: Sources,
    *target_loads: detail.DetailLoad,
    deliveries: bool = True,
) -> Warehouse:
    """Run ``target_loads`` and their dependencies, skipping courier service loads if ``deliveries`` is false."""
    excluded = (
        ()
        if deliveries
        else (*staging.SYSTEMS["courier"], detail.COURIERS, detail.DELIVERIES)
    )
    detail_loads = [
        load
        for load in detail.with_prerequisites(*target_loads)
        if load not in excluded
    ]
    input_specs = {spec for load in detail_loads for spec in load.inputs}
    staging_loads = [
        load
        for load in staging.LOADS
        if load.table in input_specs and load not in excluded
    ]
    staging.run_staging(warehouse, sources, staging_loads)
    detail.run_detail(warehouse, detail_loads, verify=False)
    return warehouse


def get_warehouse_for_load(
    spark: SparkSession, folder: str, load: detail.DetailLoad, deliveries: bool = True
) -> Warehouse:
    """Return the warehouse in ``folder``, or build a temporary one by running ``load`` and its dependencies."""
    return get_or_load_warehouse(
        spark,
        folder,
        lambda *args: run_loads_with_dependencies(*args, load, deliveries=deliveries),
    )
