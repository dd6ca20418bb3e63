"""A PySpark food-delivery warehouse that computes restaurant and courier payouts from three source systems."""

from tiffin.functions.tariff import PayTier, Tariff
from tiffin.functions.times import Period
from tiffin.operators.quality import DataQualityError, OnError
from tiffin.plans import tables
from tiffin.plans.detail import run_detail
from tiffin.plans.full_run import run_warehouse
from tiffin.plans.marts import refresh_changed, refresh_marts
from tiffin.plans.payouts import Grain
from tiffin.plans.staging import StagingOptions, run_staging
from tiffin.session import build_session
from tiffin.sources.raw import Sources
from tiffin.storage.layout import PartitionBy, Partitioning
from tiffin.storage.warehouse import Warehouse

__all__ = [
    "DataQualityError",
    "Grain",
    "OnError",
    "PartitionBy",
    "Partitioning",
    "PayTier",
    "Period",
    "Sources",
    "StagingOptions",
    "Tariff",
    "Warehouse",
    "build_session",
    "refresh_changed",
    "refresh_marts",
    "run_detail",
    "run_staging",
    "run_warehouse",
    "tables",
]
