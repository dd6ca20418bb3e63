"""Aggregation by restaurant and month, with subtotals for each and a grand total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Indexed by grouping id, which encodes whether restaurant_id and month_start are rolled up.
AGGREGATION_LEVELS = ("restaurant_month", "restaurant", "month", "total")


def cube_by_restaurant_and_month(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate ``df`` at all four levels in one pass. Columns rolled up at a given ``level`` are null."""
    level = F.get(F.lit(list(AGGREGATION_LEVELS)), F.grouping_id().cast("int")).alias(
        "level"
    )
    totals = df.cube("restaurant_id", "month_start").agg(level, *aggregates)
    return totals.select("level", *totals.drop("level").columns)
