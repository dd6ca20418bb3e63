"""Raw source tables of the warehouse and their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.documents import to_lossless_json
from tiffin.functions.times import Period, time_literal
from tiffin.operators.cursors import high_water_mark, filter_up_to

DOCUMENT_ENVELOPE = "object_id string, update_ts timestamp_ntz, object_value string"
MENU_SCHEMA = (
    "array<struct<id: string, name: string, price: decimal(14,2), category: string>>"
)

SCHEMAS = {
    "bonus_ranks": "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)",
    "bonus_users": "id bigint, order_user_id string",
    "bonus_outbox": "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    "order_docs": DOCUMENT_ENVELOPE,
    "user_docs": DOCUMENT_ENVELOPE,
    "restaurant_docs": f"_id string, update_ts timestamp_ntz, name string, menu {MENU_SCHEMA}",
    "courier_feed": "_id string, name string, fetched_at timestamp_ntz",
    "delivery_feed": """order_id string, delivery_id string, courier_id string, delivery_ts string,
        rate int, tip_sum decimal(14,2), fetched_at timestamp_ntz""",
    "load_cursors": "workflow_key string, workflow_settings string",
}

# Timestamp column of each table. Snapshots of the bonus database have none.
TIME_COLUMNS = {
    "bonus_outbox": "event_ts",
    "order_docs": "update_ts",
    "user_docs": "update_ts",
    "restaurant_docs": "update_ts",
    "courier_feed": "fetched_at",
    "delivery_feed": "fetched_at",
}


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a raw table under ``folder``. It may be a single Parquet file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class Sources:
    """Raw tables keyed by name and loaded lazily on access."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self._open_table = load_table

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        return cls(
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                get_table_path(folder, name)
            )
        )

    @classmethod
    def from_frames(cls, **dfs: DataFrame) -> Sources:
        """Create sources from existing DataFrames, such as ones read over JDBC or from the courier service."""
        return cls(dfs.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, **overrides: DataFrame) -> Sources:
        return Sources(
            lambda name: overrides[name] if name in overrides else self[name]
        )

    def before(self, cutoff: datetime) -> Sources:
        """Return a point-in-time view with timestamped tables filtered to rows before ``cutoff``."""

        def load_table(name: str) -> DataFrame:
            if name not in TIME_COLUMNS:
                return self[name]
            return self[name].filter(F.col(TIME_COLUMNS[name]) < time_literal(cutoff))

        return Sources(load_table)

    def without(self, period: Period) -> Sources:
        """Exclude rows with a timestamp in ``period`` to simulate late-arriving data."""

        def load_table(name: str) -> DataFrame:
            is_late = (
                period.contains(F.col(TIME_COLUMNS[name]))
                if name in TIME_COLUMNS
                else F.lit(False)
            )
            return self[name].filter(~F.coalesce(is_late, F.lit(False)))

        return Sources(load_table)

    def committed_by(self, cutoff: datetime) -> Sources:
        """Like :meth:`before`, but avoid outbox gaps by including all events up to the highest ID before ``cutoff``."""
        snapshot = self.before(cutoff)
        max_event_id = high_water_mark(snapshot["bonus_outbox"], "id")
        return snapshot.replacing(
            bonus_outbox=filter_up_to(self["bonus_outbox"], "id", max_event_id)
        )


def wrap_in_envelope(documents_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Serialize nested records from a document store connector to JSON, alongside their key and update timestamp."""
    key = F.col("_id").cast("string").alias("object_id")
    return documents_df.select(
        key,
        "update_ts",
        to_lossless_json(documents_df.columns).alias("object_value"),
        *extra_columns,
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer input files than cores, to parallelize expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df.inputFiles()) < num_cores else df
