"""Read cursors saved by another loader as rows of ``workflow_key`` and JSON ``workflow_settings``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.documents import integer, parse_documents
from tiffin.functions.times import parse_time
from tiffin.operators.cursors import Cursor

# Saved timestamps may use a "T" separator instead of a space and may exceed microsecond precision.
_LENIENT_TIMESTAMP_PATTERN = (
    r"^(.{10})[T ](.{8}(?:\.[0-9]{1,6})?)(?:(?<=\.[0-9]{6})[0-9]+)?\z"
)


def read_cursors(
    saved_df: DataFrame, defaults: Mapping[str, Cursor]
) -> dict[str, Cursor]:
    """Return the saved cursor for each workflow in ``defaults``, using the default if it is missing or invalid.

    The default's type selects the setting: ``last_loaded_id`` for integers, ``last_loaded_ts`` for timestamps.
    """
    workflows_df = saved_df.filter(F.col("workflow_key").isin(list(defaults)))
    settings_df = parse_documents(
        workflows_df,
        "workflow_settings",
        "last_loaded_id: variant, last_loaded_ts: string",
    )
    normalized_ts = F.regexp_replace(
        "document.last_loaded_ts", _LENIENT_TIMESTAMP_PATTERN, "$1 $2"
    )
    latest_df = settings_df.groupBy("workflow_key").agg(
        F.max(integer(F.col("document.last_loaded_id"), "bigint")),
        F.max(parse_time(normalized_ts, fraction=True)),
    )
    cursors = dict(defaults)
    for workflow, last_id, last_ts in latest_df.take(len(defaults)):
        cursor = last_id if isinstance(defaults[workflow], int) else last_ts
        if cursor is not None:
            cursors[workflow] = cursor
    return cursors
