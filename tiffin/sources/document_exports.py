"""Readers for order system collections exported as directories of JSON Lines files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.functions.documents import parse_documents
from tiffin.functions.times import parse_time
from tiffin.operators.quality import Rule, check, required

EXPORT_FILE_SCHEMA = "file_path string, file_size bigint, modified_at timestamp"
LINE_RULES = (
    Rule("unreadable", "NOT readable"),
    *required("object_id"),
    Rule("bad_update_ts", "update_ts IS NULL"),
)


def list_export_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files currently in an export without reading their contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.select("path", "length", "modificationTime").toDF(
        *StructType.fromDDL(EXPORT_FILE_SCHEMA).names
    )


def read_export(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read each line as a raw document, extracting its key from ``_id`` and its timestamp from ``update_ts``.

    The original line is preserved in ``object_value``. Corrupt lines are flagged with a ``reason``.
    """
    lines_df = spark.read.schema("object_value string").text(
        [_escape_glob(file) for file in files]
    )
    documents_df = parse_documents(
        lines_df, "object_value", "_id: string, update_ts: string"
    ).select(
        F.expr("document._id AS object_id"),
        parse_time(F.col("document.update_ts")).alias("update_ts"),
        "object_value",
        F.expr("document IS NOT NULL AS readable"),
    )
    return check(documents_df, LINE_RULES).drop("readable")


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats paths as glob patterns."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)
