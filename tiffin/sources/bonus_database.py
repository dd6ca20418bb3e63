"""Parallel JDBC reader for the bonus system's tables, partitioned by id range."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiffin.sources.raw import SCHEMAS


def read_bonus_table(
    spark: SparkSession,
    source: str,
    table: str,
    jdbc_options: Mapping[str, str],
    after_id: int | None = None,
    connections: int = 8,
) -> DataFrame:
    """Read ``table`` over JDBC and cast it to the declared schema of the raw table ``source``.

    ``jdbc_options`` holds Spark's JDBC options and must include ``url``. Pass the saved cursor as ``after_id``
    so that the partition bounds cover only new rows instead of the full history. The maximum id is captured
    at call time, so every later action on the result reads the same id range.
    """
    options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **jdbc_options}
    where_clause = "" if after_id is None else f" WHERE id > {int(after_id)}"
    bounds_query = (
        f"SELECT min(id) AS lowest, max(id) AS highest FROM {table}{where_clause}"
    )
    min_id, max_id = spark.read.load(
        format="jdbc", query=bounds_query, **options
    ).first()
    if min_id is None:
        df = spark.read.load(format="jdbc", dbtable=table, **options).limit(0)
    else:
        partition_options = {
            "partitionColumn": "id",
            "lowerBound": min_id,
            "upperBound": max_id,
            "numPartitions": connections,
        }
        df = spark.read.load(
            format="jdbc", dbtable=table, **partition_options, **options
        )
        df = df.filter(f"id >= {min_id} AND id <= {max_id}")
    schema = StructType.fromDDL(SCHEMAS[source])
    return df.select(
        *(df[field.name].cast(field.dataType).alias(field.name) for field in schema)
    )
