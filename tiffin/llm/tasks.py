"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.storage.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_to: set[str] = set()
_ship_lock = threading.Lock()


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def non_text_struct(docs: DataFrame) -> Column:
    """Return a struct of all columns except ``text``."""
    return F.struct(*(f"`{name}`" for name in docs.columns if name != "text"))


def row_sort_key(row: Column) -> Column:
    """Return a deterministic sort key for a struct with fields of any type, including maps."""
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    return F.to_json(
        row,
        {
            "timestampFormat": f"{timestamp_format}XXX",
            "timestampNTZFormat": timestamp_format,
        },
    )


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was already submitted as an archive."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        folder = create_scratch_folder(spark, "library")
        zip_file = folder / f"{folder.name}.zip"
        zip_file.create(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_file.path)
        _shipped_to.add(spark.sparkContext.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in this context instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def rebatch_by_bytes(
    batches: Batches, block_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the row where the cumulative size of ``column`` reaches ``block_bytes``."""
    pending, remaining = [], block_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + 1, dtype=np.int64
        )
        first, consumed = 0, 0
        while first < len(batch):
            last = min(
                int(np.searchsorted(end_offsets, consumed + remaining)), len(batch) - 1
            )
            pending.append(batch[first : last + 1])
            first = last + 1
            remaining = remaining - (end_offsets[last] - consumed)
            consumed = end_offsets[last]
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key(
    batches: Batches, key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``key`` so that no group spans batches. Groups must be of bounded size."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start and sum(map(len, pending)) + last_group_start >= min_rows:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = [batch[last_group_start:]]
        else:
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
