"""File operations missing from Spark's DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory identified by a Spark-compatible path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def new_folder(self, prefix: str) -> NewFolder:
        """Return a unique subdirectory location without creating it."""
        return NewFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def children(self) -> list[Location]:
        file_system, path = self._resolve()
        statuses = file_system.listStatus(path) if file_system.exists(path) else []
        return [self / status.getPath().getName() for status in statuses]

    def read_text(self) -> str:
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(content)
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.path} was created by another writer")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class NewFolder(Location):
    """A uniquely named directory owned by the current run. The library deletes only these directories."""

    def discard(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def discard_on_exit(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer for a new directory. Journals record completion, so no ``_SUCCESS`` marker is needed."""
    return (
        df.write.format("parquet")
        .option("compression", "zstd")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    )
