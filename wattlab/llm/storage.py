"""Intermediate tables in the shared folder, so that later steps survive lost executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wattlab.session import checkpoint_dir


class Scratch:
    """The folders that `saved` writes while this is in use, to be dropped together."""

    current: ContextVar[Scratch | None] = ContextVar("scratch", default=None)

    def __init__(self):
        self.folders: list[str] = []

    @contextmanager
    def in_use(self) -> Iterator[None]:
        before = Scratch.current.set(self)
        try:
            yield
        finally:
            Scratch.current.reset(before)

    def drop(self, spark: SparkSession) -> None:
        """Delete the folders. Results that were read from them must have been written by now."""
        while self.folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(self.folders.pop())
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it back.

    The folder stays until the checkpoint folder is cleaned or the `Scratch` in
    use is dropped, since the returned DataFrame is read lazily.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    if Scratch.current.get() is not None:
        Scratch.current.get().folders.append(path)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
