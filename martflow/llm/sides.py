"""What tasks share beside their own rows: join sides of a checked size, and files in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.sources.tables import checkpoint_dir


def send_if_small(stored: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """``stored`` marked for broadcast if it has at most ``most_rows`` rows, else as it is,
    so that the join shuffles. ``stored`` must be cheap to count: a checkpoint or a table."""
    return F.broadcast(stored) if stored.limit(most_rows + 1).count() <= most_rows else stored


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


@contextmanager
def shared_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """The address of a new folder that the driver and all tasks can open with ``pyarrow.fs``; it is deleted at the end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}")
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(path)
    at = system.makeQualified(path).toUri()
    try:
        yield f"file://{at.getPath()}" if at.getScheme() == "file" else at.toString()
    finally:
        system.delete(path, True)
