"""Tables that operators write between their steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from parcelyard.session import new_run_folder


REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_open: list[list[str]] = []


@contextmanager
def removed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are saved inside the block when it ends.

    What is needed later must be saved with ``keep``, so that no lazy frame
    still reads the others.  It then goes with the block around this one, if
    there is one.
    """
    _open.append([])
    try:
        yield
    finally:
        hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        for path in _open.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(hadoop).delete(folder, True)


def saved(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write a frame to the shared working folder and read it back.

    Later steps then start from the files, whichever executors are lost, and
    values that depend on how tasks were cut stay as they are.  The shuffle
    files of the write go with its end; Spark would keep them until the
    driver happens to collect its memory.
    """
    spark: SparkSession = df.sparkSession
    path = f"{new_run_folder(spark, 'llm')}/{name}"
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES)
        else:
            spark.conf.set(REMOVE_SHUFFLES, before)
    blocks = _open[:-1] if keep else _open
    if blocks:
        blocks[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)
