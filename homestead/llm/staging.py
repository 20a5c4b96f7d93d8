"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from homestead.session import settings, work_folder

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back.

    Later steps then read files that every executor can reach, so a lost
    executor costs a re-read and values such as row numbers stay as written.
    The shuffle files behind ``df`` aren't needed any more and are deleted at once.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    with settings(spark, spark__sql__classic__shuffleDependency__fileCleanup__enabled="true"):
        df.select("*").write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables made by :func:`staged` that no later step reads."""
    for table in tables:
        context, path = table.sparkSession.sparkContext, _written.pop(table)
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
