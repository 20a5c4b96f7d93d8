"""Session-level helpers: table loading and the shared work folder.

Jobs that write intermediate or final files put them under the folder that
the cluster names in ``spark.checkpoint.dir``, so every executor can reach
them and a lost executor does not lose them. The setting is read from the
session. Only a local session without the setting gets a private folder,
which is the situation of a unit test or a laptop run.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="homestead-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
    )


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder URI under the checkpoint root, for one run of one job."""
    return f"{checkpoint_root(spark)}/homestead/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Run a job under other session settings, named with ``__`` for each dot, and put the old ones back."""
    names = {name.replace("__", "."): value for name, value in values.items()}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
