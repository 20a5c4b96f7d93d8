"""Make the package importable in the tasks that run its Python functions.

Executors may not have this package installed or on their path. Its source is
packed into one archive that Spark hands to every executor, also to those that
join later. Workers import it as usual, so what a module keeps in memory, such
as a vocabulary, serves all tasks of a worker.
"""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_sent: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the session's executors, once per application."""
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="homestead-source-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as packed:
        for source in sorted(package.rglob("*.py")):
            packed.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _sent.add(context.applicationId)
