"""Path handling on Hadoop file systems: qualification, overlap checks, staged replace.

Paths are URIs (``file:``, ``hdfs:``, ``s3a:`` ...). They are resolved through
the session's Hadoop configuration, never with ``os.path``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARS = re.compile(r"[*?\[{]")
_EMPTY_AUTHORITY = re.compile(r"^([A-Za-z][\w+.-]*):///")


class OverlappingOutputError(ValueError):
    """An output path equals, contains or lies inside a path the same job reads."""


def _jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _hadoop_conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def filesystem(spark: SparkSession, path: str):
    """The Hadoop FileSystem that serves ``path``."""
    return _jvm_path(spark, path).getFileSystem(_hadoop_conf(spark))


def glob_base(path: str) -> str:
    """The part of a path before its first glob segment."""
    parts = path.split("/")
    kept = []
    for part in parts:
        if _GLOB_CHARS.search(part):
            break
        kept.append(part)
    return "/".join(kept) or "/"


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path (scheme, authority, absolute), glob part removed."""
    base = glob_base(path)
    jpath = _jvm_path(spark, base)
    fs = jpath.getFileSystem(_hadoop_conf(spark))
    return str(fs.makeQualified(jpath)).rstrip("/")


def paths_overlap(a: str, b: str) -> bool:
    """True when two qualified paths are equal or one lies inside the other."""
    a, b = a.rstrip("/"), b.rstrip("/")
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def _read_folders(df: DataFrame) -> set[str]:
    """Folders of the files that ``df`` reads, in the form that :func:`qualify` gives, fetched in one call."""
    files = df.sparkSession.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join("\n", df._jdf.inputFiles())
    folders = {name.rpartition("/")[0] for name in files.split("\n") if name}
    return {_EMPTY_AUTHORITY.sub(r"\1:/", unquote(f)) for f in folders}


def check_output_path(
    spark: SparkSession, output: str, inputs: Iterable[str] = (), df: DataFrame | None = None
) -> None:
    """Refuse an output that overlaps any input, before anything is written or moved.

    ``inputs`` are the paths (or globs) the job reads; they are the primary
    check. The folders of the files behind ``df`` are a second line of defence
    only, as a cached DataFrame reports none.
    """
    out_q = qualify(spark, output)
    for path in inputs:
        if paths_overlap(out_q, qualify(spark, path)):
            raise OverlappingOutputError(f"output {output!r} overlaps input {path!r}")
    for path in _read_folders(df) if df is not None else ():
        if paths_overlap(out_q, path):
            raise OverlappingOutputError(f"output {output!r} overlaps input folder {path!r}")


def staged_replace(spark: SparkSession, output: str, write) -> str | None:
    """Write with ``write(path)`` into a new staging folder, then swap it into ``output``.

    The earlier content of ``output`` stays in place until the write has
    succeeded, and comes back if the swap fails. It is never deleted: it moves
    to a hidden folder beside ``output``, whose path is returned, for the
    caller to keep or remove. Returns None if there was no earlier content.
    """
    out = output.rstrip("/")
    parent, _, name = out.rpartition("/")
    run = uuid.uuid4().hex[:12]
    staging, replaced = f"{parent}/.{name}.staging-{run}", f"{parent}/.{name}.replaced-{run}"
    write(staging)
    fs = filesystem(spark, out)
    jvm_out, jvm_replaced = _jvm_path(spark, out), _jvm_path(spark, replaced)
    earlier = fs.exists(jvm_out)
    if earlier and not fs.rename(jvm_out, jvm_replaced):
        raise OSError(f"could not move earlier content of {output!r} aside; new content is in {staging!r}")
    swapped = False
    try:
        swapped = fs.rename(_jvm_path(spark, staging), jvm_out)
    finally:
        if not swapped and earlier and not fs.rename(jvm_replaced, jvm_out):
            raise OSError(f"could not replace {output!r}; its earlier content is in {replaced!r}")
    if not swapped:
        raise OSError(f"could not move new content into {output!r}; it is in {staging!r}")
    return replaced if earlier else None
