"""Output folders that a rerun replaces, readable without this library.

A result is written aside first and then takes the place of the earlier one by renaming
folders, so a run that stops half-way changes nothing, and a reader of the folder finds one
whole result. The earlier result is moved aside, not deleted; whoever runs the jobs decides
how long to keep it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import SparkSession

from recordloom.sources.versions import new_version

#: Marks a folder as written here. Readers skip names that begin with an underscore.
MARK = "_replaceable"


def _at(spark: SparkSession, path: str):
    """Hadoop's file system of `path`, and the path as Hadoop has it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in `path`; none if it doesn't exist."""
    files, where = _at(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(where)] if files.exists(where) else []


def _move(spark: SparkSession, source: str, target: str) -> None:
    files, where = _at(spark, source)
    _, new = _at(spark, target)
    files.mkdirs(new.getParent())
    if not files.rename(where, new):
        raise OSError(f"can't move {source} to {target}")


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Run `write(folder)` and put what it wrote in the place of `path`. Returns `path`.

    An earlier result goes to `_replaced` beside it. A folder that was not written by this
    function is left alone, and the call fails.
    """
    path = path.rstrip("/")
    parent, name = posixpath.split(path)
    version = new_version()
    fresh, old = f"{parent}/_writing/{name}-{version}", f"{parent}/_replaced/{name}-{version}"
    present = children(spark, path)
    if present and MARK not in present:
        raise FileExistsError(f"{path} holds files that were not written here")
    write(fresh)
    files, mark = _at(spark, f"{fresh}/{MARK}")
    files.create(mark).close()
    files, target = _at(spark, path)
    there = files.exists(target)
    if there:
        _move(spark, path, old)
    try:
        _move(spark, fresh, path)
    except Exception:
        if there:
            _move(spark, old, path)
        raise
    return path
