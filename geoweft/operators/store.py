"""Reuse of built indexes within a session.

A block index depends only on one snapshot of the blocks (and, for answers,
the places of one locale), so it is built once per snapshot and kept in the
shared checkpoint folder; later jobs of the same session over the same
input reuse it.  The key includes a signature of the input files (size and
modification time), so a changed table is never served a stale index.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STORE: dict[tuple, DataFrame] = {}


def file_signature(path: str) -> Hashable:
    """The files under ``path`` with their sizes and modification times, condensed; on any file system Spark reads."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local or not os.path.exists(local):
        files = SparkSession.active().read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        files = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
        return (path, *files.agg(F.count("h"), F.sum("h")).first())
    if os.path.isfile(local):
        st = os.stat(local)
        return (local, st.st_size, st.st_mtime_ns)
    sig = []
    for base, _dirs, files in os.walk(local):
        for f in sorted(files):
            st = os.stat(os.path.join(base, f))
            sig.append((f, st.st_size, st.st_mtime_ns))
    return (local, tuple(sig))


def reuse(spark: SparkSession, key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored result for ``key`` in this session, built (and stored) on first use."""
    full = (id(spark.sparkContext._jsc), *key)
    if full not in _STORE:
        _STORE[full] = build()
    return _STORE[full]
