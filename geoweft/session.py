"""Spark session and shared-folder helpers.

Jobs that cut lineage or write intermediate tables put them under the
folder named by ``spark.checkpoint.dir``: on a cluster that is a shared
file system every executor can reach, so a lost executor never takes a
stored intermediate result with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "geoweft", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session. Only a local-mode session without one gets a fresh
    folder of its own; a cluster session must name a shared folder, because a
    machine-local folder would vanish with the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="geoweft-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` inside the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/geoweft-work/{job}/{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Python functions run on executors are pickled by reference to their
    module, so executors need the package; this adds a zip of it to the
    context, as ``--py-files`` would at submit time.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="geoweft-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(out_dir, "geoweft"), "zip", root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)
