"""Session-level helpers: where jobs write their outputs and checkpoints.

A cluster names a shared folder in ``spark.checkpoint.dir``. Jobs write
their tables and reliable checkpoints below it. Only a local-mode session
without that setting gets a fresh private folder, so tests and laptops work
without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext). A local-mode session without either gets a new temporary
    folder; any other session must be configured.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="riskframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never share or delete folders."""
    return f"{checkpoint_root(spark)}/riskframe/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise ``df`` in the shared checkpoint folder.

    Used where a plan must see the same rows twice (sampled range
    boundaries) or where lineage would otherwise grow with iterations.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (for the few Python UDFs).

    Zips the package once per application and adds it with ``addPyFile``.
    On a cluster the archive is first copied into the shared checkpoint
    folder, so executors fetch it from shared storage.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    build_dir = tempfile.mkdtemp(prefix="riskframe-code-")
    archive = os.path.join(build_dir, "riskframe.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = archive
    if not sc.master.startswith("local"):
        jvm = sc._jvm
        target = f"{run_folder(spark, 'code')}/riskframe.zip"
        dest = jvm.org.apache.hadoop.fs.Path(target)
        fs = dest.getFileSystem(sc._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(archive), dest)
    sc.addPyFile(target)
    _SHIPPED.add(app)
