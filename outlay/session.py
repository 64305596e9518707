"""Shared-storage locations for jobs that write intermediate or result datasets."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: Folders that :func:`stored` has made inside the innermost :func:`settled`.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.  In
    local mode, where it is often unset, a fresh folder is created and recorded
    in the session so that later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        root = root.rstrip("/")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(f"{root}/rdd")
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="outlay-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder below the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder below the work folder that every run of ``job`` over ``source`` shares."""
    return f"{work_dir(spark)}/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system Spark resolves it on.

    Executors that open files themselves need it: a bare path means the
    cluster's default file system to Spark, but the own disk to Python.
    """
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toString()


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to the shared work folder and read back.

    Later steps then start from files that outlive any executor, and the
    planner knows the real size.  They stay until the :func:`settled` around this call
    ends, or for good without one.
    """
    spark = frame.sparkSession
    path = run_dir(spark, job)
    passing = _passing.get()
    if passing is not None:
        passing.append(path)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], job: str) -> DataFrame:
    """The result of ``build()`` stored, and the tables that were stored on the way to it removed.

    Only folders that :func:`stored` made during this call are removed, whether it succeeds
    or not, so other DataFrames must not read them.
    """
    passing: list[str] = []
    outer = _passing.set(passing)
    try:
        try:
            result = build()
        finally:
            _passing.reset(outer)
        return stored(result, job)
    finally:
        for path in passing:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
