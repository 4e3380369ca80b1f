"""Where jobs write their tables, stream checkpoints and staged results.

Everything lands under the session's ``spark.checkpoint.dir``, which on a
cluster names a shared folder every executor can reach. Only a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        key = sc.applicationId
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="brickyard-")
            sc.setCheckpointDir(_LOCAL_ROOTS[key])
        root = _LOCAL_ROOTS[key]
    return root.rstrip("/")


def stable_dir(spark: SparkSession, *parts: str) -> str:
    """A folder that stays the same across runs, for jobs whose rerun replaces output."""
    return "/".join([work_root(spark), "brickyard", *parts])


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return stable_dir(spark, job, uuid.uuid4().hex)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder and read back.

    What follows starts from files every executor can read: the plan stays
    short, nothing is computed twice, and a lost executor costs only its tasks.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def filesystem(path: str):
    """``(pyarrow filesystem, path within it)`` for a local path or a filesystem URI.

    Spark writes local URIs as ``file:/x``; pyarrow wants ``file:///x``.
    """
    from pyarrow import fs

    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)
