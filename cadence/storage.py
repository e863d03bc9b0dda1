"""Where jobs put the tables they write.

Jobs that materialise results (checkpoints, cleaned tables, fitted models,
stream state) write under the cluster's shared checkpoint folder, read from the
session: ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
setting. A fresh sub-folder is taken per job run, so concurrent or repeated
runs never collide and nothing outside that folder is touched.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the session.

    When none is configured and Spark runs in local mode (one machine, as in
    tests), a fresh folder under the system temp folder is created and set.
    On a cluster an unset folder is an error: a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    given = sc.getConf().get("spark.checkpoint.dir", None)
    if given:  # Spark would expand a relative path under the working folder
        require_absolute(given)
    root = sc.getCheckpointDir()
    if not root:
        root = given
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="cadence-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder shared by the cluster"
        )
    if re.search(r"(^|/)~", root):
        raise ValueError(f"checkpoint folder {root!r} holds a '~', which is never expanded")
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Several later reads then share one computation. Unlike a cached table it
    belongs to this run alone, so the next run sees new input files.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def require_absolute(path: str) -> str:
    """Reject relative paths and paths starting with ``~``.

    Spark does not expand ``~``; such a path would silently create a folder
    literally named ``~`` under the working directory.
    """
    if not isinstance(path, str) or not path:
        raise ValueError("path must be a non-empty string")
    if path.startswith("~"):
        raise ValueError(f"path {path!r} starts with '~', which is never expanded")
    scheme = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*):(.*)$", path)
    if scheme and len(scheme.group(1)) > 1:
        rest = scheme.group(2)
        if scheme.group(1).lower() == "file" and not rest.startswith("/"):
            raise ValueError(f"path {path!r} is not absolute")
        return path
    if not path.startswith("/"):
        raise ValueError(f"path {path!r} is relative; give an absolute path or URI")
    return path
