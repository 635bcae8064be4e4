"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that publish tables, models or stream checkpoints need a folder every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; this
module reads that setting from the session.  Only a local-mode session with
the setting unset gets a fresh folder of its own (as in tests); a cluster
session without it is an error, because a machine-local folder would not be
shared.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="fleet-health-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/fleet_health/{job}/{uuid.uuid4().hex}"


def stable_output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder that later runs with the same parts reuse, in this session or another.

    It lies under ``spark.checkpoint.dir`` itself, because Spark gives every
    session a checkpoint folder of its own below that setting.
    """
    lasting = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return "/".join([lasting.rstrip("/"), "fleet_health", *parts])


def derived_dir(spark: SparkSession, kind: str, tables: str) -> str:
    """The lasting folder for one kind of result derived from a folder of tables."""
    return stable_output_dir(spark, kind, hashlib.sha1(tables.rstrip("/").encode()).hexdigest()[:16])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in p.getFileSystem(conf).listStatus(p)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (for example a commit marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).create(p, False).close()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder.

    A reliable checkpoint survives the loss of executors and keeps later
    plans short; it needs the checkpoint folder that ``checkpoint_root``
    ensures.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


__all__ = [
    "checkpoint_root",
    "cut_lineage",
    "derived_dir",
    "list_children",
    "new_output_dir",
    "path_exists",
    "stable_output_dir",
    "touch",
]
