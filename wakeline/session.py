"""Session helpers: where jobs keep their intermediate and output tables."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store);
    a local-mode session without the setting gets a fresh temporary folder,
    which is only acceptable because everything runs on one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-ckpt-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/wakeline/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """The folder of an output that every run of a job replaces, the same in all sessions with the same settings."""
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/wakeline-tables/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: survives executor loss, unlike local checkpoints."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Later steps then start from files that every executor reaches, and the
    optimizer knows their size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


VERSION_DONE = "_VERSION_DONE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mark_done(spark: SparkSession, folder: str) -> None:
    p, fs = _fs(spark, f"{folder}/{VERSION_DONE}")
    fs.create(p, False).close()


def complete_versions(spark: SparkSession, table: str) -> list[str]:
    """Names of the complete ``v=...`` folders of a versioned table, oldest first."""
    p, fs = _fs(spark, table)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix(f"/{VERSION_DONE}")):
            names.append(name)
    return sorted(names)


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None, tag: str | None = None) -> str:
    """Write ``df`` as a new complete version of ``table``; nothing is deleted.

    Versions are named so that they sort by creation time; the newest
    complete one is the table's current content, so a rerun replaces the
    output for readers while earlier versions stay until the owner removes them.
    """
    name = tag or f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    folder = f"{table.rstrip('/')}/v={name}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    mark_done(df.sparkSession, folder)
    return folder


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    versions = complete_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no complete version under {table}")
    return spark.read.parquet(f"{table.rstrip('/')}/{versions[-1]}")
