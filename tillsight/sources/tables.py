"""Reading the shop's Parquet tables and locating shared storage."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads `<tables_dir>/<name>.parquet` (a file or a folder of parts)."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables, stream checkpoints and
    lineage cuts: the `spark.checkpoint.dir` setting of the session, or the
    SparkContext's checkpoint directory. It must be shared storage that every
    executor and the driver can reach. Only a local-mode session with nothing
    configured gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="tillsight-")
        spark.sparkContext.setCheckpointDir(configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at shared storage "
            "reachable by all executors"
        )
    return configured.rstrip("/")


def store_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), "tillsight", *parts])


def shop_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where the table `name` made from the shop's tables in `tables_dir` is
    kept: the same place on every run, and another one for every shop."""
    shop = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return store_path(spark, name, shop)


def fresh_store_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared store, one per job run."""
    return store_path(spark, *parts, uuid.uuid4().hex)
