"""Persist intermediate results in ways that tolerate executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_LOCAL_FOLDER_SETTING = "siteops.localFolder"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the cluster's shared directory.

    All of an application's paths are under ``siteops-<application id>``, which can be deleted once
    the application ends. Only local-mode sessions fall back to a local temporary directory.
    """
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        base_dir = spark.conf.get(_LOCAL_FOLDER_SETTING, None) or tempfile.mkdtemp(
            prefix="siteops-"
        )
        spark.conf.set(_LOCAL_FOLDER_SETTING, base_dir)
    app_dir = f"siteops-{spark.sparkContext.applicationId}"
    return f"{base_dir.rstrip('/')}/{app_dir}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it recursively on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    try:
        yield temp_dir
    finally:
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize(
    rows: DataFrame, *partition_by: str, within: str | None = None
) -> DataFrame:
    """Write a DataFrame under the shared directory, or ``within`` if given, and read it back.

    Use this for expensive results that a lazy plan reads several times. It truncates the lineage
    and, unlike a checkpoint, gives downstream steps column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = (
        f"{within}/{uuid.uuid4().hex}"
        if within
        else new_scratch_path(spark, "intermediate")
    )
    rows.write.partitionBy(list(partition_by)).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
