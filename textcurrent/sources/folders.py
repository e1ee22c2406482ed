"""Folders on whatever file system the cluster uses, through Spark's own Hadoop client.

A batch of rows is written to a hidden folder first and then renamed, so readers see all of it or
nothing. This needs a file system that renames a folder in one step, as HDFS and local disks do.
"""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def is_file(spark: SparkSession, path: str) -> bool:
    system, place = _located(spark, path)
    return system.exists(place) and system.getFileStatus(place).isFile()


def make(spark: SparkSession, path: str) -> None:
    """Create a folder unless it is there."""
    system, place = _located(spark, path)
    system.mkdirs(place)


def names(spark: SparkSession, path: str) -> list[str]:
    """What a folder holds; nothing if there is no such folder."""
    system, place = _located(spark, path)
    return [s.getPath().getName() for s in system.listStatus(place)] if system.exists(place) else []


def file_sizes(spark: SparkSession, path: str, ending: str) -> list[int]:
    """Bytes of each file in a folder whose name has the given ending."""
    system, place = _located(spark, path)
    return [s.getLen() for s in system.listStatus(place) if s.getPath().getName().endswith(ending)]


def batch_name(publisher: str, batch_id: int) -> str:
    """Folder name of a publisher's batch."""
    return f"{sha256(publisher.encode()).hexdigest()[:20]}-{batch_id}"


def stage(rows: DataFrame, folder: str) -> str:
    """Write rows into a new folder inside ``folder`` that readers pass over."""
    path = f"{folder}/_staged-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return path


def move(spark: SparkSession, path: str, target: str) -> None:
    system, place = _located(spark, path)
    if not system.rename(place, _located(spark, target)[1]):
        raise OSError(f"cannot rename {path} to {target}")


def write_once(rows: DataFrame, folder: str, name: str) -> None:
    """Write rows as ``folder/name``; do nothing if an earlier attempt has written them."""
    spark = rows.sparkSession
    if name not in names(spark, folder):
        move(spark, stage(rows, folder), f"{folder}/{name}")


def read_all(spark: SparkSession, folder: str) -> DataFrame:
    """Everything that was written into a folder under any name."""
    return spark.read.option("recursiveFileLookup", "true").parquet(folder)
