"""Tables that are replaced as a whole without a moment in which rows are missing.

Each version has a folder of its own; a small pointer file names the current one and moves last, in one step. A run
that stops halfway leaves the old version in place, and a frame read earlier keeps reading the version it found.
Old versions stay until the folder's owner clears them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moderata.session import path_exists

_POINTER = "_current"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm, spark.sparkContext._jsc.hadoopConfiguration(), jvm.org.apache.hadoop.fs.Path(path)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the current version; None if the table has none."""
    pointer = f"{path}/{_POINTER}"
    if not path_exists(spark, pointer):
        return None
    jvm, conf, p = _hadoop(spark, pointer)
    stream = p.getFileSystem(conf).open(p)
    try:
        return f"{path}/{jvm.org.apache.commons.io.IOUtils.toString(stream, 'UTF-8')}"
    finally:
        stream.close()


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table's current version; None if it was never written."""
    version = current_version(spark, path)
    if version is None:
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(version)


def replace(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Makes ``df``, which may read the table itself, its new version, and returns it as stored. One writer at a time."""
    spark, version = df.sparkSession, f"_version-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/{version}")
    _point_to(spark, path, version)
    return spark.read.schema(df.schema).parquet(f"{path}/{version}")


def _point_to(spark: SparkSession, path: str, version: str) -> None:
    jvm, conf, new = _hadoop(spark, f"{path}/_next-{version}")
    stream = new.getFileSystem(conf).create(new, False)
    stream.writeBytes(version)
    stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.toUri(), conf).rename(
        new, jvm.org.apache.hadoop.fs.Path(f"{path}/{_POINTER}"), options)
