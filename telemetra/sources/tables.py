"""Stored tables, one Parquet dataset per table under a store root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _file_system(path: str):
    """A path of any file system that Spark reads, and that file system."""
    spark = SparkSession.active()
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def matching_paths(pattern: str) -> list[str]:
    """The paths that match a pattern with wildcards, in its file system, local or remote."""
    path, fs = _file_system(pattern)
    return [str(f.getPath()) for f in fs.globStatus(path) or []]


def path_exists(pattern: str) -> bool:
    """Whether a path (with wildcards if need be) exists in its file system, local or remote."""
    return bool(matching_paths(pattern))


def delete_path(path: str) -> None:
    """Delete a folder.  Only for folders that the calling object has itself written."""
    where, fs = _file_system(path)
    fs.delete(where, True)


def table_path(root: str, name: str) -> str:
    """Where a table lives under a store root: `<root>/<name>.parquet` if present, else `<root>/<name>`,
    which is where jobs write it."""
    single = f"{root}/{name}.parquet"
    return single if path_exists(single) else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table; filters and projections applied later reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a table of a relational store; with a numeric partition column and its bounds the scan
    is split into `num_partitions` parallel range queries instead of one connection."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
