"""Read and write outputs on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_file_system(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def _overwrite_writer(frame: DataFrame) -> DataFrameWriter:
    return (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``frame`` and read it back."""
    _overwrite_writer(frame).parquet(path, partitionBy=list(partition_by) or None)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def read_committed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path``, raising if a write is in progress or was interrupted."""
    if exists(spark, f"{path}/_temporary"):
        raise FileNotFoundError(f"{path} is only half-written")
    return spark.read.parquet(path)


def write_json_lines(frame: DataFrame, path: str) -> DataFrame:
    """Write a report as JSON Lines, including null fields, and read it back."""
    _overwrite_writer(frame).json(path, ignoreNullFields=False)
    return frame.sparkSession.read.schema(frame.schema).json(path)


def write_json_document(
    spark: SparkSession, path: str, document: Mapping[str, Any]
) -> None:
    """Write settings or fitted parameters to a single indented JSON file."""
    fs, hadoop_path = get_file_system(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """The JSON file at ``path``, or None if it is missing or was left half-written."""
    fs, hadoop_path = get_file_system(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the total bytes, file count and metadata hash of the files under ``path``.

    The hash covers each file's path, length and modification time.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return [
        value or 0 for value in files.agg(F.sum("length"), F.count("*"), digest).first()
    ]
