"""Read the five shop tables from Parquet."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortloom.runtime import run_concurrently
from cohortloom.sources.schemas import SCHEMAS, conform_to_schema


class Shop(NamedTuple):
    """The five typed source tables."""

    orders: DataFrame
    customers: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by their stored table names."""
        return dict(zip(SCHEMAS, self))


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a data folder. It may be a file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table, validate its columns and cast them to their declared types."""
    return conform_to_schema(
        spark.read.parquet(table_path(folder, name)), SCHEMAS[name], name
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several source tables concurrently and return them in the requested order."""
    return run_concurrently(
        spark, [partial(read_table, spark, folder, name) for name in names]
    )


def read_shop(spark: SparkSession, folder: str) -> Shop:
    """Read all five source tables."""
    return Shop(*read_tables(spark, folder, *SCHEMAS))
