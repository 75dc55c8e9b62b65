"""A versioned Parquet table that supports upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.sources.storage import (
    list_names,
    read_json_document,
    write_json_document,
    write_table,
)

VERSION = "version"
MANIFEST = "_manifest.json"


class _Manifest(NamedTuple):
    """Snapshot metadata for one version. ``live`` lists the versions to read for each bucket."""

    version: int
    schema: dict[str, Any]
    live: list[list[int]]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per ``key``, stored as numbered versions in ``folder``.

    Each version holds only the changed rows, hash-partitioned into buckets on the first key column,
    so upserts and lookups touch only the buckets that contain their keys. A bucket that has
    accumulated ``compact_after`` versions is compacted into the next version.

    A version is committed once its manifest is written. Rewriting a version overwrites it, so batch
    replays are idempotent. The first version fixes ``nb_buckets``, which defaults to one per core.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    compact_after: int = 16
    nb_buckets: int | None = None

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:012d}-changes"

    def _manifest(self, before: int | None = None) -> _Manifest | None:
        for name in reversed(list_names(self.spark, self.folder)):
            version_prefix = name.partition("-")[0]
            if version_prefix.isdigit() and (
                before is None or int(version_prefix) < before
            ):
                if document := read_json_document(
                    self.spark, f"{self.folder}/{name}/{MANIFEST}"
                ):
                    return _Manifest(**document)
        return None

    def _bucket(self, nb_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(nb_buckets)).cast("int")

    def _rows(self, manifest: _Manifest, buckets: Iterable[int]) -> DataFrame:
        """Read all live versions of the rows in the given buckets."""
        paths = [
            f"{self._path(v)}/bucket={b}" for b in buckets for v in manifest.live[b]
        ]
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc(VERSION))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def last_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below ``before``, if given), or None."""
        manifest = self._manifest(before)
        return manifest and manifest.version

    def has_version(self, version: int) -> bool:
        """Return whether this exact version has been committed."""
        return self.last_version(before=version + 1) == version

    def read(self) -> DataFrame:
        """Return the latest row for each key, with the ``version`` that last wrote it."""
        manifest = self._manifest()
        if not manifest:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder}")
        return self._newest(self._rows(manifest, range(len(manifest.live))))

    def look_up(
        self, lookup_keys: DataFrame, before: int, like: DataFrame
    ) -> DataFrame:
        """Return the latest rows that match ``lookup_keys``, from versions below ``before``.

        ``lookup_keys`` must include the first key column and may include others. ``like`` supplies
        the table's schema for the empty result when there is no earlier version.
        """
        manifest = self._manifest(before)
        if not manifest:
            return like.limit(0)
        [buckets] = lookup_keys.agg(
            F.collect_set(self._bucket(len(manifest.live)))
        ).first()
        stored_df = self._rows(manifest, buckets)
        join_conditions = [
            stored_df[name].eqNullSafe(lookup_keys[name])
            for name in lookup_keys.columns
        ]
        return self._newest(
            stored_df.join(lookup_keys, join_conditions, "left_semi")
        ).drop(VERSION)

    def upsert(self, version: int, df: DataFrame) -> DataFrame:
        """Upsert ``df`` (one row per key) as ``version`` and return its rows as stored."""
        df = df.withColumn(VERSION, F.lit(version).cast("long"))
        prev_manifest = self._manifest(version)
        nb_buckets = self.nb_buckets or self.spark.sparkContext.defaultParallelism
        live_versions = (
            prev_manifest.live if prev_manifest else [[] for _ in range(nb_buckets)]
        )
        to_compact = [
            bucket
            for bucket, versions in enumerate(live_versions)
            if len(versions) >= self.compact_after
        ]
        if to_compact:
            df = self._newest(df.unionByName(self._rows(prev_manifest, to_compact)))
        # Rebalancing keeps the file count per bucket low but splits buckets skewed by a hot key.
        bucketed_df = df.withColumn("bucket", self._bucket(len(live_versions))).hint(
            "rebalance", "bucket"
        )
        stored_df = write_table(bucketed_df, self._path(version), ["bucket"])
        for bucket in to_compact:
            live_versions[bucket].clear()
        for name in list_names(self.spark, self._path(version)):
            if name.startswith("bucket="):
                live_versions[int(name.removeprefix("bucket="))].append(version)
        manifest = _Manifest(version, df.schema.jsonValue(), live_versions)
        write_json_document(
            self.spark, f"{self._path(version)}/{MANIFEST}", manifest._asdict()
        )
        return stored_df.filter(F.col(VERSION) == version).drop(VERSION, "bucket")
