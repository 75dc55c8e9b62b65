"""Exact deduplication against a persistent digest index, using only Spark SQL.

The index is a Parquet table, bucketed and sorted by digest. Each batch is reduced to one candidate
per digest, and a sort-merge anti-join against the index finds the new digests to append. Neither
the texts nor the index are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.documents import (
    id_sort_key,
    filter_kept_rows,
    row_key,
    sanitize_text,
)
from cohortloom.operators.joins import salted_join
from cohortloom.runtime import materialize
from cohortloom.sources.storage import (
    exists,
    get_file_system,
    read_json_document,
    write_json_document,
)

WHITE_SPACE = " \t\n\v\f\r"

_ENTRY_TYPE = "digest BINARY, keep_id BIGINT"


def text_digest() -> Column:
    """Return the SHA-256 digest of the text with ASCII whitespace removed."""
    text = sanitize_text()
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char))
    return F.unhex(F.sha2(text, 256))


class DigestIndex:
    """Persistent mapping from each ingested text's digest to the id of the retained document.

    The index is created at ``path`` if it does not exist. ``nb_buckets`` is fixed at creation and
    defaults to the session's shuffle partition count. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, nb_buckets: int | None = None
    ) -> None:
        self.spark, self.path = spark, path
        layout = read_json_document(spark, f"{path}/layout.json")
        if layout is None:
            nb_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            layout = {"nb_buckets": nb_buckets or nb_partitions}
            write_json_document(spark, f"{path}/layout.json", layout)
        self.nb_buckets = layout["nb_buckets"]
        if nb_buckets not in (None, self.nb_buckets):
            raise ValueError(f"The index at {path} has {self.nb_buckets} buckets")

    @contextmanager
    def table(self) -> Iterator[str]:
        """Yield a temporary table name for the index. Spark needs the catalog to use bucketing."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        fs, location = get_file_system(self.spark, f"{self.path}/digests")
        fs.mkdirs(location)
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_ENTRY_TYPE}) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.nb_buckets} BUCKETS"
            " LOCATION {location}",
            location=fs.makeQualified(location).toString(),
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def merge_join(self, candidates: DataFrame, table_name: str, how: str) -> DataFrame:
        """Join ``candidates`` to the index on ``digest`` with a bucketed sort-merge join."""
        bucketed = candidates.repartition(self.nb_buckets, "digest")
        return bucketed.join(self.spark.table(table_name).hint("merge"), "digest", how)

    def _decide(self, docs: DataFrame) -> DataFrame:
        rows = materialize(
            docs.select(
                row_key(),
                text_digest().alias("digest"),
                F.length(sanitize_text()).alias("length"),
                F.monotonically_increasing_id().alias("serial"),
            )
        )
        sort_key = F.struct(
            -F.col("length"), id_sort_key("row.doc_id"), "row", "serial"
        )
        groups = materialize(
            rows.groupBy("digest")
            .agg(F.min(sort_key).alias("best"), F.count("*").alias("group_size"))
            .selectExpr(
                "digest",
                "group_size",
                "best.row.doc_id AS best_id",
                "best.serial AS best",
            )
        )
        with self.table() as table_name:
            new_entries = self.merge_join(
                groups.select("digest", "best_id"), table_name, "left_anti"
            )
            new_entries.write.insertInto(table_name)
            groups = materialize(self.merge_join(groups, table_name, "inner"))
        is_kept = F.expr("serial = best AND best_id <=> keep_id")
        return salted_join(rows, groups, ["digest"], "serial").withColumn(
            "kept", is_kept
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Ingest a batch and return ``doc_id, keep_id, group_size, kept, digest`` for each row.

        Texts that differ only in whitespace are duplicates; null is treated as empty. An already
        indexed text keeps its original document. Otherwise the row with the most code points is
        kept, with ties broken by smallest id (nulls last); identical rows are kept only once.
        ``group_size`` counts the matching texts in this batch. Other columns are ignored, and an
        empty batch is a no-op. Ingestion is idempotent: retrying a batch, e.g. after a crash,
        appends only the missing entries and returns the same result.
        """
        return self._decide(docs).select(
            "row.doc_id", "keep_id", "group_size", "kept", "digest"
        )

    def new_documents(self, docs: DataFrame) -> DataFrame:
        """Ingest a batch like ``add`` and return the retained rows with all their columns."""
        return filter_kept_rows(docs, self._decide(docs))

    def compacted(self, path: str, nb_buckets: int | None = None) -> DigestIndex:
        """Write a compacted copy to a new ``path``, with one sorted file per bucket.

        Each batch adds a file to every bucket it touches, and an index may outgrow its
        ``nb_buckets``. Compaction addresses both. The copy is only complete once this method
        returns, and the source index is not modified.
        """
        if exists(self.spark, path):
            raise FileExistsError(f"{path} is already in use")
        target = DigestIndex(self.spark, path, nb_buckets or self.nb_buckets)
        if exists(self.spark, f"{self.path}/digests"):
            entries = self.spark.read.schema(_ENTRY_TYPE).parquet(
                f"{self.path}/digests"
            )
            with target.table() as table_name:
                entries.repartition(target.nb_buckets, "digest").write.insertInto(
                    table_name
                )
        return target
