"""Document schema conventions and helpers shared by all corpus operators.

A document table has an integer ``doc_id`` and a ``text``; either may be null or duplicated. Null
text is treated as empty. Null ids are treated as a single id that sorts last. Other columns are
never read as input, and are overwritten if an operator adds a column with the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.runtime import broadcast_if_small, materialize_with_metrics

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
MAX_DOC_ID = 2**63 - 1


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def row_key() -> Column:
    """Build ``row``, a compact, null-safe join key that distinguishes texts sharing an id."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("row")


def id_sort_key(id_col: str = "doc_id") -> Column:
    """Return the tie-breaking sort key: ascending id, nulls last."""
    return F.coalesce(id_col, F.lit(MAX_DOC_ID))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not exist in ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for n in range(len(existing) + 1) if (name := f"_spare{n}") not in existing
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any with the same names."""
    temp_col = unused_column_name(df)
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.fieldNames()
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_doc_attributes(
    docs: DataFrame, attributes: DataFrame, nb_attribute_rows: int, how: str
) -> tuple[DataFrame, str]:
    """Join narrow ``attributes`` on ``row``, broadcasting them if small to avoid shuffling text.

    Returns the joined DataFrame and the name of the struct column holding the attributes.
    """
    struct_col = unused_column_name(docs)
    lookup = broadcast_if_small(
        attributes.select(F.struct("*").alias(struct_col)), nb_attribute_rows
    )
    return docs.join(lookup, row_key() == F.col(struct_col)["row"], how), struct_col


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter by per-row ``keep_flags`` (``row, kept``), which must keep at most one row per key."""
    drop_keys, metrics = materialize_with_metrics(
        keep_flags.groupBy("row")
        .agg(F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays"))
        .filter("NOT all_stay"),
        nb_losers=F.count("*"),
        nb_repeated=F.count_if("one_stays"),
    )
    retained, _ = join_doc_attributes(
        docs, drop_keys, metrics["nb_losers"], "left_anti"
    )
    if not metrics["nb_repeated"]:
        return retained
    duplicates, struct_col = join_doc_attributes(
        docs, drop_keys.filter("one_stays"), metrics["nb_repeated"], "inner"
    )
    full_row = F.struct("*")
    deduplicated = duplicates.groupBy(struct_col).agg(
        F.min_by(full_row, F.to_json(full_row)).alias("first")
    )
    return retained.union(deduplicated.select("first.*").drop(struct_col))
