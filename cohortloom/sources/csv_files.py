"""Read delivered CSV files as rows of ``file_id``, ``file_name``, ``layout`` and ``content``.

The source is either a folder of raw files or an archive table. A large file is split into several
rows, each a block of complete records with a copy of the header, so it can be parsed in parallel.
Splitting follows the parser's record boundaries, so the records match those of the unsplit file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.joins import join_lookup, salted_join
from cohortloom.operators.ordering import with_running_totals
from cohortloom.runtime import materialize
from cohortloom.sources.csv_records import (
    BEGINS_QUOTED_PATTERN,
    ENDS_QUOTED_PATTERN,
    FILE_COLUMNS,
    RECORD_PATTERN,
)
from cohortloom.sources.schemas import (
    CSV_ARCHIVE,
    CSV_FILES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    conform_to_schema,
)
from cohortloom.sources.storage import exists
from cohortloom.sources.tables import table_path

WHOLE_FILE_BYTES = 4 << 20
LINES_PER_PIECE = 4096

CSV_LOOKUP_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}

# Maps a keyword in the file name to the file's layout. The first match takes precedence.
LAYOUT_BY_KEYWORD = {
    "items": ITEMS,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
    "customers": CUSTOMERS,
    "orders": ORDERS,
}

_CHUNK_KEY = ["path", "split", "piece"]
_NEXT_RECORD_PATTERN = rf"(?:\A\uFEFF)?+(?:\r?\n)*+{RECORD_PATTERN}"


def _extract_header(content: str) -> Column:
    return F.concat(F.regexp_extract(content, _NEXT_RECORD_PATTERN, 0), F.lit("\r\n"))


def _with_file_metadata(df: DataFrame, path_col: str, content: str) -> DataFrame:
    """Project raw files to ``file_id`` (a path hash), ``file_name``, ``layout`` and ``content``."""
    basename = F.lower(F.substring_index(path_col, "/", -1))
    layout_cases = [
        F.when(basename.contains(keyword), layout)
        for keyword, layout in LAYOUT_BY_KEYWORD.items()
    ]
    return df.select(
        F.xxhash64(path_col).alias("file_id"),
        F.col(path_col).alias("file_name"),
        F.coalesce(*layout_cases, F.lit("unknown")).alias("layout"),
        F.col(content).alias("content"),
    )


def _scan_quote_states(lines: DataFrame) -> DataFrame:
    """Assign each line to a chunk (``piece``) and compute its quote-state transitions.

    ``enters`` is true if the line ends inside a quoted field when it starts outside one. ``stays``
    is true if it ends inside a quoted field when it starts inside one. ``closes`` is true if it
    closes the field it starts in, so a line that also ``stays`` ends in a different field.
    """
    line = F.col("value")
    continuation_line = F.concat(F.lit('"\n'), "value")
    has_quote = line.contains('"')
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        (has_quote & line.rlike(ENDS_QUOTED_PATTERN)).alias("enters"),
        (~has_quote | continuation_line.rlike(ENDS_QUOTED_PATTERN)).alias("stays"),
        (has_quote & continuation_line.rlike(BEGINS_QUOTED_PATTERN)).alias("closes"),
        line,
    ).withColumn("piece", F.expr(f"line div {LINES_PER_PIECE}"))


def _propagate_quote_states(lines: DataFrame) -> DataFrame:
    """Return whether each chunk ``continues`` a record and, if so, that record's ``last_line``.

    A chunk either resets the quote state to a fixed value (``settles``), preserves it or inverts it
    (``flips``). Its initial state is therefore the final state of the last resetting chunk,
    adjusted by the parity of the inversions since then.
    """
    transitions_sql = "sort_array(collect_list(if(enters OR NOT stays, struct(line, enters, stays), NULL)))"
    end_state_sql = (
        "aggregate(turns, {}, (inside, turn) -> if(inside, turn.stays, turn.enters))"
    )
    chunks = (
        lines.groupBy(*_CHUNK_KEY)
        .agg(
            F.expr(f"{transitions_sql} AS turns"),
            F.expr("bool_or(closes) AS closes"),
            F.expr("min(if(stays, NULL, line)) AS last_line"),
        )
        .withColumns(
            {
                "enters": F.expr(end_state_sql.format(False)),
                "stays": F.expr(end_state_sql.format(True)),
            }
        )
        .drop("turns")
        .withColumns(
            {"settles": F.expr("enters = stays"), "flips": F.expr("enters > stays")}
        )
    )
    counters = {
        name: F.col(name).cast("int") for name in ("settles", "flips", "closes")
    }
    chunks = materialize(
        with_running_totals(chunks, _CHUNK_KEY[1:], counters, ["path"])
    )
    reset_chunks = chunks.filter("settles").selectExpr(
        "path", "settles_upto AS nb_settled", "int(enters) + flips_upto AS parity"
    )
    keyed_chunks = chunks.withColumn(
        "nb_settled", F.expr("settles_upto - int(settles)")
    )
    begins_quoted = "(zeroifnull(parity) + flips_upto - int(flips)) % 2 = 1"
    # The parser treats an unclosed quote as literal text.
    is_closed_later = "closes_upto - int(closes) < closes_total"
    return join_lookup(
        keyed_chunks, reset_chunks, ["path", "nb_settled"], "piece", "left"
    ).selectExpr(
        *_CHUNK_KEY, f"{begins_quoted} AND {is_closed_later} AS continues", "last_line"
    )


def _regroup_lines(lines: DataFrame) -> DataFrame:
    """Regroup the lines of large files, read in parallel splits, into blocks of complete records.

    Each block (``run``) starts at the first record that begins in a chunk, so its size is bounded
    by one chunk plus one record.
    """
    lines = materialize(_scan_quote_states(lines))
    starts_block = F.expr("int(NOT continues OR last_line IS NOT NULL)")
    chunks = with_running_totals(
        _propagate_quote_states(lines), _CHUNK_KEY[1:], {"run": starts_block}, ["path"]
    )
    block_id = F.expr("run_upto - if(continues AND line <= last_line, 1, 0) AS run")
    text_sql = "array_join(sort_array(collect_list(struct(split, line, value))).value, '\\n') || '\\n'"
    blocks = materialize(
        lines.join(materialize(chunks), _CHUNK_KEY)
        .groupBy("path", block_id)
        .agg(F.expr(f"{text_sql} AS text"))
    )
    headers = (
        blocks.select(
            "path",
            F.struct("run", _extract_header("text").alias("header")).alias("first"),
        )
        .filter(F.col("first.header") != "\r\n")
        .groupBy("path")
        .agg(F.min("first").alias("first"))
    )
    return salted_join(
        blocks, materialize(headers), ["path"], "run", "left"
    ).selectExpr("path", "if(run > first.run, first.header || text, text) AS text")


def _read_raw_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    file_size = F.col("_metadata.file_size")
    whole_files = spark.read.options(**CSV_LOOKUP_OPTIONS).text(
        list(paths), wholetext=True
    )
    files = _with_file_metadata(
        whole_files.filter(file_size <= WHOLE_FILE_BYTES),
        "_metadata.file_path",
        "value",
    )
    # Scans return no rows for zero-byte files, so add an empty placeholder row for every input file.
    placeholders = spark.createDataFrame(
        pa.table({"uri": pa.array(whole_files.inputFiles(), pa.string())})
    )
    placeholders = placeholders.selectExpr(
        "replace(uri, ':///', ':/') AS path", "'' AS text"
    )
    files = files.unionByName(_with_file_metadata(placeholders, "path", "text"))
    lines = spark.read.options(**CSV_LOOKUP_OPTIONS).text(list(paths), lineSep="\n")
    lines = lines.filter(file_size > WHOLE_FILE_BYTES)
    if lines.isEmpty():
        return files
    return files.unionByName(_with_file_metadata(_regroup_lines(lines), "path", "text"))


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every ``*.csv`` file under ``folder``."""
    return _read_raw_files(spark, [folder])


def read_csv_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the files at the given literal paths, escaping any glob characters."""
    return _read_raw_files(
        spark, [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    )


def split_large_files(files: DataFrame) -> DataFrame:
    """Split large files into blocks of complete records and repartition all rows evenly.

    Parsing costs far more than this shuffle, and one row group may hold thousands of files.
    """
    is_large = F.octet_length("content") > WHOLE_FILE_BYTES
    blocks = F.regexp_extract_all(
        "content", F.lit(f"(?:{_NEXT_RECORD_PATTERN}){{1,{LINES_PER_PIECE}}}+"), 0
    )
    return (
        files.select(
            *FILE_COLUMNS,
            F.when(is_large, _extract_header("content")).alias("header"),
            F.when(is_large, blocks).otherwise(F.array("content")).alias("runs"),
        )
        .selectExpr(*FILE_COLUMNS, "header", "posexplode_outer(runs) AS (run, text)")
        .repartition("file_id", "run")
        .selectExpr(*FILE_COLUMNS, "if(run > 0, header || text, text) AS content")
    )


def read_csv_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files stored in the archive table of a data folder."""
    archive = spark.read.parquet(table_path(folder, CSV_ARCHIVE))
    return split_large_files(conform_to_schema(archive, CSV_FILES, CSV_ARCHIVE))


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive table in ``folder`` if it exists, otherwise the folder's raw CSV files."""
    if exists(spark, table_path(folder, CSV_ARCHIVE)):
        return read_csv_archive(spark, folder)
    return read_csv_folder(spark, folder)
