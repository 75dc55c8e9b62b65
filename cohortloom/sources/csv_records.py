"""Parse CSV text into typed rows, recording a reason for every rejected record.

Spark's CSV reader applies one column order to all files, rewrites line endings inside quotes and
cannot distinguish a short record from one with empty fields. Input files vary, so records are
split with regular expressions instead, inside the JVM, and columns are resolved by header name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.sources.schemas import INTEGER, MONEY, SCHEMAS, TIMESTAMP

FILE_COLUMNS = ("file_id", "file_name", "layout")

# RFC 4180. A quote opens a quoted field only at the start of a field and is literal elsewhere. The
# quantifiers are possessive, so long fields cannot overflow the stack during matching.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_CHAR_PATTERN = r"[^,\n\uFEFF]"
RECORD_PATTERN = (
    rf'(?:[^"\r\n]++|(?<!{_FIELD_CHAR_PATTERN}){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
)
# Using the same rules, match text that ends inside a quoted field or begins with a complete one.
ENDS_QUOTED_PATTERN = rf'\A(?:[^"]++|(?<!{_FIELD_CHAR_PATTERN}){_QUOTED_FIELD_PATTERN}|(?<={_FIELD_CHAR_PATTERN})")*+"'
BEGINS_QUOTED_PATTERN = rf"\A{_QUOTED_FIELD_PATTERN}"

# Required text format for each data type.
TYPE_PATTERNS = {
    INTEGER: r"-?\d{1,9}",
    MONEY: r"-?\d{1,16}(\.\d{1,2})?",
    TIMESTAMP: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def _fields(record_sql: str) -> str:
    """Build a SQL expression that splits a record into unquoted fields."""
    raw_fields = f"regexp_extract_all({record_sql} || ',', r'((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+),', 1)"
    unquote_sql = (
        """if(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    unquoted_fields = f"transform({raw_fields}, f -> {unquote_sql})"
    return f"""if(contains({record_sql}, '"'), {unquoted_fields}, split({record_sql}, ','))"""


def _first_invalid_field_sql(schema: StructType) -> str:
    """Build SQL that reports the first ``schema`` violation in ``cells``, or null if all are valid."""
    cases = []
    for index, field in enumerate(schema):
        cell = f"cells[{index}]"
        data_type = field.dataType
        if not field.nullable:
            cases.append(f"WHEN {cell} IS NULL THEN 'missing {field.name}'")
        if data_type in TYPE_PATTERNS:
            cases.append(
                rf"WHEN {cell} IS NOT NULL AND ({cell} NOT RLIKE r'\A{TYPE_PATTERNS[data_type]}\z'"
                f" OR try_cast({cell} AS {data_type.simpleString()}) IS NULL)"
                f" THEN 'invalid {field.name}'"
            )
    return f"CASE {' '.join(cases)} END"


def parse_records(files: DataFrame) -> DataFrame:
    """Parse ``files`` into one row per record, with a placeholder row for files without records.

    An accepted record has ``cells``, its string values in the column order of its layout. A
    rejected record has ``reason`` and the raw ``record``. A byte-order mark and empty lines are
    skipped, empty fields become null, and whitespace is not trimmed.
    """
    column_cases = " ".join(
        f"WHEN '{n}' THEN array{tuple(s.names)}" for n, s in SCHEMAS.items()
    )
    validation_cases = " ".join(
        f"WHEN layout = '{n}' THEN {_first_invalid_field_sql(s)}"
        for n, s in SCHEMAS.items()
    )
    text_sql = r"if(startswith(content, '\uFEFF'), substr(content, 2), content)"
    positions_sql = f"transform(CASE layout {column_cases} END, c -> int(array_position(header, c)) - 1)"
    max_columns = max(map(len, SCHEMAS.values()))
    cells_sql = ", ".join(
        f"nullif(get(fields, get(places, {i})), '')" for i in range(max_columns)
    )
    return (
        files.selectExpr(
            *FILE_COLUMNS,
            f"regexp_extract_all({text_sql}, r'{RECORD_PATTERN}', 0) AS records",
        )
        .selectExpr("*", f"{_fields('get(records, 0)')} AS header")
        .selectExpr(
            *FILE_COLUMNS,
            "size(header) AS width",
            f"{positions_sql} AS places",
            "slice(records, 2, size(records)) AS body",
        )
        .selectExpr(*FILE_COLUMNS, "width", "places", "explode_outer(body) AS record")
        .selectExpr("*", f"{_fields('record')} AS fields")
        .selectExpr("*", f"array({cells_sql}) AS cells")
        .selectExpr(
            "*",
            "CASE WHEN record IS NULL THEN NULL"
            " WHEN places IS NULL THEN 'unknown layout'"
            " WHEN array_contains(places, -1) THEN 'header lacks a column'"
            f" WHEN size(fields) != width THEN 'wrong number of fields' {validation_cases} END AS reason",
        )
        # The generator blocks predicate pushdown, so downstream filters do not reparse each record.
        .selectExpr(
            *FILE_COLUMNS,
            "inline(array(struct(if(reason IS NULL AND record IS NOT NULL, cells, NULL) AS cells,"
            " reason, if(reason IS NULL, NULL, record) AS record)))",
        )
    )


def get_accepted_records(
    records: DataFrame, layout: str, *extra_columns: str
) -> DataFrame:
    """Return one layout's accepted records cast to its schema, with any ``extra_columns`` first."""
    cast_exprs = [
        f"CAST(cells[{index}] AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in enumerate(SCHEMAS[layout])
    ]
    return records.filter(f"layout = '{layout}' AND cells IS NOT NULL").selectExpr(
        *extra_columns, *cast_exprs
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with their source file and rejection reason."""
    return records.filter("reason IS NOT NULL").select(
        *FILE_COLUMNS, "reason", "record"
    )


def build_file_report(records: DataFrame) -> DataFrame:
    """Count accepted and rejected records per file, including files without records."""
    return records.groupBy(*FILE_COLUMNS).agg(
        F.count("cells").alias("nb_accepted"), F.count("reason").alias("nb_rejected")
    )
