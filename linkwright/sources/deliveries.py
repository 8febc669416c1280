"""Parse raw TSV lines (``file_name, line_no, line_text``) using each file's own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)

from linkwright.session import join_summary
from linkwright.sources.tables import RECORD_COLUMNS

# Matches a field and its trailing tab: either quoted with inner quotes doubled, or unquoted with no leading quote.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^\t]*+)\t'


def _split_raw_fields(line_column: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated = concat(line_column, lit("\t"))
    return when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"),
        regexp_extract_all(terminated, lit(_FIELD_PATTERN), 1),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the line number, text, column names and validity of each file's header."""
    has_each_column_once = " AND ".join(
        f"size(filter(names, name -> name = '{column}')) = 1"
        for column in RECORD_COLUMNS
    )
    return (
        lines.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            regexp_replace(min_by("line", "line_no"), r"\A\x{FEFF}", "").alias(
                "header"
            ),
        )
        .withColumn("names", transform(_split_raw_fields("header"), _unquote))
        .withColumn(
            "has_good_header", expr(f"names IS NOT NULL AND {has_each_column_once}")
        )
    )


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Parse each line after the header into a ``status`` and record columns, which are null unless it is 'ok'.

    Headers are joined to the lines, so a file does not have to be parsed in a single partition.
    """
    lines = lines.withColumn("line", regexp_replace("line_text", r"\r\z", ""))
    column_exprs = {
        column: _unquote(
            expr(f"get(fields, int(array_position(names, '{column}')) - 1)")
        )
        for column in RECORD_COLUMNS
    }
    status_sql = """CASE
        WHEN NOT has_good_header THEN 'bad_header'
        WHEN line = '' THEN 'blank'
        WHEN line = header THEN 'header'
        WHEN fields IS NULL OR size(fields) != size(names) THEN 'malformed'
        WHEN nvl(entity_id, '') = '' THEN 'no_id'
        ELSE 'ok' END"""
    return (
        join_summary(lines, _parse_headers(lines), "file_name")
        .filter("line_no != header_no")
        .withColumn("fields", _split_raw_fields("line"))
        .withColumns(column_exprs)
        .withColumn("status", expr(status_sql))
        .selectExpr(
            "file_name",
            "line_no",
            "line_text",
            "status",
            *(
                f"if(status = 'ok', {column}, NULL) AS {column}"
                for column in RECORD_COLUMNS
            ),
        )
    )
