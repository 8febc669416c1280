"""Read and write TSV files with headers, round-tripping strings exactly.

Fields containing a tab, a line break or a quote are quoted, with inner quotes doubled. Null is written
as an empty field and the empty string as a pair of quotes. Whitespace is never trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    concat,
    concat_ws,
    expr,
    lit,
    nvl,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from linkwright.sources import files
from linkwright.sources.quoted_text import read_records

_DIALECT = {
    "sep": "\t",
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty field as null unless ``nullValue`` is set to something else. The sentinel uses
# Unicode noncharacters, which are reserved for internal use. Unquoted empty fields are still read as null.
_NULL_SENTINEL = f"{chr(0xFDD0)}null{chr(0xFDD1)}"


@dataclass(frozen=True)
class Dialect:
    """TSV parsing options.

    ``single_line`` assumes that no field contains a line break, which avoids an extra scan of large files.
    ``no_quoting`` treats quotes as literal characters.
    """

    single_line: bool = False
    no_quoting: bool = False


def tsv_path(input_dir: str, table: str) -> str:
    """Return a table's path under ``input_dir``, for example ``train/train_source1.tsv``."""
    return f"{input_dir}/{table.split('_')[0]}/{table}.tsv"


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of TSV files with headers, overwriting existing output."""
    df.write.mode("overwrite").options(**_DIALECT).csv(path)


def read_tsv(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read a TSV file, or a folder of files with the same header, as string columns.

    Raise ``ValueError`` if any of ``required_columns`` is missing; extra columns are kept. Each file's
    header is validated again during the scan, and a record with the wrong number of fields raises an
    error. Large files are split across tasks, even if they contain multiline fields.
    """
    files.require_paths(spark, path)
    options = {
        **_DIALECT,
        "nullValue": _NULL_SENTINEL,
        "quote": "" if dialect.no_quoting else '"',
    }
    is_multiline = not (dialect.single_line or dialect.no_quoting)
    header = spark.read.options(**options, multiLine=is_multiline).csv(path).columns
    missing = [name for name in required_columns if name not in header]
    if missing:
        raise ValueError(f"{path} lacks the required columns {', '.join(missing)}")
    if is_multiline:
        return _records_to_columns(read_records(spark, path), header)
    schema = StructType([StructField(name, StringType()) for name in header])
    return (
        spark.read.options(**options, enforceSchema=False, mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )


def _records_to_columns(records: DataFrame, header: Sequence[str]) -> DataFrame:
    values = [
        expr(f"make_valid_utf8(string(get(fields, {index})))")
        for index in range(len(header))
    ]
    matches_header = array_min(
        array(*(nvl(value == name, lit(True)) for value, name in zip(values, header)))
    )
    is_first_record = expr("heads IS NOT NULL")
    has_valid_field_count = expr(f"size(fields) = {len(header)}")
    excerpt = expr("left(string(fields), 99)")
    is_data = (
        when(is_first_record & has_valid_field_count & matches_header, False)
        .when(
            is_first_record,
            raise_error(
                concat_ws(" ", "heads", lit(f"does not begin with the header {header}"))
            ),
        )
        .when(expr("size(fields) = 1 AND fields[0] IS NULL"), False)
        .when(has_valid_field_count, True)
        .otherwise(
            raise_error(concat(lit(f"a record without the fields {header}: "), excerpt))
        )
    )
    return records.filter(is_data).select(values).toDF(*header)
