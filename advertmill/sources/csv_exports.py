"""CSV exports that round-trip text containing quotes, line breaks or whitespace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    left,
    lit,
    md5,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from advertmill.sources.stores import SnapshotTable

# RFC 4180 quoting. An explicit line separator stops the parser from normalizing line breaks inside values.
# A header that does not match the declared schema must fail, or values would be read into the wrong columns.
CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

_PARTITION_COLUMN = "export_file"
_MAX_FOLDER_NAME_LENGTH = 120


def sanitize_folder_name(export_name: Column) -> Column:
    """Return a folder name valid on any file system. Modified names get a hash suffix to avoid collisions."""
    sanitized = left(
        regexp_replace(export_name, r"[^\w,.-]", "_"), lit(_MAX_FOLDER_NAME_LENGTH)
    )
    return when(sanitized == export_name, sanitized).otherwise(
        concat(sanitized, lit("~"), md5(export_name))
    )


def write_jobs_csv(df: DataFrame, path: str) -> DataFrame:
    """Publish `df` as a full CSV snapshot with one folder per `export_name`, and read it back.

    Nested columns are serialized as JSON. CSV does not distinguish empty strings from null, so both read as null.
    """
    json_columns = {
        field.name: to_json(f"`{field.name}`")
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    }
    flat_df = df.withColumns(
        {**json_columns, _PARTITION_COLUMN: sanitize_folder_name(col("export_name"))}
    )
    table = SnapshotTable(
        df.sparkSession,
        path,
        partition_by=_PARTITION_COLUMN,
        file_format="csv",
        options=CSV_OPTIONS,
    )
    return table.publish(flat_df.hint("rebalance", _PARTITION_COLUMN)).drop(
        _PARTITION_COLUMN
    )
