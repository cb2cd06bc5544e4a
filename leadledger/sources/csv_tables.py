"""Read and write tables as folders of CSV files, preserving values across a round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from leadledger.cleaning.layout import get_missing_columns, mark_missing_columns
from leadledger.functions import cells
from leadledger.functions.quoting import quote_identifier
from leadledger.functions.text import WHITE_SPACE
from leadledger.schema import POSITION_COLUMN, SHEET_POSITION_COLUMNS, Entity
from leadledger.sources import folders

# Standard CSV. By default Spark escapes quotes with a backslash, trims values and drops NULs.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Quoted line breaks make a file unsplittable, so cap each file at a size one task can handle.
_ROWS_PER_FILE = 1_000_000

# An empty marker file named <prefix><column> records that the column was missing from the export.
_MISSING_FIELD_PREFIX = "_lacks-"

_POSITION_TYPES = dict.fromkeys((POSITION_COLUMN, *SHEET_POSITION_COLUMNS), "bigint")


def write_csv(df: DataFrame, folder: str) -> int:
    """Overwrite a folder with CSV files that have headers, ISO timestamps and empty null fields.

    Returns the row count, observed during the write.
    """
    observation = Observation()
    (
        df.observe(observation, count("*").alias("rows"))
        .write.mode("overwrite")
        .options(
            **_CSV_OPTIONS,
            timestampNTZFormat=_TIME_FORMAT,
            maxRecordsPerFile=_ROWS_PER_FILE,
        )
        .csv(folder, lineSep="\n")
    )
    for name in get_missing_columns(df):
        folders.create_marker(
            df.sparkSession, f"{folder}/{_MISSING_FIELD_PREFIX}{name}"
        )
    return observation.get["rows"]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files that share the same header. Without a schema, all columns are strings.

    The job fails on a mismatched header or on a record that does not match the given schema.
    Disabling ``multi_line`` makes files splittable, but values must not contain line breaks.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    )
    return reader.csv(
        path, schema=schema, mode="PERMISSIVE" if schema is None else "FAILFAST"
    )


def read_cleaned_csv(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read a cleaned CSV table for analysis.

    Column names come from the header and types from the entity. There is no schema inference, so
    IDs keep every digit. Missing-value tokens become null, and columns that were missing from the
    export are marked as missing again.
    """
    sql_types = _POSITION_TYPES | {
        field.name: field.kind.sql_type for field in entity.fields
    }
    names_by_header = {
        header: header.strip(WHITE_SPACE) for header in read_csv(spark, folder).columns
    }
    schema = ", ".join(
        f"{quote_identifier(header)} {sql_types.get(name, 'string')}"
        for header, name in names_by_header.items()
    )
    df = read_csv(spark, folder, schema).toDF(*names_by_header.values())
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    missing_columns = [
        name
        for name in entity.columns
        if folders.exists(spark, f"{folder}/{_MISSING_FIELD_PREFIX}{name}")
    ]
    return mark_missing_columns(
        df.withColumns({name: cells.text(name) for name in string_columns}),
        missing_columns,
    )
