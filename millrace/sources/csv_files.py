"""Read and write UTF-8 CSV files with a header, preserving text exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Corrupt record column: holds the raw text of a record that does not match the schema.
RAW_LINE = "raw_line"

# Quotes inside a field are escaped by doubling, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": RAW_LINE}
_QUOTED_FIELD = '(?<![^,])"(?:[^"]++|"")*+"?'


def read_options(multi_line: bool) -> dict:
    """Return CSV reader options that reject a header that differs from the declared schema.

    With `multi_line`, fields may contain line breaks, but each file is then read by a single task.
    """
    return {**_DIALECT, "multiLine": multi_line, "enforceSchema": False}


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write a new folder with one file per partition, each with its own header."""
    df.write.options(**_DIALECT, compression="gzip" if gzip else "none").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Read plain or gzip CSV files. Empty fields become null; a type mismatch fails the read.

    Without a schema, the types are inferred at the cost of an extra pass.
    """
    reader = spark.read.options(**read_options(multi_line), mode="FAILFAST")
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def _with_raw_line(schema: StructType) -> StructType:
    return StructType(list(schema)).add(RAW_LINE, "string")


def flag_malformed_rows(
    df: DataFrame, columns: Sequence[str], n_fields: Column | int
) -> DataFrame:
    """Set ``fault`` and null out `columns` in each malformed row (one with a non-null `RAW_LINE`).

    The fault is too_many_fields or too_few_fields if the field count, including empty fields,
    differs from `n_fields`, and bad_number otherwise.
    """
    unquoted = F.regexp_replace(RAW_LINE, _QUOTED_FIELD, "")
    count_diff = F.regexp_count(unquoted, F.lit(",")) + 1 - n_fields
    faults = F.lit(["too_few_fields", "bad_number", "too_many_fields"])
    masked = {name: F.when(F.isnull(RAW_LINE), F.col(name)) for name in columns}
    return df.withColumns(
        {**masked, "fault": F.get(faults, F.signum(count_diff).cast("int") + 1)}
    )


def read_csv_stream(
    reader: DataStreamReader, path: str, schema: str, multi_line: bool
) -> DataFrame:
    """Stream plain or gzip CSV files, applying `flag_malformed_rows` instead of failing."""
    fields = StructType.fromDDL(schema)
    permissive_reader = reader.options(
        **read_options(multi_line), **_PERMISSIVE_OPTIONS
    )
    return flag_malformed_rows(
        permissive_reader.csv(path, _with_raw_line(fields)), fields.names, len(fields)
    )


def read_raw_records(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Return ``file_path`` and raw text of each non-blank ``record`` under `path`, headers included.

    Only the CSV reader can find the end of a multi-line record. It is given a single-field schema,
    so it returns the raw text of any record with more fields in the corrupt record column.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if multi_line:
        permissive_reader = reader.options(
            **_DIALECT, **_PERMISSIVE_OPTIONS, multiLine=True
        )
        df = permissive_reader.csv(
            path, f"value string, {RAW_LINE} string", header=False
        )
    else:
        df = reader.text(path)
    records = df.select(
        "_metadata.file_path", F.coalesce(*df.columns[::-1]).alias("record")
    )
    return records.filter(F.trim("record") != "")


def parse_record(record: Column | str, schema: StructType) -> Column:
    """Parse a CSV record into a struct, with `RAW_LINE` set if it does not match the schema."""
    options = {**_DIALECT, **_PERMISSIVE_OPTIONS, "header": False}
    return F.from_csv(record, _with_raw_line(schema).toDDL(), options)
