"""Read CSV files with differing layouts, mapping columns by the names in each file's header."""

import csv
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.operators.joins import look_up
from millrace.sources.byte_streams import map_files
from millrace.sources.csv_files import (
    RAW_LINE,
    parse_record,
    read_raw_records,
    flag_malformed_rows,
)
from millrace.sources.workspace import materialize

# Layout name -> {header name -> table column}.
Layouts = Mapping[str, Mapping[str, str]]

# Capped because each distinct header is collected to the driver and adds a branch to the plan.
MAX_HEADERS = 200
_MAX_HEADER_BYTES = 2**16


def _read_header(file: BinaryIO) -> Iterator[tuple[str]]:
    """Yield the first non-blank line, without reading the rest of the file."""
    while line := file.readline(_MAX_HEADER_BYTES):
        if (text := line.decode("utf-8-sig", "replace").rstrip("\r\n")).strip():
            yield (text,)
            return


def _match_layout(header: list[str], layouts: Layouts, file: str) -> str:
    mismatches = {}
    for layout, columns in layouts.items():
        mismatches[layout] = [name for name in columns if header.count(name) != 1]
        if not mismatches[layout]:
            return layout
    closest_layout = min(mismatches, key=lambda layout: len(mismatches[layout]))
    names = ", ".join(mismatches[closest_layout])
    raise ValueError(
        f"the header of {file} lacks or repeats {names} of layout {closest_layout}"
    )


def _parse_with_layout(
    header_line: str, file: str, fields: StructType, layouts: Layouts
) -> Column:
    """Parse a record with this header into `fields`, plus its layout and expected ``width``."""
    (header,) = csv.reader([header_line])
    layout = _match_layout(header, layouts, file)
    file_fields = [
        (
            fields[layouts[layout][name]]
            if name in layouts[layout]
            else StructField(f"unused_{position}", StringType())
        )
        for position, name in enumerate(header)
    ]

    def to_table_schema(row: Column) -> Column:
        values = [row[name].alias(name) for name in (*fields.names, RAW_LINE)]
        return F.struct(
            F.lit(layout).alias("layout"), *values, F.lit(len(header)).alias("width")
        )

    # Wrap the record in a single-element array so it is parsed once rather than once per field.
    parsed = F.transform(
        F.array(parse_record("record", StructType(file_fields))), to_table_schema
    )
    return F.when(F.ltrim("record", F.lit("\ufeff")) != header_line, parsed)


def read_mapped_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    layouts: Layouts,
    multi_line: bool = False,
) -> DataFrame:
    """Read all plain and gzip files under `path` in one scan, tagging each row with its `layout`.

    Each file uses the first layout whose names all appear exactly once in its header, in any order;
    extra columns are ignored. A file with no matching layout raises ValueError. Malformed lines get
    null values, with ``fault`` and ``raw_line`` as in `flag_malformed_rows`. Repeated header lines
    are skipped.
    """
    fields = StructType.fromDDL(schema)
    if not layouts or any(
        sorted(mapping.values()) != sorted(fields.names) for mapping in layouts.values()
    ):
        raise ValueError(
            f"each layout must map one name to each of {', '.join(fields.names)}"
        )

    file_headers = materialize(map_files(spark, path, _read_header, "header string"))
    distinct_headers = file_headers.groupBy(F.xxhash64("header"), "header").agg(
        F.min("file_path")
    )
    headers = distinct_headers.limit(MAX_HEADERS + 1).collect()
    if len(headers) > MAX_HEADERS:
        raise ValueError(
            f"the files below {path} have more than {MAX_HEADERS} different headers"
        )
    if not headers:
        columns = f"layout string, {schema}, {RAW_LINE} string, fault string"
        return spark.createDataFrame([], columns)
    branches = [
        F.when(
            F.col("kind") == header_hash,
            _parse_with_layout(header_line, file, fields, layouts),
        )
        for header_hash, header_line, file in headers
    ]
    header_hashes = file_headers.select("file_path", F.xxhash64("header").alias("kind"))
    records = look_up(
        read_raw_records(spark, path, multi_line),
        header_hashes,
        ["file_path"],
        ["record"],
    )
    parsed_df = records.select(F.inline(F.coalesce(*branches)))
    return flag_malformed_rows(parsed_df, fields.names, F.col("width")).drop("width")
