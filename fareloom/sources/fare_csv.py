"""CSV support for fares: a lossless format and a strict parser for external files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    from_csv,
    isnotnull,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructType,
)

from fareloom.functions.dates import DATE_PATTERN
from fareloom.operators.columns import all_of
from fareloom.operators.lookup import join_lookup
from fareloom.schemas import TIDY_SCHEMA
from fareloom.sources.saved import FileFormat
from fareloom.sources.workspace import checkpoint

# Unicode reserves this code point for sentinels, so it should never appear in text.
_UNICODE_NONCHARACTER = "\uffff"

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# UTF-8 with a header and yyyy-MM-dd dates. Null is an empty field and an empty string is "".
CSV = FileFormat(
    "csv",
    # Multiline CSV is not splittable, so one task reads a whole file; cap the file size.
    write_options={**_DIALECT, "maxRecordsPerFile": "2000000"},
    # With the default `nullValue`, Spark would also read quoted empty strings as null. The sentinel
    # is never written, and it is random so that it cannot collide with real data.
    read_options={
        **_DIALECT,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    },
)

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "NaN")

# The regex that a field of each type must match. Calendar validity of dates is checked later.
_VALUE_PATTERNS = {
    DoubleType(): r"-?[0-9]++(?:\.[0-9]++)?",
    BooleanType(): r"(?i:true|false)",
    DateType(): DATE_PATTERN,
}

# A string field is either quoted, with inner quotes doubled, or unquoted, with no quotes or commas.
_TEXT_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def read_csv_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read the lines of all files in a directory, using the `fare_csv_lines` schema.

    Large files are split into blocks and read in parallel. A line's number is its position within
    its block plus the line count of the file's preceding blocks.
    """
    lines = checkpoint(
        spark.read.text(path, lineSep=line_sep).select(
            monotonically_increasing_id().alias("line_id"),
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
                "file"
            ),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line_text"),
        )
    )
    line_count = count("*").alias("size")
    first_id = F.min("line_id").alias("first_id")
    blocks = lines.groupBy("file", "block").agg(line_count, first_id)
    lines_before = F.sum("size").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("size")
    offsets = blocks.select(
        "file", "block", (lines_before + 1 - F.col("first_id")).alias("shift")
    )
    return join_lookup(lines, offsets, ["file", "block"]).select(
        "line_id",
        F.col("file").alias("file_name"),
        (F.col("line_id") + F.col("shift")).cast("int").alias("line_number"),
        "line_text",
    )


def parse_csv_lines(lines: DataFrame, schema: StructType = TIDY_SCHEMA) -> DataFrame:
    """Parse the CSV record in `line_text`, adding `is_valid` and the schema's typed columns.

    A line is valid if it is correctly quoted, has exactly the schema's fields, and each field is a
    null token or a value of its type. All parsed columns are null for an invalid line. Spark's CSV
    parser silently repairs malformed quoting and accepts ' 12' or '1e3', so lines are validated
    against a regex before parsing.
    """
    record_pattern = (
        r"\A" + ",".join(_field_pattern(field.dataType) for field in schema) + r"\z"
    )
    raw_schema = ", ".join(f"`{name}` string" for name in schema.names)
    parsed = from_csv(
        "line_text", raw_schema, {"escape": '"', "lineSep": _UNICODE_NONCHARACTER}
    )
    record = when(F.col("line_text").rlike(record_pattern), parsed)

    raw_cols = {name: F.col("_record")[name] for name in schema.names}
    raw_cols = {
        name: when(~col.isin(*NULL_TOKENS), col) for name, col in raw_cols.items()
    }
    non_string_cols = [field.name for field in schema if field.dataType != StringType()]
    is_valid = all_of(
        isnotnull("_record"),
        *(isnotnull(name) | raw_cols[name].isNull() for name in non_string_cols),
    )
    # Wrapping the parse in a generator evaluates it once per line, regardless of later filters.
    return (
        lines.withColumn("_record", explode(array(record)))
        .withColumns(
            {
                field.name: raw_cols[field.name].try_cast(field.dataType)
                for field in schema
            }
        )
        .withColumn("is_valid", is_valid)
        .select(
            *lines.columns,
            "is_valid",
            *(
                when(F.col("is_valid"), F.col(name)).alias(name)
                for name in schema.names
            ),
        )
    )


def _field_pattern(data_type: DataType) -> str:
    if data_type == StringType():
        return _TEXT_FIELD
    value_pattern = "|".join([_VALUE_PATTERNS[data_type], *NULL_TOKENS])
    return f'(?:{value_pattern}|"(?:{value_pattern})")'
