r"""Read and write lossless CSV dumps.

A dump is UTF-8 with a header row. Fields are quoted, and embedded quotes are doubled. As in
database exports, `\N` is null, and `\\`, `\n`, `\r` and `\0` stand for a backslash, line feed,
carriage return and NUL. Each record is therefore a single line, so Spark can split a large file
across tasks, and a malformed record cannot corrupt adjacent records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ESCAPES = [("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r"), ("\0", r"\0")]
# Replace escaped backslashes with a placeholder first, so that `\\n` is not decoded as a line feed.
_UNESCAPES = [
    (r"\\", r"\s"),
    (r"\n", "\n"),
    (r"\r", "\r"),
    (r"\0", "\0"),
    (r"\s", "\\"),
]


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def write_dump(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory of CSV files."""
    escaped_cols = [
        _apply_replacements(col(name).cast("string"), _ESCAPES).alias(name)
        for name in df.columns
    ]
    df.select(*escaped_cols).write.options(**_FORMAT, quoteAll=True).csv(path)


def read_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dump with the given schema, adding a `problem` column that is null for valid records.

    If a record has too few or too many fields, `problem` contains its raw text. If a value fails to cast,
    it contains the record's fields as JSON. The read fails if a file's header does not match the schema.
    """
    raw_schema = StructType(
        [StructField(name, StringType()) for name in [*schema.names, "_unparsed"]]
    )
    raw_df = spark.read.options(
        **_FORMAT, enforceSchema=False, columnNameOfCorruptRecord="_unparsed"
    ).csv(path, raw_schema)
    parsed_cols = {
        field.name: _apply_replacements(col(field.name), _UNESCAPES).try_cast(
            field.dataType
        )
        for field in schema
    }
    cast_errors = [
        when(
            col(field.name).isNotNull() & parsed_cols[field.name].isNull(),
            concat(lit(f"bad {field.name}: "), to_json(struct(*schema.names))),
        )
        for field in schema
        if field.dataType != StringType()
    ]
    parse_error = coalesce(concat(lit("bad record: "), "_unparsed"), *cast_errors)
    return raw_df.select(
        *(column.alias(name) for name, column in parsed_cols.items()),
        parse_error.alias("problem"),
    )
