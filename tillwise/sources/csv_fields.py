"""CSV dialect options, record parsing, type casting and type inference.

The dialect is RFC 4180 in UTF-8: quotes are escaped by doubling, quoted fields may contain commas
and line breaks, backslashes are literal and whitespace is not trimmed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    from_csv,
    lit,
    regexp_substr,
    when,
)

from tillwise.functions.arithmetic import nan_to_null
from tillwise.functions.columns import ColumnOrName, as_column, label_by_index, quoted
from tillwise.operators.combine import aggregate_to_rows
from tillwise.schemas import SOURCE_ROW

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# By default the parser treats NUL as a second escape character and drops it from quoted fields.
READ_OPTIONS = {**_DIALECT, "charToEscapeQuoteEscaping": '"'}
WRITE_OPTIONS = {**_DIALECT, "lineSep": "\n"}

# Field values treated as null, quoted or not. Matching is case- and whitespace-sensitive.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Inferred types from narrowest to widest, and the patterns that match the numeric types.
_INFERRED_TYPES = ("bigint", "double", "string")
_BIGINT_PATTERN = r"\A[+-]?\d{1,18}\z"
_DOUBLE_PATTERN = r"\A[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)\z"

# Patterns for columns declared as integers. Values in files may end in ".0", because DataFrame
# libraries write integer columns containing nulls as floats.
_RECORD_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_FILE_INTEGER_PATTERN = r"\A[+-]?\d+(?=(?:\.0*)?\z)"

# One field, quoted or unquoted. Possessive quantifiers keep matching linear-time on long fields.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
STRICT_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'
# In files, an unquoted field may also contain quotes after its first character.
LENIENT_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!")[^,\r\n]*+)'

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def split_fields(record: ColumnOrName, names: list[str]) -> Column:
    """Parse a CSV record into a struct of string fields with the given names."""
    return from_csv(
        record, ", ".join(f"{quoted(name)} string" for name in names), READ_OPTIONS
    )


def is_well_formed(
    record: Column, max_fields: int | None = None, field: str = STRICT_FIELD_PATTERN
) -> Column:
    """Check that ``record`` is one correctly quoted record with at most ``max_fields`` fields."""
    quantifier = "*+" if max_fields is None else f"{{0,{max_fields - 1}}}"
    return record.rlike(rf"\A{field}(?:,{field}){quantifier}\z")


def _normalize_nulls(name: str) -> Column:
    return expr(f"IF({quoted(name)} IN ({_NULL_MARKERS_SQL}), NULL, {quoted(name)})")


def cast_field(
    name: str, dtype: str, integer_pattern: str = _FILE_INTEGER_PATTERN
) -> Column:
    """Cast a string column to ``dtype``; null markers and invalid values become null."""
    text = _normalize_nulls(name)
    if dtype == "string":
        return text
    if dtype in ("int", "bigint"):
        return regexp_substr(text, lit(integer_pattern)).try_cast(dtype)
    return (
        nan_to_null(text.try_cast(dtype)) if dtype == "double" else text.try_cast(dtype)
    )


def parse_records(
    df: DataFrame, record: ColumnOrName, columns: Mapping[str, str]
) -> DataFrame:
    """Parse the CSV text in ``record``, adding the typed ``columns`` and an ``is_malformed`` flag.

    Null or empty records are dropped, and missing trailing fields are null. A record with too
    many fields or invalid quoting is malformed: all its fields are set to null instead of
    failing the job. Also supports streaming DataFrames.
    """
    record = as_column(record)
    fields = split_fields(when(~col("is_malformed"), record), list(columns))
    typed_columns = {
        name: cast_field(name, dtype, _RECORD_INTEGER_PATTERN)
        for name, dtype in columns.items()
    }
    return (
        df.filter(record != "")
        .withColumn("is_malformed", ~is_well_formed(record, len(columns)))
        .withColumn("_fields", fields)
        .select(*df.columns, "_fields.*", "is_malformed")
        .withColumns(typed_columns)
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each string column and count its missing values.

    All values are checked in a single scan. A column with no values is inferred as ``double``;
    timestamps remain strings.
    """
    return aggregate_to_rows(
        df, map(_type_inference_aggregates, df.drop(SOURCE_ROW).columns)
    )


def _type_inference_aggregates(name: str) -> dict[str, Column]:
    text = _normalize_nulls(name)
    type_rank = (
        when(text.rlike(_BIGINT_PATTERN), 1)
        .when(text.rlike(_DOUBLE_PATTERN), 2)
        .when(text.isNotNull(), 3)
    )
    return {
        "column_name": lit(name),
        "inferred_type": coalesce(
            label_by_index(F.max(type_rank), _INFERRED_TYPES), lit("double")
        ),
        "missing_values": count_if(text.isNull()),
    }
