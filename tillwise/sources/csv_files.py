"""Read and write CSV files with headers. A source is a file or a folder of files sharing a header.

All files use the same read path regardless of size, with one task per block. Reads are
all-or-nothing: records are never skipped or truncated.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    left,
    lit,
    min_by,
    row_number,
    size,
    split,
    when,
    zeroifnull,
)

from tillwise.functions.times import format_timestamp
from tillwise.operators.ranking import assign_row_numbers
from tillwise.runtime import storage
from tillwise.runtime.scratch import materialize
from tillwise.schemas import SOURCE_ROW
from tillwise.sources.csv_fields import (
    LENIENT_FIELD_PATTERN,
    WRITE_OPTIONS,
    infer_types,
    is_well_formed,
    split_fields,
    cast_field,
)
from tillwise.sources.csv_lines import (
    EXCERPT_LENGTH,
    UnreadableSourceError,
    whole_records,
)

# Maximum records per compressed file, since each one must be read by a single task.
COMPRESSED_FILE_RECORDS = 250_000


class HeaderError(UnreadableSourceError):
    """Raised when a CSV header is absent, is malformed, or has missing or duplicate columns."""


def read_fields(
    spark: SparkSession, path: str, number_from: int | None = None
) -> DataFrame:
    """Read a CSV source as string columns named by its header. Missing trailing fields are null.

    The files are parsed once and materialized as Parquet on shared storage. If ``number_from`` is
    set and the source has no ``SOURCE_ROW`` column, rows are numbered consecutively in file order,
    then record order. Malformed quoting, extra fields or mismatched headers raise
    ``UnreadableSourceError``. A quote inside an unquoted field, as in ``15" tv``, is a literal.
    """
    header = _read_column_names(spark, path)
    fields = [f"field_{i}" for i in range(len(header))]
    records = _validate_and_drop_headers(
        _parse_file_records(whole_records(spark, path), header, fields)
    )
    if number_from is None or SOURCE_ROW in header:
        return records.select(*fields).toDF(*header)
    numbered_df = assign_row_numbers(
        records, "block", "serial", SOURCE_ROW, number_from
    )
    return numbered_df.select(*fields, SOURCE_ROW).toDF(*header, SOURCE_ROW)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] | None = None,
    number_from: int | None = None,
) -> DataFrame:
    """Read a CSV source with ``read_fields`` and cast its columns. Invalid values become null.

    ``columns`` maps the required columns to their types; other columns remain strings.
    If it is omitted, the types are inferred from all values.
    """
    raw_df = read_fields(spark, path, number_from)
    if columns is None:
        columns = dict(
            infer_types(raw_df).select("column_name", "inferred_type").collect()
        )
    missing_columns = [name for name in columns if name not in raw_df.columns]
    if missing_columns:
        raise HeaderError(f"{path} lacks the columns {', '.join(missing_columns)}")

    string_columns = [name for name, dtype in raw_df.dtypes if dtype == "string"]
    dtypes = {
        **dict.fromkeys(string_columns, "string"),
        **columns,
        SOURCE_ROW: "bigint",
    }
    return raw_df.withColumns(
        {name: cast_field(name, dtypes[name]) for name in string_columns}
    )


def count_records(spark: SparkSession, path: str) -> int:
    """Count the records, excluding headers, without parsing their fields."""
    file_counts = (
        whole_records(spark, path, with_text=False).groupBy("block.file").count()
    )
    return file_counts.agg(zeroifnull(F.sum(col("count") - 1))).first()[0]


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite ``path`` with a folder of CSV files with headers, writing nulls as empty fields.

    If the path contains anything other than previous job output, fail without modifying it.
    """
    storage.require_replaceable(df.sparkSession, path)
    timestamps = {
        c: format_timestamp(c) for c, dtype in df.dtypes if dtype == "timestamp_ntz"
    }
    writer = df.withColumns(timestamps).write.options(**WRITE_OPTIONS)
    if compression:
        writer = writer.options(
            compression=compression, maxRecordsPerFile=COMPRESSED_FILE_RECORDS
        )
    writer.csv(path, mode="overwrite", header=True)


def _read_column_names(spark: SparkSession, path: str) -> list[str]:
    if not storage.exists(spark, path):
        raise FileNotFoundError(path)
    header_row = spark.read.text(path).filter("value != ''").first()
    if header_row is None:
        raise HeaderError(f"{path} has no header")
    try:
        names = next(csv.reader([header_row.value], strict=True))
    except csv.Error as error:
        raise HeaderError(f"{path} has a broken header: {error}") from error
    if len({name.lower() for name in names}) < len(names):
        raise HeaderError(f"{path} repeats a column name")
    return names


def _parse_file_records(
    records: DataFrame, header: list[str], fields: list[str]
) -> DataFrame:
    """Parse records into ``block``, ``serial``, ``damage`` (parse error), fields and ``is_header``.

    Records without quotes can be split on commas, so only the rest need the CSV parser.
    """
    record = col("value")
    is_unquoted = ~(record.contains('"') | record.contains("\r"))
    split_df = records.withColumns(
        {
            "bare": split(when(is_unquoted, record), ",", len(header) + 1),
            "quoted": split_fields(when(~is_unquoted, record), fields),
        }
    )
    needs_validation = isnull("bare") | (size("bare") > len(header))
    parse_error = when(needs_validation, _record_error(record, len(header))).alias(
        "damage"
    )
    values = (
        expr(f"IF(get(bare, {i}) != '', get(bare, {i}), quoted.{field}) AS {field}")
        for i, field in enumerate(fields)
    )
    field_strings = [coalesce(field, lit("")) for field in fields]
    # Short-circuit on the first field to avoid building an array for most records.
    is_header = (field_strings[0] == header[0]) & (array(*field_strings) == lit(header))
    parsed_df = split_df.select("block", "serial", parse_error, *values)
    return materialize(parsed_df.withColumn("is_header", is_header))


def _record_error(record: Column, max_fields: int) -> Column:
    """Return an error message with an excerpt of the record, or null if the record is valid."""
    has_valid_quoting = is_well_formed(record, field=LENIENT_FIELD_PATTERN)
    reason = when(has_valid_quoting, "more fields than the header").otherwise(
        "broken quoting"
    )
    message = concat(reason, lit(" in the record "), left(record, lit(EXCERPT_LENGTH)))
    return when(~is_well_formed(record, max_fields, LENIENT_FIELD_PATTERN), message)


def _validate_and_drop_headers(df: DataFrame) -> DataFrame:
    """Validate all files, then drop the header row from each."""
    # Use only numeric aggregates per block: strings or structs would force a sort of all records.
    block_stats = df.groupBy("block.file", "block.file_block_start").agg(
        expr("min(serial) <=> min(IF(is_header, serial, NULL))").alias("headed"),
        count("damage").alias("damaged"),
        count_if("is_header").alias("headers"),
    )
    file_stats = block_stats.groupBy("file").agg(
        min_by("headed", "file_block_start").alias("headed"),
        F.sum("damaged").alias("damaged"),
        F.sum("headers").alias("headers"),
    )
    invalid_file = expr("IF(damaged > 0 OR NOT headed, struct(file, headed), NULL)")
    first_invalid, max_headers = file_stats.agg(
        F.min(invalid_file), F.max("headers")
    ).first()
    if first_invalid:
        file, has_valid_header = first_invalid
        error_df = df.filter(col("block.file") == file).agg(F.min("damage"))
        reason = error_df.first()[0] if has_valid_header else "another header"
        raise UnreadableSourceError(f"{file} has {reason}")
    records = df.filter("NOT is_header")
    if max_headers == 1:
        return records
    # Keep data rows that happen to match the header.
    row_num = row_number().over(
        Window.partitionBy("block.file").orderBy("block", "serial")
    )
    return records.union(
        df.filter("is_header").withColumn("n", row_num).filter("n > 1").drop("n")
    )
