"""Reader for CSV files with a header row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    format_string,
    get,
    lit,
    raise_error,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.errors import InvalidInputError
from tillhouse.functions.csv_text import marker_to_null, infer_column_type, split_cells
from tillhouse.functions.numbers import raise_cast_error
from tillhouse.functions.times import coerce_timestamp
from tillhouse.operators.columns import (
    column,
    make_unique_name,
    with_column_evaluated_once,
)
from tillhouse.sources.csv_records import (
    ReadStrategy,
    choose_read_strategy,
    read_records,
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read a file, directory or glob of CSV files that share the same header.

    Missing-value markers become null and short records are padded with nulls. The job fails on a
    record with extra fields, a mismatched header or a value that cannot be cast to its type. For
    single-file input, blank column names become `unnamed` and duplicate names get a suffix.

    `schema` declares types by column name, as in "id bigint, phone string". Undeclared columns
    are inferred as the narrowest type that fits all their values, which requires an extra scan.

    Records may end in LF or CRLF, even mixed within a file, and quoted text is preserved. Large
    files are split across tasks. Set `multi_line=False` only if no field contains a line break;
    it skips the scan that checks for them, as does declaring every column with a non-string type.
    """
    declared_fields = StructType.fromDDL(schema) if schema else []
    types = {field.name: field.dataType.simpleString() for field in declared_fields}
    raw_df = _read_cells(spark, path, types, multi_line)
    if undeclared := [name for name in raw_df.columns if name not in types]:
        inferred = raw_df.agg(
            *(infer_column_type(column(name)) for name in undeclared)
        ).first()
        types.update(zip(undeclared, inferred))
    return raw_df.select(
        *(_cast_column(name, types[name]).alias(name) for name in raw_df.columns)
    )


def _read_cells(
    spark: SparkSession, path: str, types: dict[str, str], multi_line: bool
) -> DataFrame:
    preview_df = spark.read.csv(path, escape='"', multiLine=True)
    raw_header = list(preview_df.first() or ())
    if not raw_header:
        raise InvalidInputError(f"{path} holds no CSV header")
    header = []
    for name in raw_header:
        header.append(make_unique_name(name or "unnamed", header))
    # Spark can only validate headers across files if the column names are unchanged.
    is_renamed = header != raw_header
    if is_renamed and len(preview_df.inputFiles()) > 1:
        raise InvalidInputError(
            f"The files of {path} have blank or repeated column names"
        )

    has_strings = any(types.get(name, "string") == "string" for name in header)
    strategy = (
        choose_read_strategy(spark, path)
        if multi_line and has_strings
        else ReadStrategy.BY_LINE
    )
    if strategy == ReadStrategy.BY_RECORD:
        raw_df = _parse_records(read_records(spark, path), raw_header).toDF(*header)
    else:
        raw_df = _read_with_native_parser(
            spark, path, header, is_renamed, strategy == ReadStrategy.BY_FILE
        )
    return raw_df.select(*(marker_to_null(column(name)).alias(name) for name in header))


def _parse_records(records: DataFrame, header: list[str | None]) -> DataFrame:
    cells = col("cells")
    is_header = col("record_no") == 0

    def raise_parse_error(message: str) -> Column:
        return raise_error(format_string(f"{message} in %s: %s", "file", "record"))

    is_header_mismatch = is_header & (cells != lit([name or "" for name in header]))
    is_data = (
        when(is_header_mismatch, raise_parse_error("CSV header does not conform"))
        .when(
            size(cells) > len(header),
            raise_parse_error("Record longer than its header"),
        )
        .otherwise(~is_header)
    )
    parsed_df = with_column_evaluated_once(
        records, "cells", split_cells(col("record"))
    ).filter(is_data)
    return parsed_df.select(*(get(cells, index) for index in range(len(header))))


def _read_with_native_parser(
    spark: SparkSession,
    path: str,
    header: list[str],
    is_renamed: bool,
    multi_line: bool,
) -> DataFrame:
    # Spark marks records with too few or too many fields as corrupt; only those are re-parsed.
    corrupt_col = make_unique_name("irregular_record", header)
    records = spark.read.csv(
        path,
        schema=StructType(
            [StructField(name, StringType()) for name in [*header, corrupt_col]]
        ),
        header=True,
        enforceSchema=is_renamed,
        columnNameOfCorruptRecord=corrupt_col,
        escape='"',
        multiLine=multi_line,
    )
    raw_record = col(corrupt_col)
    has_extra_fields = raw_record.isNotNull() & (
        size(split_cells(raw_record)) > len(header)
    )
    # Referencing every column also prevents column pruning, which skips Spark's field count check.
    error_message = format_string(
        "Record longer than its header in %s: %s was read as %s",
        "_metadata.file_path",
        raw_record,
        to_json(struct(*map(column, header))),
    )
    return records.filter(assert_true(~has_extra_fields, error_message).isNull())


def _cast_column(name: str, data_type: str) -> Column:
    cell = column(name)
    if data_type == "string":
        return cell
    value = (
        coerce_timestamp(cell)
        if data_type == "timestamp_ntz"
        else cell.try_cast(data_type)
    )
    return coalesce(
        value, when(cell.isNotNull(), raise_cast_error(cell, name, data_type))
    )
