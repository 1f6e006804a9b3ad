"""Column expressions for parsing CSV text (RFC 4180) and its cells."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_or,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from tillhouse.functions.numbers import is_decimal_text, is_integer_text

# Strings that export tools write for missing values. Matching is case-sensitive.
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

# Possessive quantifiers keep matching to linear time and constant stack space on any input.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\z){_CELL}(?:,{_CELL})*+"
# A record may be preceded by a byte order mark (at the start of the file) and line endings.
_RECORD_SEPARATOR = r"(?:\A\x{FEFF})?+(?:\r?\n)*+"
# Match a line in which every quoted cell has a closing quote.
_CLOSED_CELL = rf'(?:{_QUOTED}|(?!"))[^,]*+'
_CLOSED_LINE = rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z"


def is_null_marker(cell: Column) -> Column:
    return cell.isin(*NULL_MARKERS)


def marker_to_null(cell: Column) -> Column:
    return when(~is_null_marker(cell), cell)


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line break after this line is part of a quoted cell."""
    normalized = concat(lit('"'), line) if starts_in_quotes else line
    return when(line.contains('"'), ~normalized.rlike(_CLOSED_LINE)).otherwise(
        starts_in_quotes
    )


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, preserving quoted line breaks and skipping empty lines."""
    return regexp_extract_all(text, lit(rf"\G{_RECORD_SEPARATOR}({_RECORD})"), 1)


def split_into_chunks(text: Column, records_per_chunk: int) -> Column:
    """Split CSV text at record boundaries. Each chunk after the first starts with a line ending."""
    chunk_pattern = rf"\G(?:{_RECORD_SEPARATOR}{_RECORD}){{1,{records_per_chunk}}}+"
    return regexp_extract_all(text, lit(chunk_pattern), 0)


def first_record(text: Column) -> Column:
    """Return the first raw record, or an empty string if there are no records."""
    return regexp_extract(text, rf"\A{_RECORD_SEPARATOR}({_RECORD})", 1)


def split_cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    raw_cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )


def header_cells(text: Column) -> Column:
    """Return the cells of the first record, or an empty array if there are no records."""
    header = first_record(text)
    return when(header != "", split_cells(header)).otherwise(array())


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(cell)


def infer_column_type(cell: Column) -> Column:
    """Return an aggregate expression that infers a column's type from its non-null cells.

    Tries bigint, double, boolean and string in order. An all-null column is inferred as double.
    """
    integer_bit = 1
    decimal_bit = 2
    boolean_bit = 4
    string_bit = 8
    type_mask = bit_or(
        when(cell.isNull(), 0)
        .when(is_integer_text(cell), integer_bit)
        .when(is_decimal_text(cell), decimal_bit)
        .when(cell.rlike(r"(?i)\A(?:true|false)\z"), boolean_bit)
        .otherwise(string_bit)
    )
    return (
        when(type_mask == integer_bit, "bigint")
        .when(type_mask <= integer_bit + decimal_bit, "double")
        .when(type_mask == boolean_bit, "boolean")
        .otherwise("string")
    )
