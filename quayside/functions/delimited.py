"""Expressions for parsing CSV text into records and fields, and serializing fields back to text.

Spark's CSV reader uses one encoding and one header for all files in a scan, and reports neither
record numbers nor field counts. Exports vary in encoding and header from file to file and are
validated on exactly those values, so they are parsed with these expressions instead.

A quote opens a quoted section only at the start of a field; anywhere else it is literal. Every repeated group
is possessive, so a field of any length is matched without backtracking.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    call_function,
    concat,
    concat_ws,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from quayside.functions.arrays import let, string_array_literal
from quayside.functions.missing import null_if_missing

# In these patterns ";" is a placeholder for the separator.
_OPEN_QUOTE = r'"(?>[^"]*)(?:""[^"]*)*+'
_FIELD = rf'(?:{_OPEN_QUOTE}")?+[^;]*'
_RECORD = rf'(?:[^"\r\n]+|(?<![^;\n]){_OPEN_QUOTE}"|"|\r(?!\n))++'
_OPEN_ENDED_RECORD = rf'(?:[^"\r\n]+|(?<![^;\n]){_OPEN_QUOTE}"?|"|\r(?!\n))++'


def _with_separator(pattern: str, separator: Column) -> Column:
    return call_function(
        "concat_ws",
        separator,
        string_array_literal(pattern.replace(";", r"\;").split(";")),
    )


def split_records(text: Column, separator: Column, open_ended: bool = False) -> Column:
    """Split text into records, header included, on LF or CRLF outside quotes. Empty lines are skipped.

    An unclosed quote is treated as a literal. If the text is only a chunk of a file, set `open_ended` so
    that the quoted section extends to the end of the chunk instead.
    """
    return regexp_extract_all(
        text,
        _with_separator(_OPEN_ENDED_RECORD if open_ended else _RECORD, separator),
        0,
    )


def first_record(text: Column, separator: Column) -> Column:
    """Return the header record, or null if there is none. Cheaper than splitting all records."""
    extracted = regexp_extract_all(
        text, _with_separator(rf"\A(?:\r?\n)*+({_RECORD})", separator), 1
    )
    return get(extracted, 0)


def header_length(text: Column, separator: Column, open_ended: bool = True) -> Column:
    """Count the characters up to and including the header's line ending. Null if the text ends before that."""
    record_pattern = _OPEN_ENDED_RECORD if open_ended else _RECORD
    extracted = regexp_extract_all(
        text, _with_separator(rf"\A(?:\r?\n)*+{record_pattern}\r?\n", separator), 0
    )
    return length(get(extracted, 0))


def closes_quote(text: Column) -> Column:
    """Check whether text that starts inside a quoted section contains the closing quote."""
    return replace(text, lit('""')).contains('"')


def split_fields(record: Column, separator: Column) -> Column:
    """Split a record into fields. Quotes are kept so that `unquote` only runs on the fields that are used."""
    quote_aware = regexp_extract_all(
        concat(separator, record), _with_separator(f";({_FIELD})", separator), 1
    )
    return when(record.contains('"'), quote_aware).otherwise(
        split(record, _with_separator(";", separator))
    )


def field_at(record: Column, separator: Column, index: Column) -> Column:
    """Return the still-quoted field at a zero-based index, or null if absent. Later fields are not parsed."""
    skip_pattern, capture_pattern = (
        _with_separator(part, separator)
        for part in (rf"\A(?>{_FIELD};)", f"({_FIELD})")
    )
    pattern = concat(skip_pattern, lit("{"), index, lit("}"), capture_pattern)
    return when(index >= 0, get(regexp_extract_all(record, pattern, 1), 0))


def is_long(record: Column, separator: Column, max_fields: Column) -> Column:
    """Check whether a record has more than `max_fields` fields. Only records with enough separators are split."""
    separator_count = octet_length(record) - octet_length(replace(record, separator))
    return when(
        separator_count >= max_fields,
        array_size(split_fields(record, separator)) > max_fields,
    ).otherwise(False)


def unquote(field: Column) -> Column:
    """Strip a field's outer quotes and unescape the doubled quotes inside them."""
    inner = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), inner).otherwise(field)


def values_at(fields: Column, indices: Column) -> Column:
    """Return the unquoted field values at `indices`, with null for missing values and out-of-range indices."""
    selected = let(
        fields, lambda bound: transform(indices, lambda index: get(bound, index))
    )
    return transform(transform(selected, unquote), null_if_missing)


def quote(value: Column) -> Column:
    """Wrap a value in quotes, doubling any embedded quotes."""
    return concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))


def landing_line(values: Column) -> Column:
    """Serialize an array of values as a line in the landing format: pipe-delimited, with every field quoted."""
    return array_join(transform(values, quote), "|", '""')


def to_csv_line(values: Column) -> Column:
    """Serialize an array of values as a comma-separated line, quoting only where needed."""
    fields = transform(
        values,
        lambda value: when(value.rlike(r'[",\r\n]'), quote(value)).otherwise(value),
    )
    return array_join(fields, ",", "")


def build_file_text(header: Column, lines: Column) -> Column:
    """Build file contents from a header and an array of data lines, terminating each line with LF."""
    return concat(concat_ws("\n", header, lines), lit("\n"))
