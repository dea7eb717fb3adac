"""Parse CSV text stored in a column.

Spark's CSV reader binds fields by position and uses one header for all files. Source files
reorder, add and drop columns, so each file is parsed against its own header.

A field that starts with a double quote may contain separators, line breaks and doubled quotes.
Records end in LF or CRLF. Empty lines and a leading byte-order mark are skipped. The separator
is one punctuation character and may differ from row to row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive: matching never backtracks, however long a field is.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+")?+(?:[^\SEP\r\n]++|\r(?!\n))*+'
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?=\r?\n)'
_RECORD = rf"(?:\A\x{{FEFF}})?+(?!\r?\n|\z)({_LINE_WITHOUT_QUOTES}|{_FIELD}(?:\SEP{_FIELD})*+)"


def _build_pattern(template: str, separator: Column) -> Column:
    return F.replace(F.lit(template), F.lit("SEP"), separator)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def split_records(text: Column, separator: Column) -> Column:
    """Split a file's text into an array of record strings, header first."""
    return F.regexp_extract_all(text, _build_pattern(_RECORD, separator), 1)


def split_fields(record: Column, separator: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    terminated = F.concat(record, separator)
    raw_fields = F.regexp_extract_all(
        terminated, _build_pattern(rf"({_FIELD})\SEP", separator), 1
    )
    plain_fields = F.split(record, F.concat(F.lit("\\"), separator))
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def header_fields(text: Column, separator: Column) -> Column:
    """Return the fields of a file's first record, or null if the file has no records."""
    header = F.call_function(
        "regexp_extract", text, _build_pattern(_RECORD, separator), F.lit(1)
    )
    return split_fields(F.when(header != "", header), separator)


def get_field_by_name(name: str, header: Column | str, fields: Column | str) -> Column:
    """Return the named field, or null if it is not in the header or the record is too short."""
    return F.get(fields, (F.array_position(header, name) - 1).cast("int"))
