"""Column expressions for parsing RFC 4180 CSV where Spark's reader would hide malformed input.

A quote opens a quoted field only at the start of a field. All regex quantifiers are possessive,
so matching does not backtrack or grow the stack, regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careratio.functions.text import BYTE_ORDER_MARK

_QUOTED = r'"(?:[^"]++|"")*+"'
_RECORD = rf'(?:(?<![^,\n]){_QUOTED}|[^"\r\n]++|"|\r(?!\n))++'
_FIELD = rf"((?:{_QUOTED})?+[^,]*+),"
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'


def split_records(content: Column) -> Column:
    """Split file content into records, dropping line endings and empty lines."""
    without_bom = F.regexp_replace(content, rf"\A{BYTE_ORDER_MARK}", "")
    return F.regexp_extract_all(without_bom, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes. Most records have none and use a plain split."""
    regex_fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), 1)
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def field_count(record: Column) -> Column:
    """Count a record's fields, using `split_fields` only if it contains quotes."""
    # Finding the position of an appended sentinel field is several times faster than splitting.
    sentinel_pos = F.find_in_set(F.lit('"'), F.concat(record, F.lit(',"')))
    return F.when(record.contains('"'), F.size(split_fields(record))).otherwise(
        sentinel_pos - 1
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def has_unclosed_quote(text: Column) -> Column:
    """Return whether `text`, parsed from the start of a record, ends inside a quoted field."""
    return text.contains('"') & ~text.rlike(
        rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
    )
