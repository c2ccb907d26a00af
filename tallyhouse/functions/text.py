"""Column expressions for CSV record splitting, strict type parsing and length limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so matching is linear and cannot overflow the stack on any record.
_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'({_QUOTED_TEXT}"|[^,]*+),'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'
_STRICT_FIELD = rf'(?:{_QUOTED_TEXT}"|(?!["\ufeff])[^,\r\n]*+)'
_STRICT_RECORD = rf"\A{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z"
_CLOSES_IN_MID_FIELD = rf'\A{_QUOTED_TEXT}"(?!,|\r?\z)'

# Accepted formats per type. A plain cast would also accept "2025" as a date and "1e3" as an amount.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "decimal": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)",
}


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of fields. Whitespace is preserved and backslashes are literal."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape the doubled quotes inside them."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def ends_in_quotes(line: Column, starts_in_quotes: bool = False) -> Column:
    """Check whether a CSV line ends inside a quoted field. A mid-field quote does not start a quoted field."""
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.when(line.contains('"'), text.rlike(_ENDS_IN_QUOTES)).otherwise(
        starts_in_quotes
    )


def closes_in_mid_field(line: Column) -> Column:
    """Check whether a line that starts inside quotes closes them mid-field, which indicates malformed CSV."""
    return F.concat(F.lit('"'), line).rlike(_CLOSES_IN_MID_FIELD)


def normalize_csv_record(record: Column) -> Column:
    """Normalize a record so it parses as exactly one record with the same fields, regardless of adjacent lines.

    If it has a stray quote, an unquoted line break or a byte order mark, all its fields are requoted.
    """
    escaped = F.transform(
        split_fields(record), lambda field: F.replace(field, F.lit('"'), F.lit('""'))
    )
    quoted = F.concat(F.lit('"'), F.array_join(escaped, '","'), F.lit('"'))
    return F.when(record.rlike(_STRICT_RECORD), record).otherwise(quoted)


def parse(text: Column, type_name: str) -> Column:
    """Parse text as a bigint, date or decimal, returning null if it is malformed or out of range.

    Surrounding spaces are ignored, and extra decimal places are rounded with ties away from zero.
    """
    pattern = _TYPE_PATTERNS[type_name.partition("(")[0]]
    return F.when(text.rlike(rf"\A *+{pattern} *+\z"), F.trim(text).try_cast(type_name))


def exceeds_length(text: Column, limit: int) -> Column:
    """Check whether text exceeds ``limit`` code points, ignoring trailing spaces as ``VARCHAR(limit)`` does."""
    return F.length(F.rtrim(text)) > limit


def trim_to_length(text: Column, limit: int) -> Column:
    """Trim trailing spaces beyond ``limit``, returning null if the text is still too long."""
    return F.when(~exceeds_length(text, limit), F.substring(text, 1, limit))
