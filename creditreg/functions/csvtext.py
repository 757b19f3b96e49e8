"""CSV text handling inside Spark expressions.

Lake files are read from their raw bytes so that the audit sees exactly what
is stored (byte-order marks, blank lines, invalid UTF-8) - things Spark's CSV
reader would hide or repair.

* Lines end with CRLF, LF or a lone CR; a final line end does not start a line.
* Fields are comma separated; a field starting with a double quote runs to the
  matching closing quote, with ``""`` standing for one quote inside it.
* A blank line is a record with no fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"
# One field per match: a comma, then a quoted field (possessive quantifiers keep long
# values from recursing) or an unquoted run.  Lines are searched with a comma put in
# front, so that no match is empty: after an empty one the search skips a character.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'


def decode_text(content: Column) -> Column:
    """Binary content viewed as a string (bytes are kept as they are)."""
    return content.cast("string")


def is_utf8(content: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.call_function("is_valid_utf8", decode_text(content))


def text_lines(text: Column) -> Column:
    """Array of lines; a trailing line end does not add an empty last line."""
    parts = F.split(text, LINE_BREAK, -1)
    ends_with_break = text.rlike(r"[\r\n]\z")
    return F.when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def raw_fields(line: Column) -> Column:
    """Fields of one CSV line, still quoted; a blank line has no fields."""
    return F.when(line == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1))


def unquote(field: Column) -> Column:
    """Strip the surrounding quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Unquoted field values of one CSV line."""
    return F.transform(raw_fields(line), unquote)
