"""Column expressions for parsing CSV text whose schema can vary from row to row.

`from_csv` requires one schema for all rows and silently repairs malformed quoting, so it can
neither use each file's own header nor identify the lines to quarantine.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from wattshed.functions.measures import finite

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
_LENIENT_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'
_DECIMAL_PATTERN = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def split_lines(content: Column) -> Column:
    """Split text into lines, keeping blank lines and stripping a leading byte-order mark."""
    without_bom = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return split(replace(without_bom, lit("\r\n"), lit("\n")), "\n")


def split_fields(line: Column, lenient: bool = False) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the quoting is malformed.

    If `lenient`, a quote inside an unquoted field is treated as a literal character.
    """
    field_pattern = _LENIENT_FIELD_PATTERN if lenient else _FIELD_PATTERN
    matches = regexp_extract_all(concat(line, lit(",")), lit(f"({field_pattern}),"), 1)
    is_well_formed = line.rlike(rf"^{field_pattern}(?:,{field_pattern})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, matches)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with no surrounding whitespace; otherwise return null."""
    return finite(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))
