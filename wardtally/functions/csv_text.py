"""Column expressions that parse CSV text into records and cells.

Spark's CSV reader requires the same header in all files and cannot distinguish missing cells from
empty ones. Each export has its own header and ragged records, so they are parsed with regexes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    locate,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of cell length.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+{_UNQUOTED_TEXT_PATTERN}'
_RECORD_PATTERN = rf"\G(?:\A{BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"


def split_records(text: Column) -> Column:
    """Split CSV text into records, header first, skipping any byte order mark and empty lines.

    A record ends at an LF or CRLF outside double quotes.
    """
    return regexp_extract_all(text, lit(_RECORD_PATTERN))


def cells(record: Column) -> Column:
    """Split a record into unquoted cell values."""
    unquoted = transform(_split_raw_cells(record), _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def ends_in_quoted_cell(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted cell."""
    complete_cell_pattern = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,\n]*+'
    return text.rlike(rf'\A(?:{complete_cell_pattern}[,\n])*+"{_QUOTED_TEXT_PATTERN}\z')


def extract_record_remainder(text: Column) -> Column:
    """Extract the rest of the current record from text that starts inside a quoted cell."""
    return regexp_extract(
        text,
        rf'\A{_QUOTED_TEXT_PATTERN}"?{_UNQUOTED_TEXT_PATTERN}(?:,{_CELL_PATTERN})*+',
        0,
    )


def _split_raw_cells(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL_PATTERN})"))


def _unquote(cell: Column) -> Column:
    """Unquote a cell, preserving any text after the closing quote unchanged."""
    quoted_text = regexp_extract(cell, rf'\A"({_QUOTED_TEXT_PATTERN})', 1)
    trailing_text = regexp_replace(cell, rf'\A"{_QUOTED_TEXT_PATTERN}"?', "")
    return (
        when(~cell.startswith('"'), cell)
        .when(locate('"', cell, 2) == length(cell), replace(cell, lit('"')))
        .otherwise(concat(replace(quoted_text, lit('""'), lit('"')), trailing_text))
    )
