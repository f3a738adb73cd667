"""Column expressions: strict text parsing and calendar attributes."""

from almacen.functions.parsing import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    parse_date,
    parse_decimal,
    parse_int,
    trim_spaces,
)
from almacen.functions.calendar import calendar_columns, date_key, date_from_key

__all__ = [
    "DECIMAL_TEXT",
    "INTEGER_TEXT",
    "calendar_columns",
    "date_from_key",
    "date_key",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "trim_spaces",
]
