"""Strict parsing of landed text into typed columns.

All parsers are built from Spark's own expressions, so they stay inside
whole-stage code generation. A value that does not parse becomes NULL; the
data-quality rules then decide whether the row is kept, dropped or fails the
update.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with a dot as separator and an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An integer: optional sign, then digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# An ISO calendar date.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def parse_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` strictly; other formats and impossible dates give NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Convert decimal text to ``decimal(precision, scale)``, rounding half up.

    Text that is not a decimal number with a dot (for example ``12,50`` or
    ``10%``) and values that overflow the type give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def parse_int(c: str | Column) -> Column:
    """Convert numeric text to int, truncating any fraction toward zero.

    ``3.0`` gives 3 and ``-3.9`` gives -3; words such as ``two`` give NULL.
    """
    c = _col(c)
    # The fraction is cut from the text, since a cast would round a long one up.
    whole = F.regexp_replace(c, r"^([+-]?)(\d*)\.\d*$", "$10$2")
    return F.when(c.rlike(DECIMAL_TEXT), whole.try_cast("decimal(38,18)").try_cast("int"))
