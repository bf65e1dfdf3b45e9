"""Column expressions for raw list lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around list keys: space, tab, LF, VT, FF and CR.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii(line: str | Column) -> Column:
    """The line without leading and trailing ASCII white space; inner text untouched."""
    return F.trim(_col(line), F.lit(ASCII_SPACE))


def before_first_comma(line: str | Column) -> Column:
    """Text before the first comma, or the whole line when it has none; nothing trimmed."""
    return F.substring_index(_col(line), ",", 1)


def fixed_decimals(x: str | Column, places: int = 6) -> Column:
    """A number in fixed notation with exactly ``places`` decimals, never an exponent."""
    return F.format_string(f"%.{places}f", _col(x).cast("double"))
