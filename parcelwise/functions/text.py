"""Text expressions: trimming, markers, delimiters and locale-aware numbers.

All helpers return Column expressions built from Spark built-ins, so they run
inside whole-stage codegen. Failed conversions give null for that cell only,
never an error for the job (``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the source sheets type it: ASCII blanks plus the no-break space.
_WS = r"[\s ]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove white space (not only blanks) at both ends."""
    return F.regexp_replace(col_(c), rf"^{_WS}+|{_WS}+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes null."""
    return F.nullif(col_(c), F.lit(""))


def trim_or_null(c: Column | str) -> Column:
    """Trim white space at both ends; blank becomes null."""
    return blank_to_null(trim_ws(c))


def remove_all_ws(c: Column | str) -> Column:
    return F.regexp_replace(col_(c), f"{_WS}+", "")


def remove_literal(c: Column | str, text: str) -> Column:
    """Remove every occurrence of a literal substring (not a pattern)."""
    return F.replace(col_(c), F.lit(text), F.lit(""))


def to_double(c: Column) -> Column:
    """Text to double; anything but a plain number (``45d``, ``NaN``, ``inf``) gives null."""
    return F.when(c.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast("double"))


def parse_decimal(
    c: Column | str, decimal_mark: str = ",", thousands_mark: str | None = "."
) -> Column:
    """Parse a number typed with a locale's marks, e.g. ``45.123,50``.

    White space is removed everywhere, the thousands mark is dropped and the
    decimal mark becomes a point. Blank, ``-`` and anything else that does not
    parse gives null.
    """
    x = remove_all_ws(c)
    if thousands_mark:
        x = F.replace(x, F.lit(thousands_mark), F.lit(""))
    if decimal_mark != ".":
        x = F.replace(x, F.lit(decimal_mark), F.lit("."))
    return to_double(blank_to_null(x))


def parse_money(c: Column | str, decimal_mark: str = ",", thousands_mark: str = ".") -> Column:
    """Parse a money amount typed as ``$ 45.123,50``, ``$45123`` or ``-``."""
    return parse_decimal(remove_literal(c, "$"), decimal_mark, thousands_mark)


def parse_percent(c: Column | str, decimal_mark: str = ",") -> Column:
    """Parse ``95,2%`` into the fraction 0.952; unparseable gives null."""
    x = remove_all_ws(remove_literal(c, "%"))
    if decimal_mark != ".":
        x = F.replace(x, F.lit(decimal_mark), F.lit("."))
    return to_double(blank_to_null(x)) / F.lit(100.0)


def between_delimiters(c: Column | str, left: str = "(", right: str = ")") -> Column:
    """Text inside the first pair of delimiters, or ``""`` when absent."""
    import re

    pattern = re.escape(left) + "(.*?)" + re.escape(right)
    return F.regexp_extract(col_(c), pattern, 1)


def is_all_digits(c: Column | str) -> Column:
    return col_(c).rlike(r"^[0-9]+$")


def split_part_or_null(c: Column | str, delimiter: str, index: int) -> Column:
    """Text before (0) or after (1) the first delimiter, null when missing."""
    import re

    parts = F.split(col_(c), re.escape(delimiter), 2)
    return F.get(parts, index)
