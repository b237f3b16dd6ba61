"""Text helpers: defaults, labels, validation patterns and safe parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operator shown for sites whose operator is not known.
UNKNOWN_OPERATOR = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_unknown(c: Column | str) -> Column:
    """NULL becomes 'Unknown'; other values are kept as written."""
    return F.coalesce(_col(c), F.lit(UNKNOWN_OPERATOR))


def composite_label(*parts: Column | str, sep: str = "-") -> Column:
    """Join parts with a separator; NULL if any part is NULL (unlike concat_ws)."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p).cast("string"))
    return F.concat(*cols)


def is_digits(c: Column | str, n: int) -> Column:
    """True when the text is exactly ``n`` ASCII digits (NULL stays NULL)."""
    return _col(c).rlike(rf"\A[0-9]{{{n}}}\z")


def fold_spaces(c: Column | str) -> Column:
    """Unicode lower-case, trim, and collapse inner white space to one space."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Text to decimal; text that does not parse (such as 'NA') becomes NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def parse_int(c: Column | str) -> Column:
    """Text to int; text that does not parse becomes NULL."""
    return _col(c).try_cast("int")


def trimmed(c: str | Column) -> Column:
    """Text without white space of any kind (blanks, tabs, line ends) at both ends."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\x0c\r"))
