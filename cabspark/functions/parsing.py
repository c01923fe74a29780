"""Lenient parsing of feed text into typed values.

Feeds arrive as text. A field that does not parse becomes NULL in that
column only; the row is kept. ANSI mode stays on, so every conversion uses
the ``try_`` form instead of relying on silent casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Chicago feed and green-cab samples: 12-hour clock, "03/31/2015 03:12:38 PM".
TIMESTAMP_12H = "MM/dd/yyyy hh:mm:ss a"
# NYC yellow-cab feeds and samples: "2015-01-08 23:15:29".
TIMESTAMP_ISO = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters counted as white space at the ends of a field.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_white(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL, empty or blank text; otherwise the text unchanged."""
    c = _col(c)
    return F.when(trim_white(c) != "", c)


def text_to_double(c: Column | str) -> Column:
    return _col(c).try_cast("double")


def text_to_decimal(c: Column | str, precision: int = 14, scale: int = 2) -> Column:
    return _col(c).try_cast(DecimalType(precision, scale))


def currency_amount(c: Column | str, precision: int = 14, scale: int = 2) -> Column:
    """Money text such as ``$12.25`` or ``-$2.50``: every ``$`` is removed.

    Thousands separators are not removed, so ``$1,250.00`` gives NULL.
    """
    return F.translate(_col(c), "$", "").try_cast(DecimalType(precision, scale))


def is_number(c: Column | str, target: DataType | str = DecimalType(38, 6)) -> Column:
    """True when the text converts to a number, false otherwise (never NULL)."""
    return F.coalesce(_col(c).try_cast(target).isNotNull(), F.lit(False))


def parse_timestamp(c: Column | str, fmt: str) -> Column:
    """Parse local clock text into ``timestamp_ntz``; NULL when it does not fit.

    ``try_to_timestamp`` only decides whether the text fits the format; the
    value comes from ``to_timestamp_ntz``, which keeps the wall-clock time
    whatever the session time zone (a zoned parse would move times that
    fall into a daylight-saving gap).
    """
    c = _col(c)
    pattern = F.lit(fmt)
    return F.when(F.try_to_timestamp(c, pattern).isNotNull(), F.to_timestamp_ntz(c, pattern))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating-point ratio; NULL when either side is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
