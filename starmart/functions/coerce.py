"""Text-to-value coercion. A value that does not convert becomes NULL.

Every rule is a regular-expression test followed by a ``try_`` conversion, so
bad input never raises under ANSI mode and the work stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: digits with an optional fraction made only of zeros ('17', '17.0').
WHOLE_PATTERN = r"^\s*([0-9]+)(\.0+)?\s*$"
# A plain decimal number: optional sign and point, no grouping commas.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# Order timestamps of source B: 'yyyy-MM-dd HH:mm:ss[.ffffff]' or 'MM/dd/yyyy'.
ISO_STAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}(\.[0-9]{1,6})?)$"
US_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """Text to bigint when it is a whole number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_PATTERN),
                  F.regexp_extract(c, WHOLE_PATTERN, 1).try_cast("bigint"))


def is_plain_number(c: Column | str) -> Column:
    return _col(c).rlike(NUMBER_PATTERN)


def plain_number(c: Column | str, data_type: str = "decimal(18,4)") -> Column:
    """Text to a number when it is a plain decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast(data_type))


def parse_order_timestamp(c: Column | str) -> Column:
    """Text in either order-date form to timestamp_ntz; anything else is NULL.

    The parts are taken by pattern and assembled without a time zone, so the
    result does not depend on the session zone and impossible dates are NULL.
    """
    c = _col(c)

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(c, pattern, i).cast("int")

    iso = F.try_make_timestamp_ntz(
        part(ISO_STAMP, 1), part(ISO_STAMP, 2), part(ISO_STAMP, 3),
        part(ISO_STAMP, 4), part(ISO_STAMP, 5),
        F.regexp_extract(c, ISO_STAMP, 6).cast("decimal(16,6)"))
    us = F.try_make_timestamp_ntz(
        part(US_DATE, 3), part(US_DATE, 1), part(US_DATE, 2),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
    return (F.when(c.rlike(ISO_STAMP), iso)
            .when(c.rlike(US_DATE), us))
