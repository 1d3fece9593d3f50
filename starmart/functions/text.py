"""Label and report-text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _words(c: Column) -> Column:
    return F.regexp_extract_all(c, F.lit(r"(\S+)"), 1)


def first_word(c: Column | str) -> Column:
    """First whitespace-separated word; NULL for NULL or blank text."""
    return F.try_element_at(_words(_col(c)), F.lit(1))


def last_word(c: Column | str) -> Column:
    """Last whitespace-separated word; one word is both first and last."""
    return F.try_element_at(_words(_col(c)), F.lit(-1))


def full_name(first: Column | str, last: Column | str) -> Column:
    """'First Last'; NULL when either part is NULL (concat, not concat_ws)."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def money_text(c: Column | str, decimals: int = 2) -> Column:
    """'$1,234.50' (or '$1,235' with no decimals): rounded half-even, comma thousands separators."""
    return F.concat(F.lit("$"), F.format_number(_col(c), decimals))


def number_text(c: Column | str, decimals: int = 0) -> Column:
    """'1,234': rounded half-even, comma thousands separators."""
    return F.format_number(_col(c), decimals)


def percent_text(fraction: Column | str, decimals: int = 0) -> Column:
    """A fraction as a percentage rounded half-even: 0.15 -> '15%' (0.052 -> '5.2%' with one decimal)."""
    pct = F.bround(_col(fraction).cast("decimal(20,10)") * 100, decimals)
    text = pct.cast("bigint").cast("string") if decimals == 0 else pct.cast(f"decimal(30,{decimals})").cast("string")
    return F.concat(text, F.lit("%"))


def date_text(ts: Column | str) -> Column:
    """'2006-01-15'."""
    return F.date_format(_col(ts), "yyyy-MM-dd")
