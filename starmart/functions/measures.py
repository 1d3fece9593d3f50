"""Measure expressions shared by the load, the reports and the cube."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Freight of this amount or more is taxed, at this rate, on the whole freight.
FREIGHT_TAX_THRESHOLD = 500
FREIGHT_TAX_RATE = 0.10
# A status counts as delivered when its lower-cased text contains one of these.
DELIVERED_WORDS = ("shipped", "complete", "delivered")
UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(price: Column | str, quantity: Column | str, discount: Column | str) -> Column:
    """price x quantity x (1 - discount) in exact decimals, rounded half up to 4 places.

    The discount is taken as a decimal first so that no double arithmetic
    creeps in; a NULL discount counts as 0. Revenue that decimal(18,4) cannot
    hold is NULL, so that one such line stops no query.
    """
    disc = F.coalesce(_col(discount), F.lit(0)).try_cast("decimal(16,8)")
    amount = (_col(price).try_cast("decimal(18,4)") * _col(quantity).cast("decimal(10,0)")).try_cast("decimal(20,4)")
    # 20 digits and 17 digits make 38 with a carry: the product is exact and only the last cast rounds
    return (amount * (F.lit(1) - disc)).try_cast("decimal(18,4)")


def line_purchase_cost(cost: Column | str, quantity: Column | str) -> Column:
    """unit cost x quantity in exact decimals; NULL when decimal(18,4) cannot hold it."""
    return (_col(cost).try_cast("decimal(18,4)") * _col(quantity).cast("decimal(10,0)")).try_cast("decimal(18,4)")


def freight_tax_rate(freight: Column | str, threshold: float = FREIGHT_TAX_THRESHOLD,
                     rate: float = FREIGHT_TAX_RATE) -> Column:
    """The rate stored on a line: 0.10 from the threshold up, else 0 (NULL too)."""
    return F.when(_col(freight) >= threshold, F.lit(rate)).otherwise(F.lit(0.0))


def freight_tax(freight: Column | str, threshold: float = FREIGHT_TAX_THRESHOLD,
                rate: float = FREIGHT_TAX_RATE) -> Column:
    """Tax on one line's freight: rate x the whole freight from the threshold up, else 0."""
    f = _col(freight).cast("decimal(18,4)")
    return (F.when(f >= threshold, f * F.lit(rate).cast("decimal(4,2)"))
            .otherwise(F.lit(0))).cast("decimal(18,4)")


def freight_with_tax(freight: Column | str, **kw) -> Column:
    """Freight plus its tax; NULL when the freight is NULL."""
    return (_col(freight).cast("decimal(18,4)") + freight_tax(freight, **kw)).cast("decimal(18,4)")


def cell_freight_with_tax(summed_freight: Column | str, threshold: float = FREIGHT_TAX_THRESHOLD,
                          rate: float = FREIGHT_TAX_RATE) -> Column:
    """The cube's calculated measure: the cell's summed freight x (1 + rate) when it
    reaches the threshold, else the sum itself. Not additive across cells."""
    s = _col(summed_freight)
    return (F.when(s >= threshold, s * F.lit(1 + rate).cast("decimal(4,2)"))
            .otherwise(s)).cast("decimal(38,4)")


def delivery_flag(status: Column | str, words: tuple[str, ...] = DELIVERED_WORDS) -> Column:
    """1 when the lower-cased status contains a delivered word, else 0 (NULL too)."""
    pattern = "|".join(words)
    return F.when(F.lower(_col(status)).rlike(pattern), F.lit(1)).otherwise(F.lit(0))


def delivery_status(flag: Column | str) -> Column:
    return F.when(_col(flag) == 1, F.lit("Delivered")).otherwise(F.lit("Not Delivered"))


def status_or_unknown(status: Column | str) -> Column:
    return F.coalesce(_col(status).cast("string"), F.lit(UNKNOWN))


def ratio_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator x 100 as a double; 0 when the denominator is 0."""
    n, d = _col(numerator), _col(denominator)
    return F.coalesce(F.try_divide(n.cast("double") * 100.0, d.cast("double")), F.lit(0.0))
