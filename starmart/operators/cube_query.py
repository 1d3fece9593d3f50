"""Cube queries: either measure group by any attributes of its dimensions.

A measure group knows which dimensions its fact links to and by which key.
An attribute is a column of one of them, such as ``City``, or a date attribute
such as ``Quarter``. Where two dimensions share a column name, the dimension
comes first: ``customer.Company``. Lines get their attributes before they are
summed: cells of attributes are few, while cells of several keys are nearly as
many as the lines and would fill a task's memory. The same query runs over a
stored summary instead of the lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators import cube
from starmart.operators.calendar import date_attributes
from starmart.operators.reports import year_ranges


@dataclass(frozen=True)
class MeasureGroup:
    """A fact with its date column, its dimensions (name: fact key, member key) and how its measures sum."""

    name: str
    date: str
    keys: Mapping[str, tuple[str, str]]
    sum_lines: Callable
    sum_cells: Callable
    finish: Callable
    measures: Sequence[str]


SALES = MeasureGroup("sales", "OrderDate", {"customer": ("CustomerKey", "CustomerID"), "product": ("ProductKey", "ProductID"),
                                            "employee": ("EmployeeKey", "EmployeeID")},
                     cube.sales_cells, cube.resum_sales, cube.finish_sales, [*cube.SALES_MEASURES, "FreightWithTax"])
PURCHASES = MeasureGroup("purchases", "CreationDate", {"supplier": ("SupplierKey", "SupplierID"), "product": ("ProductKey", "ProductID"),
                                                       "employee": ("EmployeeKey", "EmployeeID")},
                         cube.purchase_cells, cube.resum_purchases, lambda cells: cells, cube.PURCHASE_MEASURES)
GROUPS = {g.name: g for g in (SALES, PURCHASES)}

SUMMARY_DATE = "Month"  # the day that stands for a month in the stored summaries
FINER_THAN_MONTH = ("Date", "DayOfYear", "DayOfQuarter", "DayOfMonth")


class UnknownAttribute(ValueError):
    """The measure group's fact does not link to a dimension with this attribute."""


def _day_attributes(day: Column) -> dict[str, Column]:
    return {"Date": day, **date_attributes(day)}


def find_attribute(group: MeasureGroup, dims: Mapping[str, DataFrame], attribute: str) -> tuple[str, str]:
    """(dimension, column) of an attribute that the group's fact links to; ``date`` is a dimension too."""
    dim, _, column = attribute.rpartition(".")
    found = [d for d in group.keys if column in dims[d].columns and dim in ("", d)]
    if dim in ("", "date") and column in _day_attributes(F.lit(None).cast("date")):
        found.append("date")
    if len(found) == 1:
        return found[0], column
    if found:
        raise UnknownAttribute(f"{attribute} is in several dimensions; name one: {', '.join(f'{d}.{column}' for d in found)}")
    raise UnknownAttribute(f"{group.name} have no attribute {attribute}; their dimensions are {', '.join(group.keys)} and date")


def _allowed(value: Column, values: Iterable) -> Column:
    """Whether a value is one of ``values``, matched exactly; None matches NULL, and no values match nothing."""
    values = list(values)
    known = value.isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(False)) | (value.isNull() if None in values else F.lit(False))


def _employee_label(column: str) -> Column:
    """An employee's attribute; keys without a source member have the label of their placeholder."""
    key = F.col("EmployeeKey")
    inferred = F.concat(F.lit("ID_"), key.cast("string")) if column == "LastName" else F.lit("Unknown")
    return F.when(F.col("_found"), F.col(column)).when(key.isNull(), F.lit("Unknown")).otherwise(inferred)


def cube_query(group: MeasureGroup, facts: DataFrame, dims: Mapping[str, DataFrame], attributes: Sequence[str],
               filters: Mapping[str, Iterable] | None = None, subtotals: bool = False, summary: bool = False) -> DataFrame:
    """The group's measures by ``attributes``, one row per non-empty cell.

    ``dims`` maps dimension names to tables. ``filters`` maps attributes to
    their allowed values. With ``subtotals`` every attribute also has its All
    level: ``level`` adds 1 for the last attribute when it is All, 2 for the
    one before, and so on; an All attribute is NULL. ``summary`` says that
    ``facts`` is the group's stored monthly summary; attributes finer than a
    month are then refused. Attributes named with their dimension give columns
    such as ``customer_Company``.
    """
    filters = dict(filters or {})
    places = {a: find_attribute(group, dims, a) for a in (*attributes, *filters)}
    date = SUMMARY_DATE if summary else group.date
    too_fine = [a for a, (dim, column) in places.items() if summary and dim == "date" and column in FINER_THAN_MONTH]
    if too_fine:
        raise UnknownAttribute(f"the stored summary holds months; {', '.join(too_fine)} needs the lines")
    days = _day_attributes(F.to_date(date))
    for attribute, values in filters.items():
        dim, column = places[attribute]
        if dim == "date":
            values = list(values)
            if column == "Year" and not summary:  # ranges of the date itself reach the scan
                facts = facts.where(year_ranges(date, [v.year for v in values if v is not None]))
            facts = facts.where(_allowed(days[column], values))
    names = {a: f"_attribute_{k}" for k, a in enumerate(places)}
    used = {dim for dim, _ in places.values()} - {"date"}
    grain = [days[column].alias(names[a]) for a, (dim, column) in places.items() if dim == "date"]
    grain += [group.keys[dim][0] for dim in group.keys if dim in used]
    measures = [c for c in facts.columns if c not in [k for k, _ in group.keys.values()]]
    cells = group.sum_cells(facts.groupBy(*grain)) if summary else facts.select(*grain, *measures)
    for dim in used:
        cells = _labelled(cells, dims[dim], *group.keys[dim], {names[a]: column for a, (d, column) in places.items() if d == dim})
    for attribute, values in filters.items():
        if places[attribute][0] != "date":
            cells = cells.where(_allowed(F.col(names[attribute]), values))
    if not summary:
        cells = group.sum_lines(cells, [names[a] for a in attributes] or [F.lit(0).alias("_all")])  # no lines, no cell
    cells = cells.withColumnsRenamed({names[a]: a.replace(".", "_") for a in attributes})
    by = [a.replace(".", "_") for a in attributes]
    if not by:
        return group.finish(group.sum_cells(cells.groupBy(F.lit(0).alias("_all")))).select(*group.measures)
    level = [F.grouping_id().cast("int").alias("level")] if subtotals else []
    out = group.finish(group.sum_cells(cells.cube(*by) if subtotals else cells.groupBy(*by), *level))
    first = [*(["level"] if subtotals else []), *by]
    return out.select(*by, *(["level"] if subtotals else []), *group.measures).orderBy(*first)


def _labelled(cells: DataFrame, table: DataFrame, key: str, member: str, columns: Mapping[str, str]) -> DataFrame:
    """Add attributes of one dimension (new name: column) to cells; its own key needs no join."""
    labels = sorted({c for c in columns.values() if c != member})
    if labels:
        cells = cells.join(table.select(F.col(member).alias(key), *labels, F.lit(True).alias("_found")), key, "left")
    added = {name: F.col(key) if column == member else _employee_label(column) if key == "EmployeeKey" else F.col(column)
             for name, column in columns.items()}
    return cells.withColumns(added).drop(*labels, "_found")
