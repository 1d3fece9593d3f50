"""The reporting views: each fact line with its dimension labels and derived columns.

A view joins only the dimensions whose labels the caller asks for: the
dimension keys are unique (the load checks them), so a left join that adds
no requested column cannot change the result and is skipped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import delivery_flag, delivery_status, freight_tax, freight_with_tax
from starmart.functions.text import full_name

SALES_VIEW_COLUMNS = [
    "SalesKey", "OrderDate", "CustomerCompany", "CustomerName", "CustomerCity", "CustomerCountry",
    "ProductName", "Category", "EmployeeName", "Quantity", "UnitPrice", "Discount", "TotalRevenue",
    "FreightCost", "TaxRate", "OrderStatus", "Year", "Month", "MonthName", "MonthYear", "IsDelivered",
    "DeliveryStatus", "FreightTax", "FreightWithTax"]
PURCHASES_VIEW_COLUMNS = [
    "PurchaseKey", "CreationDate", "SupplierCompany", "SupplierCountry", "ProductName", "Category",
    "EmployeeName", "Quantity", "UnitCost", "TotalPurchaseCost", "Year", "Month", "MonthName"]

CUSTOMER_LABELS = {"CustomerCompany", "CustomerName", "CustomerCity", "CustomerCountry"}
SUPPLIER_LABELS = {"SupplierCompany", "SupplierCountry"}
PRODUCT_LABELS = {"ProductName", "Category"}
EMPLOYEE_LABELS = {"EmployeeName"}


def _date_parts(ts: str) -> dict:
    return {"Year": F.year(ts).cast("int"), "Month": F.month(ts).cast("int"),
            "MonthName": F.date_format(ts, "MMMM")}


def employee_name(key: str = "EmployeeKey") -> Column:
    """The employee label; keys without a source member get their placeholder's label.

    Every unknown key of a fact line has a placeholder member ('Unknown',
    'ID_<key>'), so its label follows from the key without reading the
    placeholders, which would take a pass over all lines.
    """
    return F.when(F.col("_employee_found"), F.col("_employee_name")).when(
        F.col(key).isNotNull(), F.concat(F.lit("Unknown ID_"), F.col(key).cast("string")))


def _with_employee_names(df: DataFrame, employees: DataFrame) -> DataFrame:
    e = employees.select(F.col("EmployeeID").alias("EmployeeKey"),
                         full_name("FirstName", "LastName").alias("_employee_name"),
                         F.lit(True).alias("_employee_found"))
    return (df.join(e, "EmployeeKey", "left").withColumn("EmployeeName", employee_name())
            .drop("_employee_name", "_employee_found"))


def join_labels(df: DataFrame, customers: DataFrame, products: DataFrame, employees: DataFrame,
                wanted: set[str]) -> DataFrame:
    """Left-join to ``df`` (lines or key cells) only the dimensions whose labels are wanted."""
    joined = df
    # the widest labels last: every later join would shuffle them again
    if wanted & EMPLOYEE_LABELS:
        joined = _with_employee_names(joined, employees)
    if wanted & PRODUCT_LABELS:
        p = products.select(F.col("ProductID").alias("ProductKey"), "ProductName", "Category")
        joined = joined.join(p, "ProductKey", "left")
    if wanted & CUSTOMER_LABELS:
        c = customers.select(F.col("CustomerID").alias("CustomerKey"),
                             F.col("Company").alias("CustomerCompany"),
                             full_name("FirstName", "LastName").alias("CustomerName"),
                             F.col("City").alias("CustomerCity"),
                             F.col("CountryRegion").alias("CustomerCountry"))
        joined = joined.join(c, "CustomerKey", "left")
    return joined


def sales_view(fact: DataFrame, customers: DataFrame, products: DataFrame, employees: DataFrame,
               keep_keys: bool = False, columns: Iterable[str] | None = None) -> DataFrame:
    """Sales lines left-joined to customer, product and employee labels.

    ``employees`` are the source members without placeholders. A NULL or
    unknown customer or product key gives NULL labels. ``fact`` may lack
    SalesKey (reports need no surrogate key). ``columns`` limits the view to
    those columns (default: all); ``keep_keys`` also keeps the dimension keys.
    """
    wanted = set(columns) if columns is not None else set(SALES_VIEW_COLUMNS)
    joined = join_labels(fact, customers, products, employees, wanted)
    derived = joined.withColumns({
        **_date_parts("OrderDate"),
        "MonthYear": F.date_format("OrderDate", "MM/yyyy"),
        "IsDelivered": delivery_flag("OrderStatus"),
        "FreightTax": freight_tax("FreightCost"),
        "FreightWithTax": freight_with_tax("FreightCost"),
    }).withColumn("DeliveryStatus", delivery_status("IsDelivered"))
    cols = [c for c in SALES_VIEW_COLUMNS if c in derived.columns and c in wanted]
    if keep_keys:
        cols += ["CustomerKey", "EmployeeKey", "ProductKey"]
    return derived.select(*cols)


LABEL_KEYS = {"CustomerKey": CUSTOMER_LABELS, "ProductKey": PRODUCT_LABELS, "EmployeeKey": EMPLOYEE_LABELS}


def labelled_sales_cells(fact: DataFrame, customers: DataFrame, products: DataFrame, employees: DataFrame,
                         labels: Iterable[str], groups: Iterable[str] = ()) -> DataFrame:
    """Sales lines reduced to cells of the dimension keys the labels need (and ``groups``),
    then labelled.

    Each cell carries ``_lines`` (its line count) and the sums of TotalRevenue,
    Quantity and IsDelivered, so reports grouped by a label give the same
    figures as over lines. The aggregate runs before the label joins: they
    see one row per key instead of one per line, and a hot key is reduced on
    every task before any shuffle.
    """
    wanted = set(labels)
    keys = [k for k, cols in LABEL_KEYS.items() if wanted & cols]
    parts = _date_parts("OrderDate")
    by = keys + [parts[g].alias(g) if g in parts else F.col(g) for g in groups]
    cells = fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("TotalRevenue").cast("decimal(38,4)").alias("TotalRevenue"),
        F.sum("Quantity").cast("bigint").alias("Quantity"),
        F.sum(delivery_flag("OrderStatus")).cast("bigint").alias("IsDelivered"))
    labelled = join_labels(cells, customers, products, employees, wanted)
    return labelled.select(*[c for c in labelled.columns if c not in keys or c in wanted])


def purchases_view(fact: DataFrame, suppliers: DataFrame, products: DataFrame,
                   employees: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Purchase lines left-joined to supplier, product and employee labels."""
    wanted = set(columns) if columns is not None else set(PURCHASES_VIEW_COLUMNS)
    joined = fact
    if wanted & SUPPLIER_LABELS:
        s = suppliers.select(F.col("SupplierID").alias("SupplierKey"),
                             F.col("Company").alias("SupplierCompany"),
                             F.col("CountryRegion").alias("SupplierCountry"))
        joined = joined.join(s, "SupplierKey", "left")
    if wanted & PRODUCT_LABELS:
        p = products.select(F.col("ProductID").alias("ProductKey"), "ProductName", "Category")
        joined = joined.join(p, "ProductKey", "left")
    if wanted & EMPLOYEE_LABELS:
        joined = _with_employee_names(joined, employees)
    derived = joined.withColumns(_date_parts("CreationDate"))
    return derived.select(*[c for c in PURCHASES_VIEW_COLUMNS if c in derived.columns and c in wanted])
