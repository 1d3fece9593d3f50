"""Declared schemas: the raw source tables and the six warehouse tables.

Raw tables are always read with these schemas, never inferred, so a changed
export fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType


def _schema(ddl: str) -> str:
    """Schemas are kept as DDL text; ``struct_type`` turns one into a StructType."""
    return ddl


def struct_type(ddl: str) -> StructType:
    """The StructType of a declared schema (needs an active session)."""
    return StructType.fromDDL(ddl)


# Source A: typed export with snake_case columns.
SOURCE_A = {
    "hq_order_status": _schema("status_id bigint, status_name string"),
    "hq_contacts": _schema(
        "kind string, id bigint, company string, last_name string, first_name string, "
        "email_address string, job_title string, business_phone string, address string, "
        "city string, state_province string, zip_postal_code string, country_region string, "
        "notes string"),
    "hq_products": _schema(
        "supplier_ids string, id bigint, product_code string, product_name string, "
        "description string, standard_cost double, list_price double, reorder_level int, "
        "target_level int, quantity_per_unit string, discontinued boolean, "
        "minimum_reorder_quantity string, category string"),
    "hq_orders": _schema(
        "order_id bigint, employee_id bigint, customer_id bigint, order_date timestamp_ntz, "
        "shipped_date timestamp_ntz, shipper_id string, ship_name string, ship_city string, "
        "ship_country_region string, shipping_fee double, taxes double, payment_type string, "
        "notes string, status_id bigint"),
    "hq_order_details": _schema(
        "id bigint, order_id bigint, product_id bigint, quantity int, unit_price double, "
        "discount double, status_id bigint, date_allocated timestamp_ntz, "
        "purchase_order_id bigint, inventory_id bigint"),
    "hq_purchase_orders": _schema(
        "purchase_order_id bigint, supplier_id bigint, created_by string, "
        "submitted_date timestamp_ntz, creation_date timestamp_ntz, status_id bigint, "
        "expected_date timestamp_ntz, shipping_fee double, taxes double, payment_amount double, "
        "payment_method string, notes string, approved_by string"),
    "hq_purchase_details": _schema(
        "id bigint, purchase_order_id bigint, product_id bigint, quantity int, unit_cost double, "
        "date_received timestamp_ntz, posted_to_inventory boolean, inventory_id bigint"),
}

# Source B: text-heavy export with CamelCase columns.
SOURCE_B = {
    "br_categories": _schema("CategoryID bigint, CategoryName string, Description string"),
    "br_contacts": _schema(
        "Kind string, ID string, LastName string, FirstName string, Title string, "
        "CompanyName string, ContactName string, ContactTitle string, Address string, "
        "City string, Region string, PostalCode string, Country string, Phone string, "
        "HomePage string, Notes string, ReportsTo string"),
    "br_products": _schema(
        "ProductID bigint, ProductName string, SupplierID bigint, CategoryID bigint, "
        "QuantityPerUnit string, UnitPrice double, UnitsInStock int, UnitsOnOrder int, "
        "ReorderLevel int, Discontinued boolean"),
    "br_orders": _schema(
        "OrderID bigint, CustomerID string, EmployeeID bigint, OrderDate string, "
        "RequiredDate string, Freight string, ShipName string, ShipCountry string, Status string"),
    "br_order_details": _schema(
        "OrderID bigint, ProductID bigint, UnitPrice string, Quantity int, Discount string"),
}

SOURCE_TABLES: dict[str, str] = {**SOURCE_A, **SOURCE_B}

# The warehouse star.
WAREHOUSE = {
    "dim_product": _schema(
        "ProductID bigint, ProductCode string, ProductName string, Category string, "
        "StandardCost decimal(18,4), ListPrice decimal(18,4), ReorderLevel int"),
    "dim_customer": _schema(
        "CustomerID bigint, Company string, FirstName string, LastName string, City string, "
        "CountryRegion string"),
    "dim_supplier": _schema(
        "SupplierID bigint, Company string, FirstName string, LastName string, City string, "
        "CountryRegion string"),
    "dim_employee": _schema(
        "EmployeeID bigint, Company string, FirstName string, LastName string, JobTitle string"),
    "fact_sales": _schema(
        "SalesKey bigint, OrderDate timestamp_ntz, CustomerKey bigint, EmployeeKey bigint, "
        "ProductKey bigint, Quantity int, UnitPrice decimal(18,4), Discount double, "
        "TaxRate double, TotalRevenue decimal(18,4), FreightCost decimal(18,4), OrderStatus string"),
    "fact_purchases": _schema(
        "PurchaseKey bigint, CreationDate timestamp_ntz, SupplierKey bigint, EmployeeKey bigint, "
        "ProductKey bigint, Quantity int, UnitCost decimal(18,4), TotalPurchaseCost decimal(18,4)"),
}

WAREHOUSE_TABLES = list(WAREHOUSE)

# Primary key of each warehouse table.
PRIMARY_KEYS = {
    "dim_product": "ProductID",
    "dim_customer": "CustomerID",
    "dim_supplier": "SupplierID",
    "dim_employee": "EmployeeID",
    "fact_sales": "SalesKey",
    "fact_purchases": "PurchaseKey",
}

# The date of each fact's lines; facts are stored in one part per year.
FACT_DATES = {"fact_sales": "OrderDate", "fact_purchases": "CreationDate"}

# Foreign keys: (fact, column) -> (dimension, key).
FOREIGN_KEYS = {
    ("fact_sales", "CustomerKey"): ("dim_customer", "CustomerID"),
    ("fact_sales", "EmployeeKey"): ("dim_employee", "EmployeeID"),
    ("fact_sales", "ProductKey"): ("dim_product", "ProductID"),
    ("fact_purchases", "SupplierKey"): ("dim_supplier", "SupplierID"),
    ("fact_purchases", "EmployeeKey"): ("dim_employee", "EmployeeID"),
    ("fact_purchases", "ProductKey"): ("dim_product", "ProductID"),
}

# Columns that must hold a value.
REQUIRED = {
    "fact_sales": ["OrderDate", "Quantity", "UnitPrice", "Discount", "TaxRate", "TotalRevenue"],
    "fact_purchases": ["CreationDate", "Quantity", "UnitCost", "TotalPurchaseCost"],
}

# Text length limits, in characters: 50 by default, 100 for product names.
DEFAULT_TEXT_LIMIT = 50
TEXT_LIMITS = {("dim_product", "ProductName"): 100}
TEXT_CHECKED = {
    "dim_product": ["ProductCode", "ProductName", "Category"],
    "dim_customer": ["Company", "FirstName", "LastName", "City", "CountryRegion"],
    "dim_supplier": ["Company", "FirstName", "LastName", "City", "CountryRegion"],
    "dim_employee": ["Company", "FirstName", "LastName", "JobTitle"],
    "fact_sales": ["OrderStatus"],
}
