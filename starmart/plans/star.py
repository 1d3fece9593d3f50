"""Building the star from the raw sources.

``StarBuild`` holds every intermediate of the load as a lazy DataFrame: the four
conformed dimensions, the joined and key-shifted order and purchase lines of
both sources, the classification of each line as loaded or dropped (and why),
the employee placeholders, and the two facts. Reports, cube queries and the
load all start from the same objects, so one definition of each rule serves
them all and Catalyst prunes whatever a given query does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.coerce import parse_order_timestamp, plain_number, whole_number
from starmart.functions.measures import freight_tax_rate, line_purchase_cost, line_revenue, status_or_unknown
from starmart.operators.conform import KEY_GAP, column_fallback, conform_contacts, select_as, union_sources
from starmart.operators.cube import tasks_for
from starmart.operators.integrity import key_counts, missing_members, placeholder_members, with_surrogate_key
from starmart.session import stored
from starmart.sources.tables import Sources

# Company given to employees of source B, whose export has no company column.
BRANCH_COMPANY = "Branch Office"

SALES_COLUMNS = ["OrderDate", "CustomerKey", "EmployeeKey", "ProductKey", "Quantity", "UnitPrice",
                 "Discount", "TaxRate", "TotalRevenue", "FreightCost", "OrderStatus"]
PURCHASE_COLUMNS = ["CreationDate", "SupplierKey", "EmployeeKey", "ProductKey", "Quantity",
                    "UnitCost", "TotalPurchaseCost"]

# Why a line is not loaded, in the order the load tests it.
ORPHAN_PARTY = "orphan_party"
ORPHAN_PRODUCT = "orphan_product"
INCOMPLETE = "incomplete"


def member_keys(dim: DataFrame, key: str) -> DataFrame:
    """The distinct non-NULL member keys of a dimension, in column ``key``."""
    return dim.select(key).where(F.col(key).isNotNull()).distinct()


def classify_lines(lines: DataFrame, party_key: str, parties: DataFrame, products: DataFrame,
                   required: list[str]) -> DataFrame:
    """Add ``reason``, the first failing step of the load: an unknown party key, an
    unknown product key, or a missing date or key (NULL when the line is loaded).

    ``parties`` and ``products`` are the member keys (see ``member_keys``).
    Each line is matched once against them with left joins that Spark
    broadcasts when a dimension is small and otherwise shuffles, splitting
    hot keys adaptively, so the lines are derived a single time however many
    outputs use them.
    """
    party = parties.select(F.col(parties.columns[0]).alias("_party_member"))
    product = products.select(F.col(products.columns[0]).alias("_product_member"))
    flagged = (lines.join(party, lines[party_key] == party["_party_member"], "left")
               .join(product, F.col("ProductKey") == product["_product_member"], "left"))
    incomplete = F.lit(False)
    for c in required:
        incomplete = incomplete | F.col(c).isNull()
    reason = (F.when(F.col(party_key).isNotNull() & F.col("_party_member").isNull(), F.lit(ORPHAN_PARTY))
              .when(F.col("ProductKey").isNotNull() & F.col("_product_member").isNull(), F.lit(ORPHAN_PRODUCT))
              .when(incomplete, F.lit(INCOMPLETE)))
    return flagged.withColumn("reason", reason).drop("_party_member", "_product_member")


def _shared_out(details: DataFrame, order: str) -> DataFrame:
    """Lines dealt by their order to as many tasks as their number asks for, so that joining the headers takes each little memory."""
    tasks = tasks_for(details.sparkSession, details.count())
    return details.repartition(tasks, order) if tasks else details


def _in_order(lines: DataFrame, columns: list[str], count: int) -> DataFrame:
    """About ``count`` lines sorted by ``columns``, each task with a range of them."""
    tasks = tasks_for(lines.sparkSession, count)
    return lines.repartitionByRange(tasks, *columns).sortWithinPartitions(*columns) if tasks else lines.orderBy(*columns)


def _money(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).try_cast("decimal(18,4)")


class StarBuild:
    """The star schema derived from one set of raw sources (all lazy)."""

    def __init__(self, sources: Sources, branch_company: str = BRANCH_COMPANY, key_gap: int = KEY_GAP):
        self.src = sources
        self.branch_company = branch_company
        self.key_gap = key_gap

    # ---- key offsets of source B -------------------------------------------------------

    def _contacts_a(self, kind: str) -> DataFrame:
        return self.src["hq_contacts"].where(F.col("kind") == kind)

    @cached_property
    def offsets(self) -> dict[str, int]:
        """Shift of each source-B key: the largest source-A key plus the gap, or 0 when A has none.

        All four come from one small aggregate (one row per key kind) that
        runs once per build; the results are literals in every plan, so they
        fold into the key expressions and never re-run as subqueries.
        """
        keyed = (self.src["hq_contacts"].where(F.col("kind").isin("customer", "supplier", "employee"))
                 .select("kind", "id")
                 .unionByName(self.src["hq_products"].select(F.lit("product").alias("kind"), "id")))
        largest = {r["kind"]: r["top"] for r in keyed.groupBy("kind").agg(F.max("id").alias("top")).collect()}
        return {k: (largest[k] + self.key_gap if largest.get(k) is not None else 0)
                for k in ("customer", "supplier", "employee", "product")}

    def _offset(self, kind: str) -> Column:
        return F.lit(self.offsets[kind]).cast("bigint")

    @property
    def customer_offset(self) -> Column:
        return self._offset("customer")

    @property
    def supplier_offset(self) -> Column:
        return self._offset("supplier")

    @property
    def employee_offset(self) -> Column:
        return self._offset("employee")

    @property
    def product_offset(self) -> Column:
        return self._offset("product")

    # ---- dimensions --------------------------------------------------------------------

    @cached_property
    def dim_product(self) -> DataFrame:
        a = select_as(self.src["hq_products"], {
            "ProductID": "id", "ProductCode": "product_code", "ProductName": "product_name",
            "Category": "category", "StandardCost": _money("standard_cost"),
            "ListPrice": _money("list_price"), "ReorderLevel": "reorder_level"})
        cats = self.src["br_categories"].select("CategoryID", "CategoryName")
        b = select_as(self.src["br_products"].join(cats, "CategoryID", "left"), {
            "ProductID": F.col("ProductID") + self.product_offset, "ProductCode": F.lit(""),
            "ProductName": "ProductName", "Category": "CategoryName",
            "StandardCost": F.lit(0).cast("decimal(18,4)"), "ListPrice": _money("UnitPrice"),
            "ReorderLevel": "ReorderLevel"})
        return union_sources(a, b).where(F.col("ProductID").isNotNull())

    @cached_property
    def dim_customer(self) -> DataFrame:
        return conform_contacts(self.src["hq_contacts"], self.src["br_contacts"], "customer",
                                "CustomerID", self.customer_offset)

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return conform_contacts(self.src["hq_contacts"], self.src["br_contacts"], "supplier",
                                "SupplierID", self.supplier_offset)

    @cached_property
    def employees(self) -> DataFrame:
        """Employees of both sources, without placeholders."""
        a = select_as(self._contacts_a("employee"), {
            "EmployeeID": "id", "Company": "company", "FirstName": "first_name",
            "LastName": "last_name", "JobTitle": "job_title"})
        b_rows = (self.src["br_contacts"].where(F.col("Kind") == "employee")
                  .withColumn("_id", whole_number("ID")).where(F.col("_id").isNotNull()))
        b = select_as(b_rows, {
            "EmployeeID": F.col("_id") + self.employee_offset,
            "Company": F.lit(self.branch_company), "FirstName": "FirstName",
            "LastName": "LastName", "JobTitle": "Title"})
        return union_sources(a, b).where(F.col("EmployeeID").isNotNull())

    @cached_property
    def employee_placeholders(self) -> DataFrame:
        """One member per unknown employee key of any sales or purchase line, before drops."""
        if "line_keys" in self.__dict__:
            keys = self.line_keys.where(F.col("column") == "EmployeeKey").select(F.col("key").alias("EmployeeKey"))
        else:
            keys = (self.sales_classified.select("EmployeeKey")
                    .unionByName(self.purchases_classified.select("EmployeeKey")))
        missing = missing_members(keys, "EmployeeKey", self.employees, "EmployeeID")
        return placeholder_members(missing, "EmployeeKey", "EmployeeID")

    @cached_property
    def dim_employee(self) -> DataFrame:
        return self.employees.unionByName(self.employee_placeholders)

    # ---- sales lines -------------------------------------------------------------------

    def sales_lines_a(self, details: DataFrame | None = None) -> DataFrame:
        """Source A order lines joined to their headers, with the header's status name."""
        details = _shared_out(self.src["hq_order_details"], "order_id") if details is None else details
        statuses = self.src["hq_order_status"].select(F.col("status_id").alias("header_status_id"),
                                                      "status_name")
        headers = (self.src["hq_orders"]
                   .select("order_id", "order_date", "customer_id", "employee_id",
                           _money("shipping_fee").alias("freight"), F.col("status_id").alias("header_status_id"))
                   .join(statuses, "header_status_id", "left"))
        lines = details.select("order_id", "product_id", "quantity", "unit_price", "discount").join(
            headers, "order_id", "inner")
        discount = F.coalesce(F.col("discount"), F.lit(0.0))
        return select_as(lines, {
            "source": F.lit("A"),
            "OrderDate": "order_date", "CustomerKey": "customer_id", "EmployeeKey": "employee_id",
            "ProductKey": "product_id", "Quantity": "quantity", "UnitPrice": _money("unit_price"),
            "Discount": discount, "TaxRate": freight_tax_rate(F.col("freight")),
            "TotalRevenue": line_revenue(F.col("unit_price"), F.col("quantity"), discount),
            "FreightCost": "freight", "OrderStatus": status_or_unknown("status_name")})

    def order_headers_b(self) -> DataFrame:
        """Source B order headers with their text fields converted, once per order."""
        orders = self.src["br_orders"]
        return select_as(orders, {
            "OrderID": "OrderID",
            "OrderDate": parse_order_timestamp("OrderDate"),
            "CustomerKey": whole_number("CustomerID") + self.customer_offset,
            "EmployeeKey": F.col("EmployeeID") + self.employee_offset,
            "FreightCost": plain_number(column_fallback(orders, ["Freight"], F.lit(None).cast("string"))),
            "OrderStatus": status_or_unknown(column_fallback(orders, ["Status"], F.lit(None).cast("string")))})

    def sales_lines_b(self, details: DataFrame | None = None) -> DataFrame:
        """Source B order lines joined to their converted headers, keys shifted."""
        details = _shared_out(self.src["br_order_details"], "OrderID") if details is None else details
        lines = details.select(
            "OrderID", (F.col("ProductID") + self.product_offset).alias("ProductKey"), "Quantity",
            plain_number("UnitPrice").alias("UnitPrice"),
            F.coalesce(plain_number("Discount", "decimal(18,8)"), F.lit(0).cast("decimal(18,8)")).alias("_disc"),
        ).join(self.order_headers_b(), "OrderID", "inner")
        return select_as(lines, {
            "source": F.lit("B"),
            "OrderDate": "OrderDate", "CustomerKey": "CustomerKey", "EmployeeKey": "EmployeeKey",
            "ProductKey": "ProductKey", "Quantity": "Quantity", "UnitPrice": "UnitPrice",
            "Discount": F.col("_disc").cast("double"), "TaxRate": freight_tax_rate(F.col("FreightCost")),
            "TotalRevenue": line_revenue(F.col("UnitPrice"), F.col("Quantity"), F.col("_disc")),
            "FreightCost": "FreightCost", "OrderStatus": "OrderStatus"})

    @cached_property
    def sales_lines(self) -> DataFrame:
        """Joined, key-shifted sales lines of both sources, before any line is dropped."""
        return self.sales_lines_a().unionByName(self.sales_lines_b())

    @cached_property
    def customer_members(self) -> DataFrame:
        return member_keys(self.dim_customer, "CustomerID")

    @cached_property
    def supplier_members(self) -> DataFrame:
        return member_keys(self.dim_supplier, "SupplierID")

    @cached_property
    def product_members(self) -> DataFrame:
        return member_keys(self.dim_product, "ProductID")

    def classify_sales(self, lines: DataFrame) -> DataFrame:
        """Add ``reason``: why the load drops the line (NULL when it is loaded)."""
        return classify_lines(lines, "CustomerKey", self.customer_members, self.product_members,
                              ["OrderDate", "CustomerKey", "ProductKey"])

    @cached_property
    def sales_classified(self) -> DataFrame:
        return self.classify_sales(self.sales_lines)

    def checkpoint_lines(self) -> None:
        """Store the classified sales and purchase lines once, in the shared folder.

        The load then derives the facts, the employee placeholders, the
        quarantine and the reconciliation from these copies instead of
        joining lines to headers again for each of them.
        """
        self.__dict__["sales_classified"] = stored(self.sales_classified, "lines")
        self.__dict__["purchases_classified"] = stored(self.purchases_classified, "lines")

    @cached_property
    def line_keys(self) -> DataFrame:
        """Every key and day of the joined lines with its number of lines, from one pass over each fact's lines.

        Columns: ``fact``, ``column``, ``key`` (days as days since 1970), ``lines`` before any is dropped, and
        ``loaded`` of them. Stored, so that all checks of a run share the pass.
        """
        kept = F.col("reason").isNull()
        sales = key_counts(self.sales_classified, "fact_sales", {
            "OrderDate": F.unix_date(F.to_date("OrderDate")), **{c: F.col(c) for c in ("CustomerKey", "EmployeeKey", "ProductKey")}}, kept)
        purchases = key_counts(self.purchases_classified, "fact_purchases", {
            "CreationDate": F.unix_date(F.to_date("CreationDate")), **{c: F.col(c) for c in ("SupplierKey", "EmployeeKey", "ProductKey")}}, kept)
        return stored(sales.unionByName(purchases), "line_keys")

    @cached_property
    def sales_line_count(self) -> int:
        """Order lines of both sources before any is dropped."""
        return self.src["hq_order_details"].count() + self.src["br_order_details"].count()

    @cached_property
    def sales_fact_lines(self) -> DataFrame:
        """The loaded sales lines, without surrogate keys (what reports aggregate)."""
        return self.sales_classified.where(F.col("reason").isNull()).select(*SALES_COLUMNS)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return with_surrogate_key(self.sales_fact_lines, "SalesKey")

    # ---- purchase lines ----------------------------------------------------------------

    @cached_property
    def purchase_lines(self) -> DataFrame:
        """Source A purchase lines joined to their headers, before any line is dropped."""
        return self._purchase_lines({})

    def _purchase_lines(self, further: dict[str, str]) -> DataFrame:
        """The joined purchase lines, with ``further`` columns of the line or its header by their new names."""
        headers = self.src["hq_purchase_orders"].select(
            "purchase_order_id", "supplier_id", "created_by", "creation_date", "expected_date")
        lines = (_shared_out(self.src["hq_purchase_details"], "purchase_order_id")
                 .select("purchase_order_id", "product_id", "quantity", "unit_cost", "date_received")
                 .join(headers, "purchase_order_id", "inner"))
        cost = _money("unit_cost")
        return select_as(lines, {
            "source": F.lit("A"),
            "CreationDate": "creation_date", "SupplierKey": "supplier_id",
            "EmployeeKey": F.coalesce(whole_number("created_by"), F.lit(0).cast("bigint")),
            "ProductKey": "product_id", "Quantity": "quantity", "UnitCost": cost,
            "TotalPurchaseCost": line_purchase_cost(cost, F.col("quantity")), **further})

    def classify_purchases(self, lines: DataFrame) -> DataFrame:
        """Add ``reason``: why the load drops the line (NULL when it is loaded)."""
        return classify_lines(lines, "SupplierKey", self.supplier_members, self.product_members,
                              ["CreationDate", "SupplierKey", "ProductKey"])

    @cached_property
    def purchases_classified(self) -> DataFrame:
        return self.classify_purchases(self.purchase_lines)

    @cached_property
    def purchase_deliveries(self) -> DataFrame:
        """The loaded purchase lines with the dates they were expected and received, which the fact leaves out."""
        lines = self._purchase_lines({"ExpectedDate": "expected_date", "ReceivedDate": "date_received"})
        return self.classify_purchases(lines).where(F.col("reason").isNull()).select(
            "SupplierKey", "CreationDate", "ExpectedDate", "ReceivedDate")

    @cached_property
    def purchase_fact_lines(self) -> DataFrame:
        return self.purchases_classified.where(F.col("reason").isNull()).select(*PURCHASE_COLUMNS)

    @cached_property
    def fact_purchases(self) -> DataFrame:
        return with_surrogate_key(self.purchase_fact_lines, "PurchaseKey")

    # ---- stock and baskets ---------------------------------------------------------------

    @cached_property
    def product_stock(self) -> DataFrame:
        """What is on hand and on order of each product: (ProductID, ProductName, ReorderLevel, discontinued, on_hand, on_order).

        Source A keeps no stock figure: it follows from the purchases posted to
        inventory less the lines sold. Source B states both figures.
        """
        quantity = F.col("quantity").cast("bigint")
        posted = F.coalesce("posted_to_inventory", F.lit(False))
        none = F.lit(0).cast("bigint")
        moves = (self.src["hq_purchase_details"]
                 .select("product_id", F.when(posted, quantity).alias("on_hand"), F.when(~posted, quantity).alias("on_order"))
                 .unionByName(self.src["hq_order_details"].select("product_id", (-quantity).alias("on_hand"), none.alias("on_order")))
                 .groupBy(F.col("product_id").alias("id")).agg(F.sum("on_hand").alias("on_hand"), F.sum("on_order").alias("on_order")))
        a = select_as(self.src["hq_products"].join(moves, "id", "left"), {
            "ProductID": "id", "ProductName": "product_name", "ReorderLevel": "reorder_level", "discontinued": "discontinued",
            "on_hand": F.coalesce("on_hand", none), "on_order": F.coalesce("on_order", none)})
        b = select_as(self.src["br_products"], {
            "ProductID": F.col("ProductID") + self.product_offset, "ProductName": "ProductName", "ReorderLevel": "ReorderLevel",
            "discontinued": "Discontinued", "on_hand": F.coalesce(F.col("UnitsInStock").cast("bigint"), none),
            "on_order": F.coalesce(F.col("UnitsOnOrder").cast("bigint"), none)})
        return union_sources(a, b).where(F.col("ProductID").isNotNull())

    @cached_property
    def baskets(self) -> DataFrame:
        """Each known product of each order once: (source, OrderID, ProductID). Order numbers are per source."""
        a = select_as(self.src["hq_order_details"], {"source": F.lit("A"), "OrderID": "order_id", "ProductID": "product_id"})
        b = select_as(self.src["br_order_details"], {
            "source": F.lit("B"), "OrderID": "OrderID", "ProductID": F.col("ProductID") + self.product_offset})
        return a.unionByName(b).join(self.product_members, "ProductID", "left_semi").distinct().select("source", "OrderID", "ProductID")

    # ---- the six tables ----------------------------------------------------------------

    @cached_property
    def fact_sales_by_date(self) -> DataFrame:
        """The sales fact numbered in order-date order, its partitions holding date ranges.

        Stored this way, each file covers a span of dates, so date filters on
        the stored fact skip whole files and row groups.
        """
        return with_surrogate_key(_in_order(self.sales_fact_lines, SALES_COLUMNS[:4], self.sales_line_count), "SalesKey")

    @cached_property
    def fact_purchases_by_date(self) -> DataFrame:
        return with_surrogate_key(
            _in_order(self.purchase_fact_lines, PURCHASE_COLUMNS[:4], self.src["hq_purchase_details"].count()), "PurchaseKey")

    def tables(self, by_date: bool = False) -> dict[str, DataFrame]:
        """The six warehouse tables; ``by_date`` clusters the facts by date for storage."""
        return {"dim_product": self.dim_product, "dim_customer": self.dim_customer,
                "dim_supplier": self.dim_supplier, "dim_employee": self.dim_employee,
                "fact_sales": self.fact_sales_by_date if by_date else self.fact_sales,
                "fact_purchases": self.fact_purchases_by_date if by_date else self.fact_purchases}
