-- Reference statement of the star build in plain SQL (DuckDB dialect), over the
-- raw tables registered as views under their own names. It states what the
-- Spark build computes, for tests; surrogate keys are left out because their
-- order is open. Each query's reference SQL appends its SELECT to these CTEs.
WITH
customer_offset AS (SELECT coalesce(max(id) + 1000, 0) AS o FROM hq_contacts WHERE kind = 'customer'),
supplier_offset AS (SELECT coalesce(max(id) + 1000, 0) AS o FROM hq_contacts WHERE kind = 'supplier'),
employee_offset AS (SELECT coalesce(max(id) + 1000, 0) AS o FROM hq_contacts WHERE kind = 'employee'),
product_offset AS (SELECT coalesce(max(id) + 1000, 0) AS o FROM hq_products),
br_contacts_ids AS (
  SELECT *, CASE WHEN regexp_matches(ID, '^\s*([0-9]+)(\.0+)?\s*$')
                 THEN TRY_CAST(regexp_extract(ID, '^\s*([0-9]+)(\.0+)?\s*$', 1) AS BIGINT) END AS whole_id,
         CASE WHEN ContactName IS NULL OR len(regexp_extract_all(ContactName, '\S+')) = 0 THEN NULL
              ELSE regexp_extract_all(ContactName, '\S+')[1] END AS first_word,
         CASE WHEN ContactName IS NULL OR len(regexp_extract_all(ContactName, '\S+')) = 0 THEN NULL
              ELSE regexp_extract_all(ContactName, '\S+')[-1] END AS last_word
  FROM br_contacts),
dim_product AS (
  SELECT id AS ProductID, product_code AS ProductCode, product_name AS ProductName, category AS Category,
         CAST(standard_cost AS DECIMAL(18,4)) AS StandardCost, CAST(list_price AS DECIMAL(18,4)) AS ListPrice,
         reorder_level AS ReorderLevel
  FROM hq_products WHERE id IS NOT NULL
  UNION ALL
  SELECT p.ProductID + (SELECT o FROM product_offset), '', p.ProductName, c.CategoryName,
         CAST(0 AS DECIMAL(18,4)), CAST(p.UnitPrice AS DECIMAL(18,4)), p.ReorderLevel
  FROM br_products p LEFT JOIN br_categories c ON p.CategoryID = c.CategoryID WHERE p.ProductID IS NOT NULL),
dim_customer AS (
  SELECT id AS CustomerID, company AS Company, first_name AS FirstName, last_name AS LastName, city AS City,
         country_region AS CountryRegion
  FROM hq_contacts WHERE kind = 'customer' AND id IS NOT NULL
  UNION ALL
  SELECT whole_id + (SELECT o FROM customer_offset), CompanyName, first_word, last_word, City, Country
  FROM br_contacts_ids WHERE Kind = 'customer' AND whole_id IS NOT NULL),
dim_supplier AS (
  SELECT id AS SupplierID, company AS Company, first_name AS FirstName, last_name AS LastName, city AS City,
         country_region AS CountryRegion
  FROM hq_contacts WHERE kind = 'supplier' AND id IS NOT NULL
  UNION ALL
  SELECT whole_id + (SELECT o FROM supplier_offset), CompanyName, first_word, last_word, City, Country
  FROM br_contacts_ids WHERE Kind = 'supplier' AND whole_id IS NOT NULL),
employees AS (
  SELECT id AS EmployeeID, company AS Company, first_name AS FirstName, last_name AS LastName,
         job_title AS JobTitle
  FROM hq_contacts WHERE kind = 'employee' AND id IS NOT NULL
  UNION ALL
  SELECT whole_id + (SELECT o FROM employee_offset), 'Branch Office', FirstName, LastName, Title
  FROM br_contacts_ids WHERE Kind = 'employee' AND whole_id IS NOT NULL),
br_lines AS (
  SELECT d.*, o.CustomerID, o.EmployeeID, o.OrderDate AS OrderDateText, o.Freight, o.Status,
         CASE WHEN regexp_matches(o.Freight, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
              THEN TRY_CAST(trim(o.Freight) AS DECIMAL(18,4)) END AS freight_num,
         CASE WHEN regexp_matches(d.UnitPrice, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
              THEN TRY_CAST(trim(d.UnitPrice) AS DECIMAL(18,4)) END AS price_num,
         coalesce(CASE WHEN regexp_matches(d.Discount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
              THEN TRY_CAST(trim(d.Discount) AS DECIMAL(18,8)) END, 0) AS disc_num
  FROM br_order_details d JOIN br_orders o ON d.OrderID = o.OrderID),
sales_lines AS (
  SELECT 'A' AS source, CAST(o.order_date AS TIMESTAMP) AS OrderDate, o.customer_id AS CustomerKey,
         o.employee_id AS EmployeeKey, d.product_id AS ProductKey, d.quantity AS Quantity,
         CAST(d.unit_price AS DECIMAL(18,4)) AS UnitPrice, CAST(coalesce(d.discount, 0) AS DOUBLE) AS Discount,
         CASE WHEN CAST(o.shipping_fee AS DECIMAL(18,4)) >= 500 THEN 0.10 ELSE 0.0 END AS TaxRate,
         CAST(CAST(d.unit_price AS DECIMAL(18,4)) * CAST(d.quantity AS DECIMAL(10,0))
              * (1 - CAST(coalesce(d.discount, 0) AS DECIMAL(12,8))) AS DECIMAL(18,4)) AS TotalRevenue,
         CAST(o.shipping_fee AS DECIMAL(18,4)) AS FreightCost, coalesce(s.status_name, 'Unknown') AS OrderStatus
  FROM hq_order_details d JOIN hq_orders o ON d.order_id = o.order_id
  LEFT JOIN hq_order_status s ON o.status_id = s.status_id
  UNION ALL
  SELECT 'B',
         CASE WHEN regexp_matches(OrderDateText, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}$')
                THEN try_strptime(OrderDateText, '%Y-%m-%d %H:%M:%S.%f')
              WHEN regexp_matches(OrderDateText, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN try_strptime(OrderDateText, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_matches(OrderDateText, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                THEN try_strptime(OrderDateText, '%m/%d/%Y') END,
         CASE WHEN regexp_matches(CustomerID, '^\s*([0-9]+)(\.0+)?\s*$')
              THEN TRY_CAST(regexp_extract(CustomerID, '^\s*([0-9]+)(\.0+)?\s*$', 1) AS BIGINT) END
           + (SELECT o FROM customer_offset),
         EmployeeID + (SELECT o FROM employee_offset), ProductID + (SELECT o FROM product_offset),
         Quantity, price_num, CAST(disc_num AS DOUBLE),
         CASE WHEN freight_num >= 500 THEN 0.10 ELSE 0.0 END,
         CAST(price_num * CAST(Quantity AS DECIMAL(10,0)) * (1 - CAST(disc_num AS DECIMAL(12,8))) AS DECIMAL(18,4)),
         freight_num, coalesce(Status, 'Unknown')
  FROM br_lines),
purchase_lines AS (
  SELECT 'A' AS source, CAST(h.creation_date AS TIMESTAMP) AS CreationDate, h.supplier_id AS SupplierKey,
         coalesce(CASE WHEN regexp_matches(h.created_by, '^\s*([0-9]+)(\.0+)?\s*$')
                       THEN TRY_CAST(regexp_extract(h.created_by, '^\s*([0-9]+)(\.0+)?\s*$', 1) AS BIGINT) END, 0)
           AS EmployeeKey,
         d.product_id AS ProductKey, d.quantity AS Quantity, CAST(d.unit_cost AS DECIMAL(18,4)) AS UnitCost,
         CAST(CAST(d.unit_cost AS DECIMAL(18,4)) * CAST(d.quantity AS DECIMAL(10,0)) AS DECIMAL(18,4))
           AS TotalPurchaseCost
  FROM hq_purchase_details d JOIN hq_purchase_orders h ON d.purchase_order_id = h.purchase_order_id),
employee_placeholders AS (
  SELECT DISTINCT k AS EmployeeID, 'Unknown' AS Company, 'Unknown' AS FirstName,
         'ID_' || CAST(k AS VARCHAR) AS LastName, 'Unknown' AS JobTitle
  FROM (SELECT EmployeeKey AS k FROM sales_lines UNION ALL SELECT EmployeeKey FROM purchase_lines)
  WHERE k IS NOT NULL AND k NOT IN (SELECT EmployeeID FROM employees WHERE EmployeeID IS NOT NULL)),
dim_employee AS (SELECT * FROM employees UNION ALL SELECT * FROM employee_placeholders),
sales_classified AS (
  SELECT *, CASE
      WHEN CustomerKey IS NOT NULL AND CustomerKey NOT IN (SELECT CustomerID FROM dim_customer) THEN 'orphan_party'
      WHEN ProductKey IS NOT NULL AND ProductKey NOT IN (SELECT ProductID FROM dim_product) THEN 'orphan_product'
      WHEN OrderDate IS NULL OR CustomerKey IS NULL OR ProductKey IS NULL THEN 'incomplete' END AS reason
  FROM sales_lines),
purchases_classified AS (
  SELECT *, CASE
      WHEN SupplierKey IS NOT NULL AND SupplierKey NOT IN (SELECT SupplierID FROM dim_supplier) THEN 'orphan_party'
      WHEN ProductKey IS NOT NULL AND ProductKey NOT IN (SELECT ProductID FROM dim_product) THEN 'orphan_product'
      WHEN CreationDate IS NULL OR SupplierKey IS NULL OR ProductKey IS NULL THEN 'incomplete' END AS reason
  FROM purchase_lines),
fact_sales AS (
  SELECT OrderDate, CustomerKey, EmployeeKey, ProductKey, Quantity, UnitPrice, Discount, TaxRate, TotalRevenue,
         FreightCost, OrderStatus
  FROM sales_classified WHERE reason IS NULL),
fact_purchases AS (
  SELECT CreationDate, SupplierKey, EmployeeKey, ProductKey, Quantity, UnitCost, TotalPurchaseCost
  FROM purchases_classified WHERE reason IS NULL),
sales_view AS (
  SELECT f.OrderDate, c.Company AS CustomerCompany, c.FirstName || ' ' || c.LastName AS CustomerName,
         c.City AS CustomerCity, c.CountryRegion AS CustomerCountry, p.ProductName, p.Category,
         e.FirstName || ' ' || e.LastName AS EmployeeName, f.Quantity, f.UnitPrice, f.Discount, f.TotalRevenue,
         f.FreightCost, f.TaxRate, f.OrderStatus, CAST(year(f.OrderDate) AS INTEGER) AS Year,
         CAST(month(f.OrderDate) AS INTEGER) AS Month, monthname(f.OrderDate) AS MonthName,
         strftime(f.OrderDate, '%m/%Y') AS MonthYear,
         CASE WHEN regexp_matches(lower(f.OrderStatus), 'shipped|complete|delivered') THEN 1 ELSE 0 END AS IsDelivered,
         CASE WHEN regexp_matches(lower(f.OrderStatus), 'shipped|complete|delivered') THEN 'Delivered'
              ELSE 'Not Delivered' END AS DeliveryStatus,
         CAST(CASE WHEN f.FreightCost >= 500 THEN f.FreightCost * 0.10 ELSE 0 END AS DECIMAL(18,4)) AS FreightTax,
         CAST(f.FreightCost + CASE WHEN f.FreightCost >= 500 THEN f.FreightCost * 0.10 ELSE 0 END AS DECIMAL(18,4))
           AS FreightWithTax,
         f.CustomerKey, f.EmployeeKey, f.ProductKey
  FROM fact_sales f
  LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerID
  LEFT JOIN dim_product p ON f.ProductKey = p.ProductID
  LEFT JOIN dim_employee e ON f.EmployeeKey = e.EmployeeID),
purchases_view AS (
  SELECT f.CreationDate, s.Company AS SupplierCompany, s.CountryRegion AS SupplierCountry, p.ProductName,
         p.Category, e.FirstName || ' ' || e.LastName AS EmployeeName, f.Quantity, f.UnitCost, f.TotalPurchaseCost,
         CAST(year(f.CreationDate) AS INTEGER) AS Year, CAST(month(f.CreationDate) AS INTEGER) AS Month,
         monthname(f.CreationDate) AS MonthName
  FROM fact_purchases f
  LEFT JOIN dim_supplier s ON f.SupplierKey = s.SupplierID
  LEFT JOIN dim_product p ON f.ProductKey = p.ProductID
  LEFT JOIN dim_employee e ON f.EmployeeKey = e.EmployeeID)
