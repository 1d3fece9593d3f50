-- Conformed product dimension.
SELECT ProductID, ProductCode, ProductName, Category, StandardCost, ListPrice, ReorderLevel FROM dim_product
