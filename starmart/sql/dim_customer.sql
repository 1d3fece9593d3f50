-- Conformed customer dimension.
SELECT CustomerID, Company, FirstName, LastName, City, CountryRegion FROM dim_customer
