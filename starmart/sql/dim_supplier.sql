-- Conformed supplier dimension.
SELECT SupplierID, Company, FirstName, LastName, City, CountryRegion FROM dim_supplier
