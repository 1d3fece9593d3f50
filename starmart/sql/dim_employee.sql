-- Employees of both sources plus placeholders for unknown keys.
SELECT EmployeeID, Company, FirstName, LastName, JobTitle FROM dim_employee
