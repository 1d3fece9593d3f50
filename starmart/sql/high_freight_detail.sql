-- Every high-freight line, largest freight first, formatted.
, h AS (SELECT FreightCost, OrderDate, CustomerCompany, FreightTax, FreightWithTax,
               row_number() OVER (ORDER BY FreightCost DESC, OrderDate DESC, CustomerCompany ASC NULLS LAST) AS position
        FROM sales_view WHERE FreightCost >= 500)
SELECT CAST(position AS INTEGER) AS position, strftime(OrderDate, '%Y-%m-%d') AS OrderDate, CustomerCompany AS Customer,
       '$' || format('{:,.2f}', CAST(CASE WHEN FreightCost * 100 - floor(FreightCost * 100) > 0.5 THEN floor(FreightCost * 100) + 1
                                         WHEN FreightCost * 100 - floor(FreightCost * 100) < 0.5 THEN floor(FreightCost * 100)
                                         WHEN floor(FreightCost * 100) % 2 = 0 THEN floor(FreightCost * 100)
                                         ELSE floor(FreightCost * 100) + 1 END AS DOUBLE) / 100) AS FreightNoTax,
       '$' || format('{:,.2f}', CAST(CASE WHEN FreightTax * 100 - floor(FreightTax * 100) > 0.5 THEN floor(FreightTax * 100) + 1
                                         WHEN FreightTax * 100 - floor(FreightTax * 100) < 0.5 THEN floor(FreightTax * 100)
                                         WHEN floor(FreightTax * 100) % 2 = 0 THEN floor(FreightTax * 100)
                                         ELSE floor(FreightTax * 100) + 1 END AS DOUBLE) / 100) AS TaxAmount,
       '$' || format('{:,.2f}', CAST(CASE WHEN FreightWithTax * 100 - floor(FreightWithTax * 100) > 0.5 THEN floor(FreightWithTax * 100) + 1
                                         WHEN FreightWithTax * 100 - floor(FreightWithTax * 100) < 0.5 THEN floor(FreightWithTax * 100)
                                         WHEN floor(FreightWithTax * 100) % 2 = 0 THEN floor(FreightWithTax * 100)
                                         ELSE floor(FreightWithTax * 100) + 1 END AS DOUBLE) / 100) AS FreightWithTax
FROM h
