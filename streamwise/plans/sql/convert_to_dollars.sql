-- Beer order totals divided by the currency's rate (EURO 1.09, POUNDS 1.2929, DOLLARS 1.0).
SELECT DISTINCT part, record_offset, currency, total_sale,
       total_sale / CASE currency WHEN 'EURO' THEN 1.09 WHEN 'POUNDS' THEN 1.2929 WHEN 'DOLLARS' THEN 1.0 END AS total_dollars
FROM beer_orders
