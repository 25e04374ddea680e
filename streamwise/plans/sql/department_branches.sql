-- Purchases routed to the first matching department branch (coffee, then electronics).
WITH p AS (SELECT DISTINCT part, record_offset, department FROM store_purchases)
SELECT part, record_offset, department,
       CASE WHEN lower(department) = 'coffee' THEN 1 WHEN lower(department) = 'electronics' THEN 2 END AS branch
FROM p WHERE lower(department) IN ('coffee', 'electronics')
