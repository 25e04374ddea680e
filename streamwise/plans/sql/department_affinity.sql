-- Purchases of a department with one of the same customer in another department within 20 minutes.
WITH p AS (SELECT DISTINCT part, record_offset, customer_id, LOWER(department) AS department, purchase_date AS at
           FROM store_purchases WHERE department IS NOT NULL AND purchase_date IS NOT NULL),
m AS (SELECT DISTINCT a.part, a.record_offset, a.department, b.department AS other_department
      FROM p AS a JOIN p AS b ON a.customer_id = b.customer_id AND a.department <> b.department
        AND b.at BETWEEN a.at - INTERVAL 20 MINUTE AND a.at + INTERVAL 20 MINUTE),
n AS (SELECT department, COUNT(*) AS purchases FROM p GROUP BY department)
SELECT department, other_department, purchases, COUNT(*) AS accompanied, COUNT(*) / purchases AS share
FROM m JOIN n USING (department) GROUP BY department, other_department, purchases
