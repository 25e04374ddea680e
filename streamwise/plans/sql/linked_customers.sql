-- Customers that shared cards connect, found by following links from every customer.
WITH RECURSIVE u AS (SELECT DISTINCT customer_id, credit_card_number AS card FROM store_purchases WHERE credit_card_number <> ''),
l AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM u AS a JOIN u AS b USING (card)),
r AS (SELECT DISTINCT customer_id AS a, customer_id AS b FROM store_purchases UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a)
SELECT a AS customer_id, MIN(b) AS group_id, COUNT(*) AS group_size FROM r GROUP BY a
