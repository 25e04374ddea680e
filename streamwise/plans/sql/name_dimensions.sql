-- Customer id -> 'last, first' of the latest name record, and symbol -> company name.
WITH l AS (SELECT customer_id, (ARRAY_AGG({'first_name': first_name, 'last_name': last_name}
                                          ORDER BY record_ts DESC, part DESC, record_offset DESC))[1] AS v
           FROM customer_names GROUP BY customer_id)
SELECT 'customer' AS kind, customer_id AS id,
       COALESCE(v.last_name, 'null') || ', ' || COALESCE(v.first_name, 'null') AS name FROM l
UNION ALL
SELECT 'company' AS kind, symbol AS id, company_name AS name FROM companies
