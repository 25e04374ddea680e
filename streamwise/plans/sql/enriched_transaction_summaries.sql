-- Trade counts per (customer, symbol, industry) with the customer's latest name and the company name.
WITH t AS (SELECT DISTINCT part, record_offset, customer_id, symbol, industry FROM stock_trades),
c AS (SELECT customer_id, symbol, industry, COUNT(*) AS summary_count FROM t GROUP BY ALL),
l AS (SELECT customer_id, (ARRAY_AGG({'first_name': first_name, 'last_name': last_name}
                                     ORDER BY record_ts DESC, part DESC, record_offset DESC))[1] AS v
      FROM customer_names GROUP BY customer_id)
SELECT c.customer_id, c.symbol AS stock_ticker, c.industry, c.summary_count,
       CASE WHEN l.customer_id IS NOT NULL
            THEN COALESCE(l.v.last_name, 'null') || ', ' || COALESCE(l.v.first_name, 'null') END AS customer_name,
       co.company_name
FROM c LEFT JOIN l ON c.customer_id = l.customer_id LEFT JOIN companies co ON c.symbol = co.symbol
