-- Trade sessions per customer separated by idle gaps over 30 minutes, with totals.
WITH t AS (SELECT DISTINCT part, record_offset, customer_id, shares, share_price,
                  COALESCE(transaction_timestamp, record_ts) AS et
           FROM stock_trades WHERE customer_id IS NOT NULL),
f AS (SELECT *, LAG(et) OVER (PARTITION BY customer_id ORDER BY et, part, record_offset) AS prev FROM t),
g AS (SELECT *, SUM(CASE WHEN prev IS NULL OR epoch_us(et) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY customer_id ORDER BY et, part, record_offset ROWS UNBOUNDED PRECEDING) AS sid
      FROM f)
SELECT customer_id, MIN(et) AS session_start, MAX(et) + INTERVAL 30 MINUTE AS session_end,
       CAST(SUM(shares) AS BIGINT) AS total_shares, SUM(share_price * shares) AS total_price,
       SUM(share_price * shares) / NULLIF(SUM(shares), 0) AS average_price
FROM g GROUP BY customer_id, sid
