-- Daily partial customer totals merged; the latest day's label wins.
WITH t AS (SELECT DISTINCT part, record_offset, record_ts, customer_id, shares, share_price FROM stock_trades)
SELECT customer_id, MAX(strftime(timezone('UTC', record_ts), '%Y-%m-%d')) AS session_info,
       CAST(SUM(shares) AS BIGINT) AS total_shares, SUM(share_price * shares) AS total_price
FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
