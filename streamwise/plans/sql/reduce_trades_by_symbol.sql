-- Shares summed per symbol; every other field from the first record in arrival order.
WITH t AS (SELECT DISTINCT * FROM stock_trades),
f AS (SELECT symbol, CAST(SUM(shares) AS BIGINT) AS shares,
             (ARRAY_AGG({'sector': sector, 'industry': industry, 'share_price': share_price, 'customer_id': customer_id,
                         'transaction_timestamp': transaction_timestamp, 'purchase': purchase}
                        ORDER BY record_ts, part, record_offset))[1] AS f
      FROM t WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT symbol, shares, f.sector AS sector, f.industry AS industry, f.share_price AS share_price,
       f.customer_id AS customer_id, f.transaction_timestamp AS transaction_timestamp, f.purchase AS purchase
FROM f
