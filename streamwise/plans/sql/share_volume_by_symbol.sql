-- Per non-null symbol: 64-bit share total and the industry of its first record in arrival order.
WITH t AS (SELECT DISTINCT part, record_offset, record_ts, symbol, industry, shares FROM stock_trades)
SELECT symbol,
       CAST(SUM(shares) AS BIGINT) AS shares,
       (ARRAY_AGG(industry ORDER BY record_ts, part, record_offset))[1] AS industry
FROM t WHERE symbol IS NOT NULL GROUP BY symbol
