-- Current share totals of the default lookup symbols.
WITH t AS (SELECT DISTINCT part, record_offset, record_ts, symbol, industry, shares FROM stock_trades)
SELECT symbol, CAST(SUM(shares) AS BIGINT) AS shares,
       (ARRAY_AGG(industry ORDER BY record_ts, part, record_offset))[1] AS industry
FROM t WHERE symbol IN ('QRVX', 'ZQPA', 'qrvx', 'NOPE') GROUP BY symbol
