-- Ticker summaries updated at most one hour before 2026-03-09 00:00 UTC (or after it).
WITH t AS (SELECT DISTINCT part, record_offset, symbol, share_price, shares, purchase, transaction_timestamp FROM stock_trades),
s AS (SELECT symbol AS ticker_symbol, SUM(share_price) AS amount,
             CAST(SUM(CASE WHEN purchase THEN shares ELSE 0 END) AS BIGINT) AS shares_purchased,
             CAST(SUM(CASE WHEN purchase THEN 0 ELSE shares END) AS BIGINT) AS shares_sold,
             MAX(transaction_timestamp) AS last_updated
      FROM t WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT * FROM s
WHERE last_updated IS NOT NULL
  AND epoch_ms(TIMESTAMPTZ '2026-03-09 00:00:00+00') - epoch_ms(last_updated) <= 3600000
